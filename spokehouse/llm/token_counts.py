"""Count tokens per document and per section by encoding the full text once.

Tokens can cross section boundaries, so encoding each section separately would produce different
tokens from those a model sees. Instead, each token's character span is joined to the sections.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    struct,
)

from spokehouse.llm import arrays

# How to allocate a token that overlaps several sections: to the first, to the last, to the one with
# the largest character overlap (ties go to the first), or to each in proportion to its overlap.
ALLOCATION_RULES = ("first", "last", "largest", "proportional")

# Pre-tokenization pattern for byte-level BPE rank files.
_SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
# The regex engine overflows its stack on a long whitespace run, unless the run ends the text. The
# pattern splits such a run before its last character anyway, so chunking there changes no tokens.
_LONG_GAP_CHARACTERS = 100_000
_LONG_GAP = re.compile(
    rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{_LONG_GAP_CHARACTERS},}}+(?!\Z)"
)
_LINE = re.compile(r"[^\n]*\n|[^\n]+")
_RESULT_SCHEMA = (
    "struct<n_tokens: long, n_crossing: long, n_outside: long,"
    " sections: array<struct<name: string, start: int, end: int, tokens: double>>>"
)

# Maps a text to the start and end character offsets of its tokens.
Encoder = Callable[[str], tuple[np.ndarray, np.ndarray]]


def _tiktoken_encoder(model: bytes) -> Encoder:
    lines = map(bytes.split, model.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    data, bounds = arrays.flatten_texts(pa.array(list(ranks), pa.binary()))
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    char_counts, starts_mid_char = np.zeros((2, max(ranks.values()) + 1), np.int32)
    char_counts[list(ranks.values())] = np.diff(
        arrays.counts_to_offsets(is_char_start)[bounds]
    )
    starts_mid_char[list(ranks.values())] = ~is_char_start[bounds[:-1]]
    span_lengths = char_counts + starts_mid_char

    def encode(text: str) -> tuple[np.ndarray, np.ndarray]:
        gaps = _LONG_GAP.finditer(text) if len(text) > _LONG_GAP_CHARACTERS else ()
        spans = pairwise([0, *(gap.end() - 1 for gap in gaps), len(text)])
        chunks = [
            encoding.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in spans
        ]
        tokens = np.concatenate(chunks, dtype=np.int64)
        ends = np.cumsum(char_counts[tokens])
        return ends - span_lengths[tokens], ends

    return encode


def _offsets_to_spans(
    offsets: Sequence[tuple[int, int]], text: str
) -> tuple[np.ndarray, np.ndarray]:
    """Convert token offsets to arrays of starts and ends.

    A zero-width token, such as a character's leading byte, is assigned to the next character.
    """
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    starts = np.minimum(starts, len(text) - 1)
    return starts, np.maximum(ends, starts + 1)


def _huggingface_encoder(model: bytes) -> Encoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: _offsets_to_spans(
        tokenizer.encode(text, add_special_tokens=False).offsets, text
    )


def _sentencepiece_encoder(model: bytes) -> Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda text: _offsets_to_spans(
        processor.encode_as_offset_mapping(text)["offsets"], text
    )


_ENCODERS = {
    ".tiktoken": _tiktoken_encoder,
    ".json": _huggingface_encoder,
    ".model": _sentencepiece_encoder,
}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def allocate_tokens(
    token_spans: tuple[np.ndarray, np.ndarray],
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, int, int]:
    """Join token spans to sorted, disjoint sections.

    Returns the token count per section, the number of tokens that overlap multiple sections, and
    the number that overlap none.
    """
    token_starts, token_ends = token_spans
    nonempty = np.flatnonzero(ends > starts)
    lo = np.searchsorted(token_ends, starts[nonempty], "right")
    hi = np.searchsorted(token_starts, ends[nonempty], "left")
    counts = np.zeros(len(starts))
    counts[nonempty] = hi - lo

    crossed_boundaries = np.flatnonzero(hi[:-1] > lo[1:])
    crossing_tokens = {
        token for i in crossed_boundaries for token in range(lo[i + 1], hi[i])
    }
    for token in crossing_tokens:
        section_ids = nonempty[
            hi.searchsorted(token, "right") : lo.searchsorted(token, "right")
        ]
        overlap = np.minimum(ends[section_ids], token_ends[token])
        overlap -= np.maximum(starts[section_ids], token_starts[token])
        counts[section_ids] -= 1
        if rule == "proportional":
            counts[section_ids] += overlap / overlap.sum()
        else:
            counts[
                section_ids[{"first": 0, "last": -1, "largest": overlap.argmax()}[rule]]
            ] += 1
    return counts, len(crossing_tokens), len(token_starts) - round(counts.sum())


def _make_sections_disjoint(
    sections: list[dict] | None, text_length: int
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return section names, starts and ends, sorted, clipped to the text and without overlaps."""
    valid = [
        s
        for s in sections or []
        if s and s["start"] is not None and s["end"] is not None
    ]
    valid.sort(key=lambda section: (section["start"], section["end"]))
    bounds = np.array(
        [(section["start"], section["end"]) for section in valid], np.int64
    )
    starts, ends = (
        np.maximum.accumulate(bounds.ravel()).clip(0, text_length).reshape(-1, 2).T
    )
    return [section["name"] for section in valid], starts, ends


def _line_sections(text: str) -> tuple[list, np.ndarray, np.ndarray]:
    bounds = np.array([0, *(line.end() for line in _LINE.finditer(text))])
    return ["line"] * (len(bounds) - 1), bounds[:-1], bounds[1:]


def _count_tokens(batch: pa.StructArray, encode: Encoder, rule: str) -> pa.StructArray:
    input_sections = batch.field("sections") if batch.type.num_fields > 1 else None
    totals, names, spans = [], [], [np.zeros((3, 0))]
    for row, value in enumerate(pc.fill_null(batch.field("text"), "")):
        text = value.as_py()
        if input_sections is None:
            labels, starts, ends = _line_sections(text)
        else:
            labels, starts, ends = _make_sections_disjoint(
                input_sections[row].as_py(), len(text)
            )
        token_spans = encode(text)
        counts, n_crossing, n_outside = allocate_tokens(token_spans, starts, ends, rule)
        totals.append((len(token_spans[0]), n_crossing, n_outside, len(labels)))
        names += labels
        spans.append(np.array((starts, ends, counts)))
    *metrics, sections_per_row = np.array(totals, np.int64).reshape(-1, 4).T
    starts, ends, counts = np.concatenate(spans, axis=1)
    sections = pa.StructArray.from_arrays(
        [
            pa.array(names, pa.string()),
            starts.astype(np.int32),
            ends.astype(np.int32),
            counts,
        ],
        ["name", "start", "end", "tokens"],
    )
    return pa.StructArray.from_arrays(
        [
            *metrics,
            arrays.list_array(arrays.counts_to_offsets(sections_per_row), sections),
        ],
        ["n_tokens", "n_crossing", "n_outside", "sections"],
    )


def with_token_counts(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    text: Column | None = None,
    sections: Column | None = None,
    rule: str = "largest",
) -> DataFrame:
    """Add ``tokens``, a struct of ``n_tokens``, ``n_crossing``, ``n_outside`` and ``sections``.

    ``tokenizer_file`` is a ``.tiktoken``, ``.json`` or ``.model`` vocabulary that is read on the
    driver and broadcast to the executors. Special tokens are neither added nor recognized.
    ``sections`` is an array of structs with a ``name`` and the character offsets ``start`` and
    ``end`` (exclusive). It defaults to one section per line, including the line break. Sections are
    returned sorted by start, each with its ``tokens`` count. These counts plus ``n_outside``, the
    tokens that overlap no section, sum to ``n_tokens``. ``rule``, one of :data:`ALLOCATION_RULES`,
    allocates the ``n_crossing`` tokens that overlap multiple sections.

    Null text is treated as empty. Sections are clipped to the text, overlapping characters go to
    the section that starts first, and sections with a null bound are dropped. Each row is counted
    independently.
    """
    make_encoder = _ENCODERS.get(Path(tokenizer_file).suffix)
    if rule not in ALLOCATION_RULES or make_encoder is None:
        raise ValueError(
            f"the rule must be one of {ALLOCATION_RULES}, and the file one of {[*_ENCODERS]}"
        )
    model = Path(tokenizer_file).read_bytes()
    model_broadcast = documents.sparkSession.sparkContext.broadcast({"model": model})

    @arrow_udf(_RESULT_SCHEMA)
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers reuse broadcast values across tasks, so cache the encoder in the broadcast value.
        cache = model_broadcast.value
        if "encoder" not in cache:
            cache["encoder"] = make_encoder(cache["model"])
        for batch in batches:
            yield _count_tokens(batch, cache["encoder"], rule)

    input_columns = [(col("text") if text is None else text).alias("text")]
    if sections is not None:
        input_columns.append(sections.alias("sections"))
    return documents.withColumn("tokens", count_tokens_udf(struct(*input_columns)))


def concat_fields(
    column_names: Sequence[str], separator: str = "\n"
) -> dict[str, Column]:
    """Build ``text`` and ``sections`` by concatenating the columns, treating nulls as empty."""
    values = [coalesce(col(name).cast("string"), lit("")) for name in column_names]
    sections, start = [], lit(0)
    for name, value in zip(column_names, values):
        end = start + length(value)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return {"text": concat_ws(separator, *values), "sections": array(*sections)}
