"""Exact substring deduplication of a corpus using longest previous factor (LPF) arrays.

A window is a substring of ``min_length`` bytes. Instead of sorting every suffix in the corpus,
Spark groups suffixes by minimizer, since only those sharing one can start with the same window.
Windows whose minimizer occurs once cannot be duplicates, so most of the text is never shuffled. The
remaining bytes are shuffled, and a suffix array gives the longest previous factor of each window.
Minimizers are only used for partitioning; matching compares the actual bytes. Exact duplicate
documents are handled beforehand by SHA-256.

A skewed minimizer is salted into several parts. Each part removes its own later occurrences and
forwards its first occurrences to another pass with wider, and therefore rarer, minimizers.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline_outer,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from spokehouse.llm import arrays
from spokehouse.llm.columns import (
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    fingerprint,
    identity_columns,
    pack_rows,
    unpack_rows,
    utf8,
)
from spokehouse.llm.joins import join_aggregate
from spokehouse.llm.minimizers import minimizer_runs
from spokehouse.llm.repeated_rows import DuplicateRows
from spokehouse.llm.shared_keys import classify_key_occurrences, keep_duplicate_keys
from spokehouse.llm.suffix_arrays import longest_previous_factors
from spokehouse.operators.frames import null_safe_equal, union_all
from spokehouse.operators.lookup import Lookup
from spokehouse.sources.scratch import materialize, materialize_and_clean_up

# Approximate input size of one suffix array. Below 2**16, three ranks are sorted at a time.
SUFFIX_ARRAY_BYTES = 60_000
_MIN_WINDOWS_PER_PART = 16
_CHUNK_KEY = (*IDENTITY_COLUMNS, "offset")


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return the rows whose full text is duplicated, with the text length as ``n_bytes``.

    ``is_first`` is true if no smaller ID has the same text, and ``is_copied`` if any other ID does.
    """
    fingerprints = materialize(
        texts.select(
            *IDENTITY_COLUMNS,
            octet_length("bytes").alias("n_bytes"),
            fingerprint(col("bytes")).alias("print"),
        )
    )
    doc_key = struct("doc_id")
    duplicate_groups = (
        fingerprints.groupBy("print")
        .agg(
            F.min(doc_key).alias("first"),
            F.max(doc_key).alias("last"),
            F.count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    is_first = (doc_key == col("first")).alias("is_first")
    is_copied = (col("first") < col("last")).alias("is_copied")
    duplicates = join_aggregate(fingerprints, duplicate_groups, "print")
    return materialize(
        duplicates.select(*IDENTITY_COLUMNS, "n_bytes", is_first, is_copied)
    )


def _find_shared_runs(chunks: DataFrame, length: int, width: int) -> DataFrame:
    """Return runs with a duplicate ``key``; each covers ``windows`` from ``start`` in its chunk."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "bytes"):
            runs = minimizer_runs(*arrays.flatten_texts(batch["bytes"]), length, width)
            key_status = classify_key_occurrences(runs.key)
            # Periodic text produces one run per period, all with the same key, so merge them.
            group_starts = np.flatnonzero(
                arrays.differs_from_previous(runs.key, runs.text, runs.start // length)
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(runs.text[group_starts])
                        for name in _CHUNK_KEY
                    },
                    "start": runs.start[group_starts].astype(np.int32),
                    "windows": np.add.reduceat(runs.windows, group_starts).astype(
                        np.int32
                    ),
                    "key": runs.key[group_starts],
                    "standing": key_status[group_starts],
                }
            )

    schema = f"{IDENTITY_SCHEMA}, offset int, start int, windows int, key long, standing byte"
    return materialize(
        keep_duplicate_keys(chunks.mapInArrow(extract_runs, schema), col("text_hash"))
    )


def _slice_bytes(data: Column, starts: Column, ends: Column) -> Column:
    """Slice ``data`` from each offset in ``starts`` to the matching exclusive one in ``ends``."""

    # Every read of a binary column copies it, so read it once and bind it to a lambda variable.
    def extract_slices(value: Column) -> Column:
        return zip_with(
            starts, ends, lambda pos, end: substring(value, pos + 1, end - pos)
        )

    return transform(array(data), extract_slices)[0]


def _extract_snippets(chunks: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Return each run's ``key``, its ``start`` in the document and the ``bytes`` of its windows."""
    hash_lookup = Lookup(
        materialize(runs.select("text_hash").distinct()), ["text_hash"]
    )
    if hash_lookup.is_broadcast:
        chunks = hash_lookup.join(chunks, "left_semi")
    end = (col("start") + col("windows") + length - 1).alias("end")
    runs_by_chunk = runs.groupBy(*_CHUNK_KEY).agg(
        collect_set(struct("key", "start", end)).alias("run")
    )
    slices = _slice_bytes(col("bytes"), col("run.start"), col("run.end")).alias("bytes")
    return (
        chunks.alias("piece")
        .join(
            runs_by_chunk.alias("wanted"),
            null_safe_equal("piece", "wanted", _CHUNK_KEY),
        )
        .select(
            *(f"piece.{name}" for name in _CHUNK_KEY),
            inline_outer(arrays_zip("run", slices)),
        )
        .select(
            "run.key",
            *IDENTITY_COLUMNS,
            (col("offset") + col("run.start")).alias("start"),
            "bytes",
        )
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted snippets on group boundaries, giving each salted part its own batch."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = np.flatnonzero(
            arrays.differs_from_previous(
                batch["key"].to_numpy(), batch["part"].to_numpy()
            )
        )
        group_sizes = np.diff(arrays.flatten_texts(batch["bytes"])[1][group_starts])
        group_sizes[batch["part"].to_numpy()[group_starts[:-1]] > 0] = max_bytes
        for group_slice in arrays.slice_by_weight(group_sizes, max_bytes):
            yield batch[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ]
        remainder = batch[group_starts[-1] :]
    if remainder is not None:
        yield remainder


def _find_snippet_repeats(
    snippets: pa.RecordBatch, length: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans of corpus-ordered snippets, and unresolved ones with ``bytes`` set."""

    def build_spans(
        rows: np.ndarray, start: np.ndarray, end: np.ndarray, data=None
    ) -> pa.RecordBatch:
        offset = snippets["start"].to_numpy()[rows]
        return pa.record_batch(
            {
                **{name: snippets[name].take(rows) for name in IDENTITY_COLUMNS},
                "start": (offset + start).astype(np.int32),
                "end": (offset + end).astype(np.int32),
                "bytes": (pa.nulls(len(rows)) if data is None else data).cast(
                    pa.binary()
                ),
            }
        )

    # Identical snippets need no suffix sort: every one after the first is a duplicate.
    encoded = snippets["bytes"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)
    data, offsets = arrays.flatten_texts(encoded.dictionary)
    is_duplicate = counts[codes] > 1
    if keep_first:
        is_duplicate[first_rows] = False
    yield build_spans(
        np.flatnonzero(is_duplicate), 0, np.diff(offsets)[codes[is_duplicate]]
    )

    def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first, last = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )
        return np.searchsorted(offsets, first, "right") - 1, first, last + length - 1

    is_window_start = np.zeros(len(data), bool)
    is_window_start[arrays.ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    factors, sources = longest_previous_factors(data, is_window_start, length, length)
    has_earlier_match = factors >= length
    is_repeated = has_earlier_match.copy()
    if not keep_first:
        is_repeated[sources[has_earlier_match]] = True
    dict_idx, start, end = mask_to_spans(is_repeated)
    yield build_spans(
        first_rows[dict_idx], start - offsets[dict_idx], end - offsets[dict_idx]
    )

    if snippets["part"][0].as_py() > 0:
        dict_idx, start, end = mask_to_spans(is_window_start & ~has_earlier_match)
        sizes = end - start
        unresolved = arrays.unflatten_texts(
            data[arrays.ranges(start, sizes)], arrays.counts_to_offsets(sizes)
        )
        yield build_spans(
            first_rows[dict_idx],
            start - offsets[dict_idx],
            end - offsets[dict_idx],
            unresolved,
        )


def _run_detection_pass(
    chunks: DataFrame, pass_index: int, length: int, keep_first: bool, array_bytes: int
) -> DataFrame:
    """Detect repeated windows in ``chunks``. Rows with ``bytes`` set are input to the next pass."""
    minimizer_width = max([length // 3, length * 7 // 8, length][min(pass_index, 2)], 1)
    part_bytes = max(array_bytes, _MIN_WINDOWS_PER_PART * length)
    runs = _find_shared_runs(chunks, length, minimizer_width)
    skewed_keys = (
        runs.groupBy("key")
        .agg(ceil(F.sum(col("windows") + length) / part_bytes).alias("parts"))
        .filter(col("parts") > 1)
    )
    position_hash = xxhash64(lit(pass_index), *IDENTITY_COLUMNS, "start")
    salt = coalesce(pmod(position_hash, col("parts")) + 1, lit(0))
    partitioned_snippets = (
        Lookup(materialize(skewed_keys), ["key"])
        .join(_extract_snippets(chunks, runs, length), skew_from=runs)
        .withColumn("part", salt)
        .drop("parts")
        .repartition("key", "part")
        .sortWithinPartitions("key", "part", *IDENTITY_COLUMNS, "start")
        .withColumn("place", position_hash)
    )

    def detect_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, part_bytes):
            deduplicated = batch.filter(
                arrays.differs_from_previous(batch["place"].to_numpy())
            )
            yield pa.concat_batches(
                list(_find_snippet_repeats(deduplicated, length, keep_first))
            )

    schema = f"{IDENTITY_SCHEMA}, start int, end int, bytes binary"
    return materialize(partitioned_snippets.mapInArrow(detect_repeats, schema))


def find_repeated_spans(
    documents: DataFrame,
    *,
    min_length: int = 200,
    keep_first: bool = True,
    array_bytes: int = SUFFIX_ARRAY_BYTES,
) -> DataFrame:
    """Return the ``spans`` to remove from each affected document (``doc_id``, ``text_hash``).

    A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs earlier,
    either in a document with a smaller ID or in the same document, including overlapping matches.
    If ``keep_first`` is false, any other occurrence counts. Matches never cross document
    boundaries. Spans are maximal, sorted, and use byte offsets ``start`` and ``end`` (exclusive).

    Null IDs sort first. Rows with the same ID and text count as one document. Different texts with
    the same ID are separate documents, ordered by hash.
    """
    if min_length < 2:
        raise ValueError(f"a passage has at least 2 bytes, not {min_length}")
    texts = documents.select(
        *identity_columns(), lit(0).alias("offset"), utf8("text").alias("bytes")
    )
    texts = texts.filter(octet_length("bytes") >= min_length)
    exact_duplicates = _find_exact_duplicates(texts)
    duplicate_rows = DuplicateRows(exact_duplicates)
    duplicate_docs = duplicate_rows.once_each(exact_duplicates.filter("is_copied"))
    later_duplicates = duplicate_docs.filter(~col("is_first"))
    removed_docs = later_duplicates if keep_first else duplicate_docs
    span_dfs = [
        removed_docs.selectExpr(*IDENTITY_COLUMNS, "0 AS start", "n_bytes AS end")
    ]

    excluded = Lookup(
        later_duplicates.select(*IDENTITY_COLUMNS), IDENTITY_COLUMNS, match_nulls=True
    )
    chunks = duplicate_rows.once_each(excluded.join(texts, "left_anti"))
    for pass_index in count():
        pass_result = _run_detection_pass(
            chunks, pass_index, min_length, keep_first, array_bytes
        )
        span_dfs.append(pass_result.filter(col("bytes").isNull()).drop("bytes"))
        unresolved = pass_result.filter(col("bytes").isNotNull())
        chunks = unresolved.select(
            *IDENTITY_COLUMNS, col("start").alias("offset"), "bytes"
        )
        if chunks.isEmpty():
            break

    doc_window = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    return (
        union_all(span_dfs)
        .withColumn("opens", is_new_span)
        .withColumn("span", F.sum("opens").over(doc_window))
        .groupBy(*IDENTITY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(data))
    # Casting between binary and string preserves the bytes, even if they are not valid UTF-8.
    return array_join(_slice_bytes(data, starts, ends).cast("array<string>"), "").cast(
        "binary"
    )


def remove_repeats(
    documents: DataFrame,
    *,
    min_length: int = 200,
    keep_first: bool = True,
    array_bytes: int = SUFFIX_ARRAY_BYTES,
) -> DataFrame:
    """Add each row's ``removed`` spans from :func:`find_repeated_spans` and its deduplicated text.

    ``kept_bytes`` holds the remaining UTF-8 bytes. ``kept_text`` decodes them, replacing any
    character split by a span with U+FFFD. Null text is treated as empty. Existing columns with
    these names are overwritten.
    """
    options = {
        "min_length": min_length,
        "keep_first": keep_first,
        "array_bytes": array_bytes,
    }
    spans = materialize_and_clean_up(lambda: find_repeated_spans(documents, **options))
    span_lookup = Lookup(spans, IDENTITY_COLUMNS, match_nulls=True)
    joined_df = span_lookup.join(pack_rows(documents, *identity_columns()))
    removed_spans = coalesce("spans", array())
    kept_bytes = _remove_spans(col("bytes"), removed_spans)
    return unpack_rows(
        joined_df.withColumn("bytes", utf8("row.text")),
        removed=removed_spans,
        kept_bytes=kept_bytes,
        kept_text=make_valid_utf8(kept_bytes.cast("string")),
    )
