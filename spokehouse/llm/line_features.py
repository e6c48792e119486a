"""Per-line character, word and repetition features for the quality model.

Features do not grow unbounded with line or text length, so long and short texts score comparably.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokehouse.llm import arrays

_WHITE_SPACE = string.whitespace.encode()
# Long texts eventually repeat common phrases, so only count repeats within this window.
_REPEAT_LOOKBACK = 1000
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,",
    "symbols": string.punctuation.encode().translate(None, b".,"),
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "brevity",
    "log_word_length",
    "short_words",
    "doubled_words",
    "repeated_triples",
    "repeated_line",
    "share_of_text",
    "text_brevity",
)


class Lines(NamedTuple):
    """Flattened features for the non-blank lines in a batch of texts."""

    features: np.ndarray  # one row of FEATURES per line
    lengths: np.ndarray  # line lengths in characters
    counts: np.ndarray  # lines per text


def _is_recent_repeat(text_ids: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Flag rows whose values already occurred in the same text within the lookback window."""
    keys = text_ids.astype(np.uint64)
    for column in columns:
        keys = arrays.mix64(keys + np.uint64(1)) + column.astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    seen = np.zeros(len(keys), bool)
    seen[order[1:]] = ~arrays.differs_from_previous(keys[order])[1:] & (
        np.diff(order) <= _REPEAT_LOOKBACK
    )
    return seen


def extract_line_features(texts: pa.Array) -> Lines:
    """Extract features for each non-blank line, independently of other texts in the batch."""
    split = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split.flatten())
    non_blank = pc.greater(pc.binary_length(lines), 0)
    lines = lines.filter(non_blank)
    text_ids = pc.list_parent_indices(split).filter(non_blank).to_numpy()
    counts = np.bincount(text_ids, minlength=len(texts))
    lengths = pc.utf8_length(lines).to_numpy()
    if not len(lines):
        return Lines(np.zeros((0, len(FEATURES))), lengths, counts)

    data, offsets = arrays.flatten_texts(lines)
    raw, line_sizes = data.tobytes(), np.diff(offsets)
    words = arrays.split_words(data, offsets, _WHITE_SPACE)
    n_words = np.diff(words.bounds)
    word_text_ids = np.repeat(text_ids, n_words)
    word_sizes = pc.binary_length(words.terms).to_numpy()[words.ids]
    text_word_counts = np.bincount(text_ids, n_words)[text_ids]

    def match_bytes(charset: bytes) -> np.ndarray:
        return np.frombuffer(
            raw.translate(bytes(code in charset for code in range(256))), np.uint8
        )

    def average_by_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, words.bounds[:-1], dtype=np.int64) / n_words

    def lag(ids: np.ndarray) -> np.ndarray:
        return np.where(
            arrays.differs_from_previous(word_text_ids),
            len(words.terms),
            np.roll(ids, 1),
        )

    previous_ids = lag(words.ids)
    features = {
        name: np.add.reduceat(match_bytes(charset), offsets[:-1], dtype=np.int32)
        / line_sizes
        for name, charset in _CHARACTER_CLASSES.items()
    } | {
        "brevity": n_words**-0.5,
        "log_word_length": np.log(average_by_line(word_sizes)),
        "short_words": average_by_line(word_sizes <= 3),
        "doubled_words": average_by_line(words.ids == previous_ids),
        "repeated_triples": average_by_line(
            _is_recent_repeat(word_text_ids, words.ids, previous_ids, lag(previous_ids))
        ),
        "repeated_line": _is_recent_repeat(
            text_ids, lines.dictionary_encode().indices.to_numpy()
        ),
        "share_of_text": n_words / text_word_counts,
        "text_brevity": text_word_counts**-0.5,
    }
    return Lines(
        np.column_stack([features[name] for name in FEATURES]), lengths, counts
    )
