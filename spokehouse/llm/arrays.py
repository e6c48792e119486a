"""Numpy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are some tens of times as large as the text they are made from.
SLICE_BYTES = 1 << 20


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit`` each; a heavier item stands alone."""
    ends = np.cumsum(weights, dtype=np.int64)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield slice(first, last)
        first = last


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """All rows again, in batches whose ``column`` holds at most ``max_bytes`` or one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for run in slice_by_weight(sizes, max_bytes):
            yield batch[run]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """For each item of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + count - 1``, one after the other."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it; true for the first."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The maximal spans that the given ones cover within each group, ordered by group and start."""
    if not len(starts):
        return groups, starts, ends
    order = np.lexsort((starts, groups))
    groups = groups[order]
    starts = starts[order]
    ends = ends[order]
    base = groups.astype(np.int64) * (int(ends.max()) + 1)
    reach = np.maximum.accumulate(base + ends)
    opening = np.flatnonzero(np.append(True, (base + starts)[1:] > reach[:-1]))
    return groups[opening], starts[opening], np.maximum.reduceat(ends, opening)


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits mixed by the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def flatten_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the bounds of each text. Null has no bytes."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_texts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """The lists of ``values`` between consecutive ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


class Words(NamedTuple):
    """The words of some texts, end to end."""

    terms: pa.Array  # the distinct words, as bytes
    ids: np.ndarray  # for each word, its place in ``terms``
    bounds: np.ndarray  # where each text's words lie in ``ids``


def split_words(data: np.ndarray, bounds: np.ndarray, separators: bytes) -> Words:
    """Lower-case A-Z in flat UTF-8 texts and split them at the given ASCII characters."""
    lowered = data.tobytes().lower()
    is_letter = bytes(code not in separators for code in range(256))
    inside = np.frombuffer(lowered.translate(is_letter), bool)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = bounds[bounds < len(data)]
    opens[firsts] = inside[firsts]
    letters = np.frombuffer(lowered.translate(None, separators), np.uint8)
    word_bounds = np.append(np.flatnonzero(opens[inside]), len(letters))
    words = unflatten_texts(letters, word_bounds).dictionary_encode()
    text_bounds = np.searchsorted(np.flatnonzero(opens), bounds)
    return Words(words.dictionary, words.indices.to_numpy(), text_bounds)
