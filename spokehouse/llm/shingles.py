"""Word shingle sets, and blocking keys such that any two similar sets share at least one."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from spokehouse.llm import arrays

_WHITE_SPACE = b" \t\n\v\f\r"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes, stored as a flat array with offsets."""

    tokens: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of tokens in each set."""
        return np.diff(self.bounds)

    def overlap(self, left_id: int, right_id: int) -> int:
        """Return the intersection size of two sets."""
        token_sets = (
            self.tokens[self.bounds[i] : self.bounds[i + 1]]
            for i in (left_id, right_id)
        )
        return len(np.intersect1d(*token_sets, assume_unique=True))


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, words_per_shingle: int
) -> ShingleSets:
    """Return the distinct shingles of each text, after splitting on whitespace and lowercasing.

    A text shorter than one shingle yields a single shingle of all its words. A text with no words
    yields an empty set.
    """
    words = arrays.split_words(*arrays.flatten_texts(texts), _WHITE_SPACE)
    term_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.terms.to_pylist()), np.uint64
    )
    word_counts = np.diff(words.bounds)

    # Zero-pad each text so that short texts still fill one shingle.
    starts = arrays.counts_to_offsets(word_counts + words_per_shingle)
    padded_hashes = np.zeros(starts[-1] + words_per_shingle, np.uint64)
    padded_hashes[arrays.ranges(starts[:-1], word_counts)] = term_hashes[words.ids]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(words_per_shingle):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]

    shingle_counts = np.maximum(word_counts - words_per_shingle + 1, word_counts > 0)
    tokens = arrays.mix64(rolling_hashes[arrays.ranges(starts[:-1], shingle_counts)])
    bounds = arrays.counts_to_offsets(shingle_counts)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        tokens[start:end].sort()
    is_distinct = arrays.differs_from_previous(
        tokens, arrays.counts_to_group_ids(shingle_counts)
    )
    return ShingleSets(
        tokens[is_distinct], arrays.counts_to_offsets(is_distinct)[bounds]
    )


class PartKeys(NamedTuple):
    """Blocking keys, with one entry per hash-range partition of a set."""

    owner: np.ndarray  # index of the set
    key: np.ndarray  # the lowest bit distinguishes a set's two partitioning schemes
    spare: (
        np.ndarray
    )  # how many of this scheme's keys, last in any global order, can be pruned


def part_keys(sets: ShingleSets, threshold: Fraction) -> PartKeys:
    """Partition the hash range and hash each set's tokens in each partition into a blocking key.

    Two sets that meet the threshold t differ in at most ``d = (1 - t) / t * smaller size`` tokens,
    so they match in all but d partitions. Both must use the same partitioning scheme, so sizes are
    bucketed into classes, and each set is partitioned for its own class and for that of the
    smallest set it could match. There are 25% more partitions than required, so that the most
    frequent keys, which come from boilerplate, can be pruned.
    """
    numer = threshold.numerator
    denom = threshold.denominator
    sizes = sets.sizes()
    max_sizes = [8]
    while max_sizes[-1] < sizes.max(initial=0):
        max_sizes.append(int(max_sizes[-1] * max(Fraction(3, 2), 1 / threshold)) + 1)
    max_sizes = np.array(max_sizes)
    own_class = np.searchsorted(max_sizes, sizes)
    min_class = np.searchsorted(max_sizes, -(-sizes * numer // denom))
    nonempty_ids = np.flatnonzero(sizes)
    cross_class_ids = np.flatnonzero(min_class < own_class)
    set_ids = np.concatenate((nonempty_ids, cross_class_ids))
    size_class = np.concatenate((own_class[nonempty_ids], min_class[cross_class_ids]))

    num_parts = max_sizes[size_class] * (denom - numer) // numer * 5 // 4 + 2
    max_diff = (
        np.minimum(sizes[set_ids], max_sizes[size_class]) * (denom - numer) // numer
    )
    part_bounds = arrays.counts_to_offsets(num_parts)
    tokens = sets.tokens[arrays.ranges(sets.bounds[set_ids], sizes[set_ids])]
    scheme_ids = arrays.counts_to_group_ids(sizes[set_ids])
    part_ids = (
        (tokens >> np.uint64(33)).astype(np.int64) * num_parts[scheme_ids]
    ) >> 31

    keys = arrays.mix64(
        arrays.ranges((size_class + 1) << 32, num_parts).view(np.uint64)
    )
    np.add.at(keys, part_bounds[scheme_ids] + part_ids, tokens)
    keys = (keys.view(np.int64) & ~1) | np.repeat(size_class & 1, num_parts)

    # Empty partitions sort last in the key order, so the prunable ones can be dropped immediately.
    num_prunable = num_parts - max_diff - 1
    is_empty = np.bincount(part_bounds[scheme_ids] + part_ids, minlength=len(keys)) == 0
    empty_before = arrays.counts_to_offsets(is_empty)
    empty_remaining = (
        np.repeat(empty_before[part_bounds[1:]], num_parts) - empty_before[:-1]
    )
    keep_mask = ~is_empty | (empty_remaining > np.repeat(num_prunable, num_parts))
    num_prunable = np.maximum(num_prunable - np.diff(empty_before[part_bounds]), 0)
    return PartKeys(
        np.repeat(set_ids, num_parts)[keep_mask],
        keys[keep_mask],
        np.repeat(num_prunable, num_parts)[keep_mask],
    )
