"""Task-local suffix arrays and longest previous factors over byte arrays."""

import numpy as np

from spokehouse.llm import arrays

# For increasing depths, the rank of each suffix by its first ``depth`` bytes; 0 past the end.
RankLevels = list[tuple[int, np.ndarray]]


def suffix_array(data: np.ndarray, min_depth: int) -> tuple[np.ndarray, RankLevels]:
    """Return the suffix array, sorted on at least ``min_depth`` bytes, and its rank levels.

    Uses prefix doubling, except that each step packs as many ranks as fit in a machine word.
    """
    size = len(data)
    position_bits = size.bit_length()
    levels = [(1, np.append(data.astype(np.uint64) + 1, np.uint64(0)))]
    num_distinct = 256
    while True:
        depth, ranks = levels[-1]
        rank_bits = num_distinct.bit_length()
        ranks_per_key = max((64 - position_bits) // rank_bits, 2)
        keys = ranks[:size].copy()
        for step in range(1, ranks_per_key):
            keys <<= np.uint64(rank_bits)
            next_ranks = ranks[step * depth : size]
            keys[: len(next_ranks)] |= next_ranks
        if ranks_per_key * rank_bits + position_bits <= 64:
            # Sorting keys with their position packed in is several times faster than argsort.
            keys = np.sort(
                (keys << np.uint64(position_bits)) | np.arange(size, dtype=np.uint64)
            )
            order = (keys & np.uint64((1 << position_bits) - 1)).view(np.int64)
            keys >>= np.uint64(position_bits)
        else:
            order = np.argsort(keys)
            keys = keys[order]
        sorted_ranks = np.cumsum(arrays.differs_from_previous(keys), dtype=np.uint64)
        ranks = np.zeros(size + 1, np.uint64)
        ranks[order] = sorted_ranks
        levels.append((depth * ranks_per_key, ranks))
        num_distinct = int(sorted_ranks.max(initial=0))
        if depth * ranks_per_key >= min_depth or num_distinct == size:
            return order, levels


def common_prefix_lengths(
    levels: RankLevels, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of suffixes.

    The two positions in a pair must differ. Lengths are capped at the sorted depth.
    """
    depth, ranks = levels[-1]
    lcp = np.full(len(left), depth)
    mismatches = np.flatnonzero(ranks[left] != ranks[right])
    cursors = left[mismatches]
    offsets = (right - left)[mismatches]
    for step, ranks in reversed(levels[:-1]):
        for _ in range(depth // step - 1):
            cursors += step * (ranks[cursors] == ranks[cursors + offsets])
        depth = step
    lcp[mismatches] = cursors - left[mismatches]
    return lcp


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each suffix's nearest predecessor in suffix order that starts earlier in the text.

    Returns the match lengths and start positions. ``lcp`` holds each suffix's LCP length with its
    immediate predecessor. Uses vectorized pointer jumping, abandoning matches below ``min_length``.
    """
    pointer = np.arange(len(positions)) - 1
    lcp = lcp.copy()
    active = np.flatnonzero(lcp >= min_length)
    while len(active := active[positions[pointer[active]] > positions[active]]):
        skipped = pointer[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        pointer[active] = pointer[skipped]
        active = active[lcp[active] >= min_length]
    return np.where(lcp >= min_length, lcp, 0), positions[pointer]


def longest_previous_factors(
    data: np.ndarray, is_eligible: np.ndarray, min_length: int, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and start of the longest earlier match for each position.

    Both positions of a match must be set in ``is_eligible``. Lengths are capped at ``max_length``,
    and those below ``min_length`` are reported as 0. The best earlier match is the previous or the
    next smaller position in suffix order (Crochemore and Ilie, 2008).
    """
    order, levels = suffix_array(data, max_length)
    order = order[is_eligible[order]]
    lengths = np.zeros(len(data), np.int64)
    sources = np.full(len(data), -1)
    if len(order):
        lcp = np.minimum(
            common_prefix_lengths(levels, order[:-1], order[1:]), max_length
        )
        prev_lengths, prev_sources = _previous_smaller(
            order, np.append(0, lcp), min_length
        )
        reverse_matches = _previous_smaller(
            order[::-1], np.append(0, lcp[::-1]), min_length
        )
        next_lengths, next_sources = (values[::-1] for values in reverse_matches)
        lengths[order] = np.maximum(prev_lengths, next_lengths)
        sources[order] = np.where(
            prev_lengths >= next_lengths, prev_sources, next_sources
        )
    return lengths, np.where(lengths > 0, sources, -1)
