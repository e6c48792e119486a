"""Task-local Jaccard similarity join using a dual traversal of two signature trees.

Each set has a bitmap of its tokens. A tree node stores the bitwise OR of the bitmaps in its subtree
and the range of their set sizes. The bits that two nodes share give an upper bound on the overlap
between any two sets from their subtrees. If that bound cannot meet the threshold, the node pair is
pruned along with all its descendant pairs.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from spokehouse.llm import arrays
from spokehouse.llm.shingles import ShingleSets

FANOUT = 4
_BITS_PER_TOKEN = 16
_WORDS_PER_BATCH = 1 << 16


class Level(NamedTuple):
    """The nodes at one height of a tree. The children of node n start at index ``n * FANOUT``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray  # maximum number of bit collisions within any one set


def build_leaf_signatures(sets: ShingleSets) -> Level:
    """Build one leaf per set. Tokens unique to one set cannot add to an overlap, so get no bit."""
    sizes = sets.sizes()
    _, token_ids, doc_freqs = np.unique(
        sets.tokens, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs > 1
    num_words = -(-max(min(is_shared.sum(), _BITS_PER_TOKEN * sizes.max()), 1) // 64)
    shared_mask = is_shared[token_ids]
    set_ids = arrays.counts_to_group_ids(sizes)[shared_mask]
    bit = (np.cumsum(is_shared)[token_ids[shared_mask]] - 1) % (64 * num_words)
    bitmaps = np.zeros((len(sizes), num_words), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_ids, bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64)
    )
    collisions = np.bincount(set_ids, minlength=len(sizes)) - _popcount(bitmaps)
    return Level(bitmaps, sizes, sizes, collisions)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


class SignatureTree:
    """A signature tree over a subset of the leaves, sorted by set size and then bitmap popcount."""

    def __init__(self, leaves: Level, members: np.ndarray, height: int):
        order = np.lexsort(
            (_popcount(leaves.bitmaps[members]), leaves.smallest[members])
        )
        self.members = members[order]
        self.levels = [Level(*(column[self.members] for column in leaves))]
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        for _ in range(height):
            children = self.levels[-1]
            starts = np.arange(0, len(children.smallest), FANOUT)
            self.levels.append(
                Level(*(f.reduceat(c, starts) for f, c in zip(reducers, children)))
            )

    def common_labels(self, labels: np.ndarray, height: int) -> np.ndarray:
        """Return the label shared by all sets under each node at ``height``, or -1 if mixed."""
        member_labels = labels[self.members]
        starts = np.arange(0, len(member_labels), FANOUT**height)
        min_labels = np.minimum.reduceat(member_labels, starts)
        return np.where(
            min_labels == np.maximum.reduceat(member_labels, starts), min_labels, -1
        )


class TreeJoin:
    """Join the sets indexed by ``left`` and ``right``, or self-join if ``right`` is empty."""

    def __init__(
        self,
        sets: ShingleSets,
        left: np.ndarray,
        right: np.ndarray,
        threshold: Fraction,
    ):
        self.compared = 0
        self._sets = sets
        self._sizes = sets.sizes()
        self._threshold = threshold
        self._height = 0
        while FANOUT**self._height < max(len(left), len(right)):
            self._height += 1
        leaves = build_leaf_signatures(sets)
        self._left = SignatureTree(leaves, left, self._height)
        self._right = (
            SignatureTree(leaves, right, self._height) if len(right) else self._left
        )

    def pairs(self) -> Iterator[tuple[int, int, int]]:
        """Yield each pair of sets that meets the threshold exactly once, with its overlap."""
        for left_id, right_id in self._candidates(lambda *_: False):
            overlap = self._sets.overlap(left_id, right_id)
            if self._reaches(overlap, self._sizes[left_id], self._sizes[right_id]):
                yield left_id, right_id, overlap

    def merge(self, labels: np.ndarray) -> np.ndarray:
        """Assign each connected component its minimum label. Labels must be non-negative.

        Node pairs whose sets already share one label are skipped, so a large cluster of
        near-duplicates takes roughly one comparison per member.
        """
        labels = labels.copy()

        def in_same_component(
            height: int, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            left_labels = self._left.common_labels(labels, height)[left]
            return (left_labels >= 0) & (
                left_labels == self._right.common_labels(labels, height)[right]
            )

        for left_id, right_id in self._candidates(in_same_component):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            if min_label < max_label:
                overlap = self._sets.overlap(left_id, right_id)
                if self._reaches(overlap, self._sizes[left_id], self._sizes[right_id]):
                    labels[labels == max_label] = min_label
        return labels

    def _reaches(self, overlap, left_size, right_size):
        """Return whether sets of at least these sizes can meet the threshold with this overlap."""
        union = np.maximum(
            left_size + right_size - overlap, np.maximum(left_size, right_size)
        )
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )

    def _candidates(
        self, should_skip: Callable[..., np.ndarray | bool]
    ) -> Iterator[tuple[int, int]]:
        """Yield the set pairs that survive pruning, visiting node pairs depth-first in batches."""
        batch_size = max(_WORDS_PER_BATCH // self._left.levels[0].bitmaps.shape[1], 1)
        left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
        stack = [(self._height, np.zeros(1, int), np.zeros(1, int))]
        while stack:
            height, left, right = stack.pop()
            left_level = self._left.levels[height]
            right_level = self._right.levels[height]
            is_valid = (left < len(left_level.smallest)) & (
                right < len(right_level.smallest)
            )
            if self._left is self._right:
                is_valid &= left <= right if height else left < right
            left, right = left[is_valid], right[is_valid]
            is_pending = np.broadcast_to(
                np.logical_not(should_skip(height, left, right)), left.shape
            )
            left, right = left[is_pending], right[is_pending]

            self.compared += len(left)
            max_overlap = _popcount(
                left_level.bitmaps[left] & right_level.bitmaps[right]
            )
            max_overlap += np.minimum(
                left_level.hidden[left], right_level.hidden[right]
            )
            max_overlap = np.minimum(
                max_overlap,
                np.minimum(left_level.largest[left], right_level.largest[right]),
            )
            is_candidate = self._reaches(
                max_overlap, left_level.smallest[left], right_level.smallest[right]
            )
            left = left[is_candidate]
            right = right[is_candidate]
            if height == 0:
                left_ids = self._left.members[left]
                right_ids = self._right.members[right]
                yield from zip(left_ids.tolist(), right_ids.tolist())
                continue
            left = (left[:, None] * FANOUT + left_child).ravel()
            right = (right[:, None] * FANOUT + right_child).ravel()
            # Compare one node against all others first to merge near-duplicate clusters early.
            order = np.argsort(left, kind="stable")
            for start in reversed(range(0, len(left), batch_size)):
                batch = order[start : start + batch_size]
                stack.append((height - 1, left[batch], right[batch]))
