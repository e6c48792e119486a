"""M-tree index (Ciaccia, Patella and Zezula, 1997) over the vectors of a single task.

Each routing entry points to a subtree and stores its centre, its covering radius and its distance
to the parent centre. Leaf entries are the vectors themselves.

The inner product is not a metric, so each vector is augmented with one coordinate that gives all
vectors in a tree the same norm M, and queries are padded with a zero. The nearest neighbours then
have the highest scores, since ``distance² = |query|² + M² - 2 * score``.
"""

import heapq
from typing import NamedTuple

import numpy as np

LEAF_ENTRIES = 256
INNER_ENTRIES = 8
_NO_ID = np.iinfo(np.int64).max
# Slack added to each bound, relative to the vector norms, so rounding errors never prune a tie.
_TOLERANCE = 1e-6


class TreeNode(NamedTuple):
    """An M-tree node."""

    is_leaf: bool
    refs: np.ndarray  # vector ids in a leaf, otherwise child node indices
    points: np.ndarray  # one augmented vector per entry
    radii: np.ndarray
    parent_distances: np.ndarray


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - centre, axis=1)


def _partition_points(
    points: np.ndarray, indices: np.ndarray, max_groups: int, leaf_size: int
) -> list[np.ndarray]:
    """Partition ``indices`` into at most ``max_groups`` groups by repeatedly splitting the largest.

    Each split uses two distant pivots. Both sides get at least a tenth of the group, so duplicate
    vectors cannot produce a degenerate tree.
    """
    groups = [indices]
    while len(groups) < max_groups and len(groups[-1]) > leaf_size:
        group = groups.pop()
        group_points = points[group]
        left_pivot = group_points[(group_points @ group_points[0]).argmin()]
        right_pivot = group_points[(group_points @ left_pivot).argmin()]
        projections = group_points @ (right_pivot - left_pivot)
        min_size = -(-len(group) // 10)
        split_idx = np.clip(
            np.count_nonzero(projections < 0), min_size, len(group) - min_size
        )
        groups = sorted(
            [*groups, *np.split(group[np.argsort(projections)], [split_idx])], key=len
        )
    return groups


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_entries: int = LEAF_ENTRIES
) -> list[TreeNode]:
    """Bulk-load a tree top-down. The root (node 0) has a single entry covering all vectors."""
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    points = np.column_stack((vectors, np.sqrt(squared_norms.max() - squared_norms)))
    nodes: list[TreeNode | None] = []

    def add_node(groups: list[np.ndarray], parent_centre: np.ndarray) -> int:
        node_id = len(nodes)
        nodes.append(None)
        centres, radii, children = [], [], []
        for indices in groups:
            cluster = points[indices]
            centre = cluster[(cluster @ cluster.mean(axis=0)).argmax()].copy()
            dists = _distances(cluster, centre)
            if len(indices) > leaf_entries:
                subgroups = _partition_points(
                    points, indices, INNER_ENTRIES, leaf_entries
                )
                children.append(add_node(subgroups, centre))
            else:
                children.append(len(nodes))
                nodes.append(
                    TreeNode(True, ids[indices], cluster, np.zeros(len(cluster)), dists)
                )
            centres.append(centre)
            radii.append(dists.max())
        centres = np.array(centres)
        parent_dists = _distances(centres, parent_centre)
        nodes[node_id] = TreeNode(
            False, np.array(children), centres, np.array(radii), parent_dists
        )
        return node_id

    add_node([np.arange(len(ids))], points[0])
    return nodes


class BestFirstSearch:
    """Best-first k-nearest-neighbour search of one tree for a batch of queries.

    Nodes are queued with their active queries and visited in order of lower-bound distance. A node
    is pruned for a query if that bound exceeds the distance to its current k-th best vector. An
    entry is pruned without scoring if ``|d(query, parent) - d(entry, parent)| - radius`` does.
    """

    def __init__(
        self,
        nodes: list[TreeNode],
        query_ids: np.ndarray | None,
        queries: np.ndarray,
        k: int,
    ):
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), _NO_ID)
        self.computed = 0
        self._own_ids = query_ids
        self._queries = np.column_stack((queries, np.zeros(len(queries))))
        root_centre = nodes[0].points[0]
        self._squares = (
            np.einsum("ij,ij->i", queries, queries) + root_centre @ root_centre
        )
        self._reach = np.full(len(queries), np.inf)

        query_indices = np.arange(len(queries))
        unknown_dists = np.full(len(queries), np.nan)
        heap = [(0.0, 0, query_indices, unknown_dists, np.zeros(len(queries)))]
        while heap:
            _, node_id, active, parent_dists, lower_bound = heapq.heappop(heap)
            in_range = lower_bound <= self._reach[active]
            for entry in self._visit(
                nodes[node_id], active[in_range], parent_dists[in_range]
            ):
                heapq.heappush(heap, entry)

    def _distance(self, squared_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(squared_norms - 2 * scores, 0))

    def _visit(
        self, node: TreeNode, active: np.ndarray, parent_dists: np.ndarray
    ) -> list[tuple]:
        min_dists = np.abs(parent_dists[:, None] - node.parent_distances) - node.radii
        unpruned = ~(min_dists > self._reach[active, None])
        active = active[unpruned.any(axis=1)]
        entries = np.flatnonzero(unpruned.any(axis=0))
        scores = self._queries[active] @ node.points[entries].T
        self.computed += scores.size
        if node.is_leaf:
            self._offer(active, node.refs[entries], scores)
            return []
        dist_matrix = self._distance(self._squares[active, None], scores)
        children = []
        for entry, dists in zip(entries, dist_matrix.T):
            bound = dists - node.radii[entry]
            in_range = bound <= self._reach[active]
            if in_range.any():
                child_id = int(node.refs[entry])
                bound = bound[in_range]
                children.append(
                    (bound.min(), child_id, active[in_range], dists[in_range], bound)
                )
        return children

    def _offer(self, active: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a leaf's scores into the top k, highest first, breaking ties by smallest id."""
        k = self.scores.shape[1]
        threshold = self.scores[active, -1]
        if len(ids) > 2 * k and np.isinf(threshold).any():
            # Until a query has k results, filter on the leaf's k-th best to keep the merge small.
            if self._own_ids is not None:
                scores = np.where(self._own_ids[active, None] == ids, -np.inf, scores)
            threshold = np.maximum(threshold, np.partition(scores, -k, axis=1)[:, -k])
        row, entry = np.nonzero(scores >= threshold[:, None])
        query = active[row]
        score = scores[row, entry]
        candidate_ids = ids[entry]
        is_better = (score > self.scores[query, -1]) | (
            candidate_ids < self.ids[query, -1]
        )
        if self._own_ids is not None:
            is_better &= candidate_ids != self._own_ids[query]
        updated, counts = np.unique(query[is_better], return_counts=True)

        query = np.concatenate((np.repeat(updated, k), query[is_better]))
        score = np.concatenate((self.scores[updated].ravel(), score[is_better]))
        candidate_ids = np.concatenate(
            (self.ids[updated].ravel(), candidate_ids[is_better])
        )
        offsets = np.cumsum(counts + k) - (counts + k)
        top_k = np.lexsort((candidate_ids, -score, query))[
            offsets[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = score[top_k], candidate_ids[top_k]
        squared_norms = self._squares[updated]
        slack = _TOLERANCE * np.sqrt(squared_norms)
        self._reach[updated] = (
            self._distance(squared_norms, self.scores[updated, -1]) + slack
        )
