"""Tests for M-trees and exact top-k search, validated against brute force."""

import numpy as np
import pytest

from spokehouse.llm.metric_tree import BestFirstSearch, build_tree
from spokehouse.llm.vector_search import build_forest, top_k
from tests.llm.corpora import frame

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def clustered(count, dim=8):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, dim)) * 1000
    return np.floor(
        centres[rng.integers(30, size=count)] + rng.normal(size=(count, dim)) * 20
    )


def test_tree_has_correct_covering_radii_and_parent_distances():
    pages = build_tree(np.arange(900), clustered(900), leaf_entries=8)

    def check_subtree(page_id, centre):
        page = pages[page_id]
        assert page.parent_distances == pytest.approx(
            np.linalg.norm(page.points - centre, axis=1)
        )
        if page.is_leaf:
            return page.points
        child_vectors = [
            check_subtree(child, point) for child, point in zip(page.refs, page.points)
        ]
        for vectors, point, radius in zip(child_vectors, page.points, page.radii):
            assert np.linalg.norm(vectors - point, axis=1).max() == pytest.approx(
                radius
            )
        return np.concatenate(child_vectors)

    assert len(check_subtree(pages[0].refs[0], pages[0].points[0])) == 900


@pytest.mark.parametrize("leaf_entries", [4, 64])
def test_search_is_exact_and_prunes_most_clustered_vectors(leaf_entries):
    vectors = clustered(3000)
    search = BestFirstSearch(
        build_tree(np.arange(3000), vectors, leaf_entries), None, vectors[:50], 5
    )
    assert (
        search.ids == np.argsort(-vectors[:50] @ vectors.T, kind="stable")[:, :5]
    ).all()
    assert search.computed < 0.3 * 50 * 3000


@pytest.mark.parametrize("k, leaf_entries", [(3, 16), (20, 4), (1000, 16)])
def test_top_k_matches_brute_force_with_ties_duplicates_and_invalid_vectors(
    spark, k, leaf_entries
):
    rng = np.random.default_rng(k)
    valid = [
        *rng.integers(-2, 3, (200, 4)).astype(float).tolist(),
        *[[2.0, 2.0, 1.0, 0.0]] * 100,
    ]
    valid = dict(enumerate([*valid, [0.0] * 4, [], [1.0], [1.0] * 9], -5))
    invalid = [
        (500, None),
        (501, [None, 1.0]),
        (502, [np.nan]),
        (503, [-np.inf]),
        (None, [9.0] * 4),
    ]
    queries = [(n, vector) for n, vector in valid.items() if n % 9 == 0 or n > 290]
    forest = build_forest(
        frame(spark, [*valid.items(), *invalid], VECTOR_SCHEMA),
        tree_components=900,
        leaf_entries=leaf_entries,
    )
    actual_df = top_k(
        forest,
        frame(spark, queries + queries[:2] + invalid, VECTOR_SCHEMA),
        k,
        block_components=200,
    )

    expected = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in valid.items()
            if n != query_id
        ]
        expected += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    assert sorted(actual_df.collect()) == sorted(expected)


def test_top_k_handles_empty_inputs_and_self_matches(spark):
    empty_df = frame(spark, [], VECTOR_SCHEMA)
    single_df = frame(spark, [(1, [3.0])], VECTOR_SCHEMA)
    for vectors_df, queries_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert top_k(build_forest(vectors_df), queries_df, 2).collect() == []
    assert top_k(
        build_forest(single_df), single_df, 2, skip_own_id=False
    ).collect() == [(1, 1, 1, 9.0)]
