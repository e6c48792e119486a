"""Tests that check the Jaccard similarity join and connected components against brute force."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm import near_duplicates
from spokehouse.llm.components import connected_components
from spokehouse.llm.near_duplicates import (
    JaccardJoin,
    drop_near_duplicates,
    shingle_count,
    with_components,
)
from spokehouse.llm.shingles import part_keys, shingle_sets
from spokehouse.llm.signature_tree import TreeJoin
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    apply_random_edits,
    frame,
    generate_text,
    tokenize_words,
)


def build_shingles(text, n):
    words = tokenize_words(text)
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def find_similar_pairs(texts, n, threshold):
    sets = [(doc_id, build_shingles(text, n)) for doc_id, text in enumerate(texts)]
    return {
        (left_id, right_id): len(a & b) / len(a | b)
        for (left_id, a), (right_id, b) in combinations(sets, 2)
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    }


def label_connected_components(num_nodes, pairs):
    labels = list(range(num_nodes))
    for left_id, right_id in pairs:
        min_label, max_label = sorted((labels[left_id], labels[right_id]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def corpus(seed):
    """Generate near-duplicate chains and stars near the threshold, boilerplate and edge cases."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a b", "A  b", "a b c"]
    for _ in range(20):
        text = generate_text(rng, rng.choice([4, 10, 13, 20, 31, 47, 70, 110, 250]))
        for _ in range(rng.randrange(1, 7)):
            texts.append(
                text := apply_random_edits(
                    rng, text, rng.randrange(len(text) // 250 + 2)
                )
            )
    base_text = generate_text(rng, 120)
    footer = generate_text(rng, 60)
    texts += [apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(90)]
    texts += [f"{generate_text(rng, rng.randrange(30))} {footer}" for _ in range(40)]
    rng.shuffle(texts)
    return texts


def build_tree_join(texts, n, threshold, right=0):
    members = np.arange(len(texts))
    sets = shingle_sets(pa.array(texts), n)
    return TreeJoin(sets, members[right:], members[:right], Fraction(str(threshold)))


@pytest.mark.parametrize("n, threshold", [(1, 0.5), (3, 0.9), (5, 0.8), (2, 1.0)])
def test_tree_join_matches_brute_force(n, threshold):
    texts = [text for text in corpus(n) if tokenize_words(text)]
    expected = sorted(find_similar_pairs(texts, n, threshold))
    assert (
        sorted(
            (min(a, b), max(a, b))
            for a, b, _ in build_tree_join(texts, n, threshold).pairs()
        )
        == expected
    )
    cross_pairs = sorted(
        (b, a) for a, b, _ in build_tree_join(texts, n, threshold, right=9).pairs()
    )
    assert cross_pairs == [(a, b) for a, b in expected if a < 9 <= b]
    merged_labels = build_tree_join(texts, n, threshold).merge(np.arange(len(texts)))
    assert merged_labels.tolist() == label_connected_components(len(texts), expected)


@pytest.mark.parametrize(
    "n, threshold", [(1, 0.3), (1, 0.5), (3, 0.9), (5, 0.8), (2, 1.0)]
)
def test_similar_sets_share_a_key_after_dropping_any_redundant_keys(n, threshold):
    texts = corpus(7)
    parts = part_keys(shingle_sets(pa.array(texts), n), Fraction(str(threshold)))
    keys_by_partitioning = defaultdict(list)
    for doc_id, key, num_redundant in zip(*(column.tolist() for column in parts)):
        keys_by_partitioning[doc_id, key & 1, num_redundant].append(key)
    key_counts = Counter(parts.key.tolist())
    for sort_key in (lambda key: key, lambda key: (-key_counts[key], key)):
        retained_keys = defaultdict(set)
        for (doc_id, _, num_redundant), keys in keys_by_partitioning.items():
            retained_keys[doc_id].update(sorted(keys, key=sort_key)[num_redundant:])
        assert all(
            retained_keys[a] & retained_keys[b]
            for a, b in find_similar_pairs(texts, n, threshold)
        )


def test_traversal_prunes_dissimilar_sets_and_merged_components():
    rng = random.Random(0)
    base_text = generate_text(rng, 400)
    for texts in [generate_text(rng, 50) for _ in range(1000)], [
        apply_random_edits(rng, base_text, 1) for _ in range(1000)
    ]:
        join = build_tree_join(texts, 3, 0.9)
        join.merge(np.arange(1000))
        assert join.compared < 25_000


@pytest.mark.parametrize(
    "n, threshold, tile", [(3, 0.9, 1500), (5, 0.8, 500_000), (1, 0.55, 3000)]
)
def test_join_finds_all_pairs_regardless_of_tile_size(spark, n, threshold, tile):
    texts = corpus(n)
    expected = find_similar_pairs(texts, n, threshold)
    join = JaccardJoin(
        frame(spark, enumerate(texts)),
        words_per_shingle=n,
        threshold=threshold,
        tile_shingles=tile,
    )
    labels = label_connected_components(len(texts), expected)
    assert dict(join.components().collect()) == {
        doc_id: label for doc_id, label in enumerate(labels) if label < doc_id
    }

    exact_duplicates = dict(join.copies.collect())
    assert exact_duplicates == {
        doc_id: texts.index(t)
        for doc_id, t in enumerate(texts)
        if tokenize_words(t) and texts.index(t) < doc_id
    }
    canonical_pairs = [
        (*pair, similarity)
        for pair, similarity in expected.items()
        if not exact_duplicates.keys() & pair
    ]
    assert sorted(join.pairs().collect()) == sorted(canonical_pairs)


def test_link_counts_include_exact_duplicates(spark):
    texts = corpus(2)
    texts += texts[:60] + texts[:20] * 3
    rows = [
        *enumerate(texts),
        *enumerate(texts[:30]),
        (len(texts) - 1, texts[-1]),
        (None, "one"),
    ]
    join = JaccardJoin(frame(spark, rows), tile_shingles=3000)
    expected = Counter(
        doc_id for pair in find_similar_pairs(texts, 5, 0.8) for doc_id in pair
    )
    assert sorted(join.link_counts().collect()) == sorted(expected.items())
    assert JaccardJoin(frame(spark, [])).link_counts().collect() == []


def test_large_near_duplicate_and_boilerplate_groups_skip_cross_tile_joins(
    spark, monkeypatch
):
    rng = random.Random(4)
    base_text = generate_text(rng, 300)
    footer = generate_text(rng, 60)
    texts = [f"{base_text} copy{n}" for n in range(600)]
    texts += [f"{generate_text(rng, 16)} {footer}" for _ in range(600)]
    monkeypatch.delattr(near_duplicates, "_facing_seats")
    join = JaccardJoin(frame(spark, enumerate(texts)), tile_shingles=20_000)
    assert dict(join.components().collect()) == dict.fromkeys(range(1, 600), 0)


def test_threshold_is_inclusive_and_null_or_blank_rows_are_not_grouped(
    spark, as_if_large
):
    long_text = generate_text(random.Random(1), 30_000)
    base_text = " ".join("abcdefghijkl")
    rows = [
        (9, base_text),
        (8, base_text[:-2].upper()),
        (7, base_text[4:]),
        (9, base_text),
        (None, base_text),
    ]
    rows += [
        (1, None),
        (2, None),
        (3, " "),
        (4, " "),
        (5, long_text),
        (6, long_text + " more"),
    ]
    components_df = with_components(
        frame(spark, rows), words_per_shingle=3, threshold=0.9
    )
    actual = components_df.withColumn("n", shingle_count("text", 3)).collect()
    assert len(actual) == len(rows) and all(
        row.n == len(build_shingles(row.text, 3)) for row in actual
    )
    assert {r.doc_id: r.component_id for r in actual if r.doc_id != r.component_id} == {
        9: 8,
        6: 5,
    }
    assert_extra_columns_preserved(actual)


def test_deduplication_keeps_one_document_per_component(spark):
    rows = [
        (3, "a b c d e f"),
        (2, "A b c d e f"),
        (4, "a b c d e f"),
        (5, "other"),
        (6, None),
    ]
    deduplicated_rows = drop_near_duplicates(frame(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [2, 5, 6]
    assert_extra_columns_preserved(deduplicated_rows)
    assert drop_near_duplicates(frame(spark, [])).collect() == []


def test_connected_components_labels_long_chains_with_min_node_id(spark):
    nodes = list(range(100, 160))
    random.Random(0).shuffle(nodes)
    edges = [*zip(nodes, nodes[1:]), *((n, n + 1) for n in range(60)), (70, 70)]
    labels = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert dict(labels) == dict.fromkeys(range(1, 61), 0) | dict.fromkeys(
        range(101, 160), 100
    )
