"""Tests for source mixing: per-source targets, exact word budgets and output rows."""

import random
from collections import Counter

import pytest

from spokehouse.llm.mixing import (
    cyclic_weights,
    mix_documents,
    plan_mix,
    source_targets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    generate_text,
    tokenize_words,
)

SCHEMA = "doc_id long, text string, source string"
MIX_OPTIONS = {"total_share": 1.5, "max_epochs": 2}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["a"] * 6 + ["B", "c", "é", None]
    rows = [
        (n, generate_text(rng, rng.randrange(1, 40)), rng.choice(sources))
        for n in range(300)
    ]
    rows += [(300 + n, text, "c") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return rows + [
        (None, "no id", "a"),
        rows[0],
        (400, None, "blank"),
        (401, generate_text(rng, 3000), "a"),
    ]


def compute_expected_targets(sizes, weights, total):
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        scale = (total - sum(targets.values())) / sum(
            weights[s] for s in uncapped_sources
        )
        capped_sources = {
            s for s in uncapped_sources if scale * weights[s] > 2 * sizes[s]
        }
        if not capped_sources:
            return targets | {s: scale * weights[s] for s in uncapped_sources}
        targets |= {s: 2 * sizes[s] for s in capped_sources}
        uncapped_sources -= capped_sources
    return targets


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, rows):
    weights = dict(cyclic_weights(frame(spark, rows, SCHEMA), (5, 2, 1)).collect())
    assert weights == {"B": 5, "a": 2, "blank": 1, "c": 5, "é": 2, None: 1}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = [("a", 10), ("b", 100), ("c", 290), ("unweighted", 0)]
    weights = [("a", 5.0), ("b", 2.0), ("c", 1.0), ("absent", 9.0)]
    targets_df = source_targets(
        spark.createDataFrame(sizes, "source string, size long"),
        spark.createDataFrame(weights, "source string, weight double"),
        **MIX_OPTIONS,
    )
    assert {r.source: r.target for r in targets_df.collect()} == dict(
        a=20, b=200, c=380, unweighted=0
    )


@pytest.mark.parametrize("large", [False, True])
def test_plan_meets_exact_budgets_and_is_deterministic(spark, rows, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    documents_df = frame(spark, rows, SCHEMA)
    weights_df = cyclic_weights(documents_df, (5, 2, 1))
    plan = plan_mix(documents_df, weights_df, **MIX_OPTIONS).collect()

    word_counts = [(doc_id, len(tokenize_words(text))) for doc_id, text, _ in rows]
    assert Counter((r.doc_id, r.size) for r in plan) == Counter(word_counts)
    sizes = {
        source: sum(r.size for r in plan if r.source == source) for _, _, source in rows
    }
    for source, target in compute_expected_targets(
        sizes, dict(weights_df.collect()), 1.5 * sum(sizes.values())
    ).items():
        source_rows = sorted(
            (r for r in plan if r.source == source), key=lambda r: (r.offset, r.size)
        )
        assert all(
            r.target == pytest.approx(target) and r.source_size == sizes[source]
            for r in source_rows
        )
        assert sum(r.taken for r in source_rows) == int(target + 0.5)
        assert all(0 <= r.taken <= 2 * r.size for r in source_rows)
        assert [r.offset for r in source_rows] == [0] + [
            r.offset + r.size for r in source_rows[:-1]
        ]
    assert Counter(
        plan_mix(documents_df.repartition(7), weights_df, **MIX_OPTIONS).collect()
    ) == Counter(plan)


@pytest.mark.parametrize("total_share", [0.4, 1.5])
def test_mix_matches_planned_word_counts_without_python_udfs(spark, rows, total_share):
    documents_df = frame(spark, rows, SCHEMA)
    weights_df = cyclic_weights(documents_df, (5, 2, 1))
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan_mix(
        documents_df, weights_df, total_share=total_share, max_epochs=2
    ).collect():
        planned_counts[row.doc_id] += row.taken
    mixed_df = mix_documents(
        documents_df, weights_df, total_share=total_share, max_epochs=2
    )
    mixed_rows = mixed_df.collect()
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    for row in mixed_rows:
        actual_counts[row.doc_id] += len(tokenize_words(row.text))
        assert text_by_id[row.doc_id].startswith(row.text) and row.epoch in (0, 1)
    assert actual_counts == planned_counts
    assert_extra_columns_preserved(mixed_rows)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_empty_mix(spark):
    documents_df = frame(spark, [], SCHEMA)
    assert (
        mix_documents(documents_df, cyclic_weights(documents_df, (1,))).collect() == []
    )
