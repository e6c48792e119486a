"""Tests for the line-level quality CRF: exact marginals and training on document-level labels."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm import quality as training
from spokehouse.llm.jobs import MIN_QUALITY
from spokehouse.llm.line_crf import ChainBatch
from spokehouse.llm.line_features import FEATURES, extract_line_features
from spokehouse.llm.quality import fit_quality_model, filter_by_quality, quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


def line(rng, is_clean):
    """Generate a sentence if ``is_clean`` is true, otherwise a symbol-heavy, low-quality line."""
    text = generate_text(rng, rng.randrange(10, 30))
    return f"{text.capitalize()}." if is_clean else text.replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(n, int(n % 3 > 0)) for n in range(400)]
    rows = [
        (
            n,
            "\n".join(
                line(rng, label != (rng.random() < 0.03))
                for _ in range(rng.randrange(1, 8))
            ),
        )
        for n, label in labels
    ]
    documents_df = frame(spark, [*rows, rows[0], (500, None), (None, "no id")])
    edge_case_labels = [(500, 1), (1, None), (None, 1), (2, 7), (999, 0), labels[0]]
    return fit_quality_model(
        documents_df,
        frame(spark, labels + edge_case_labels, LABEL_SCHEMA),
        max_documents=300,
    )


@pytest.mark.parametrize("coupling", [-0.7, 0.0, 1.3])
def test_marginals_match_brute_force(coupling):
    counts = np.array([3, 0, 1, 6, 2])
    unary_scores = np.random.default_rng(1).normal(size=12) * 2
    expected = []
    for chain_scores in np.split(unary_scores, np.cumsum(counts)[:-1]):
        labels = np.array(list(product((-1, 1), repeat=len(chain_scores))))
        weights = np.exp(
            labels @ chain_scores
            + coupling * (labels[:, 1:] * labels[:, :-1]).sum(axis=1)
        )
        expected += list(weights @ (labels == 1) / weights.sum())
    assert ChainBatch(counts).marginals(unary_scores, coupling) == pytest.approx(
        expected
    )


def test_line_features_are_independent_of_batch():
    text = "Go go go go go\n\n 12 $$ \nGo go go go go"
    single = extract_line_features(pa.array([text]))
    features = dict(zip(FEATURES, single.features.T.tolist()))
    assert single.lengths.tolist() == [14, 5, 14]
    assert (features["digits"], features["symbols"]) == ([0, 0.4, 0], [0, 0.4, 0])
    assert (features["doubled_words"], features["repeated_line"]) == (
        [0.8, 0, 0.8],
        [0, 0, 1],
    )
    batched = extract_line_features(pa.array(["skipped", "go go", None, text]).slice(1))
    assert (
        batched.counts.tolist() == [1, 0, 3]
        and (batched.features[1:] == single.features).all()
    )


def test_filter_classifies_unseen_texts_and_preserves_columns(spark, model):
    rng = random.Random(1)
    rows = [
        (n, "\n".join(line(rng, n % 2) for _ in range(1 + n % 5))) for n in range(60)
    ]
    filtered_rows = filter_by_quality(frame(spark, rows), model).collect()
    assert sorted(row.doc_id for row in filtered_rows) == list(range(1, 60, 2))
    assert_extra_columns_preserved(filtered_rows)


def test_score_is_length_weighted_mean_of_line_marginals(spark, model):
    rng = random.Random(2)
    lines = [line(rng, is_clean) for is_clean in [True] * 4 + [False] * 4]
    scored = frame(spark, [(1, "\n".join(lines))]).select(quality(model)).first()[0]
    assert scored.lines[1] > 0.8 and scored.lines[6] < 0.2
    assert scored.score == pytest.approx(
        np.average(scored.lines, weights=list(map(len, lines)))
    )


def test_scores_edge_case_and_very_long_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, "Short line.\n" * 30_000]
    scores = dict(
        frame(spark, enumerate(texts))
        .select("doc_id", quality(model)["score"])
        .collect()
    )
    assert [scores[n] for n in range(3)] == [0, 0, 0] and all(
        0 <= s <= 1 for s in scores.values()
    )
    assert filter_by_quality(frame(spark, []), model).collect() == []


def test_long_or_unpunctuated_clean_text_meets_quality_threshold(model):
    rng = random.Random(3)
    texts = [
        "\n".join(line(rng, True) for _ in range(20_000)),
        generate_text(rng, 5000),
    ]
    assert min(model.score(extract_line_features(pa.array(texts)))[0]) >= MIN_QUALITY


@pytest.mark.parametrize(
    "bounds, examples", [({"max_documents": 7}, 7), ({"max_lines": 10}, 3)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, examples):
    monkeypatch.setattr(
        training, "fit_lines", lambda lines, _labels: lines.counts.tolist()
    )
    documents_df = frame(spark, [(n, "a\nb\nc") for n in range(30)])
    labels_df = frame(spark, [(n, 1) for n in range(60)], LABEL_SCHEMA)
    assert fit_quality_model(documents_df, labels_df, **bounds) == [3] * examples


def test_empty_training_set_yields_neutral_score(spark):
    documents_df = frame(spark, [(1, "Some text")])
    model = fit_quality_model(documents_df, frame(spark, [], LABEL_SCHEMA))
    assert documents_df.select(quality(model)["score"]).first()[0] == 0.5
