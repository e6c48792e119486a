"""Tests for the output of each corpus pipeline stage, including edge-case and empty inputs."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from spokehouse.llm.jobs import read_table
from spokehouse.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    generate_text,
    tokenize_words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write synthetic source tables and return their directory.

    Documents 0-99 are clean, 100-139 are low quality, 200-201 are exact or near duplicates,
    300 contains a benchmark item, and 400-402 have null or blank text. Document 5 appears twice.
    """
    rng = random.Random(0)
    texts = {n: generate_text(rng, 200) for n in range(100)}
    texts |= {n: generate_text(rng, 200).replace(" ", "### ") for n in range(100, 140)}
    benchmark_text = generate_text(rng, 30)
    texts |= {
        200: texts[1],
        201: texts[2] + " w1",
        300: f"{generate_text(rng, 170)} {benchmark_text}",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS[:3], 400))
    rows = [
        (n, text, None, [None, "a", "a", "b"][n % 4], None) for n, text in texts.items()
    ]
    tables = {
        "documents": frame(spark, [*rows, rows[5]], SCHEMA).withColumn(
            "epoch", lit("extra")
        ),
        "labels": frame(
            spark, [(n, int(n < 100)) for n in range(140)], "doc_id long, quality int"
        ),
        "benchmark": frame(spark, [(1, benchmark_text)], "item_id long, text string"),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, folder):
    documents_df = read_table(spark, folder, "documents")
    input_dtypes = documents_df.dtypes
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = materialize(stage(spark, documents_df, folder))
        stage_outputs[name] = documents_df.collect()

    def count_ids(stage_name):
        return Counter(row.doc_id for row in stage_outputs[stage_name])

    clean_ids = Counter([*range(100), 5])
    assert count_ids("quality") == clean_ids + Counter([200, 201, 300])
    assert count_ids("near_duplicates") == clean_ids + Counter([300])
    assert count_ids("decontamination") == clean_ids
    assert sum(
        len(tokenize_words(row.text)) for row in stage_outputs["mixing"]
    ) == pytest.approx(30_300, abs=2)
    assert all(
        row.n_chars == len(row.text) and row.epoch == "extra"
        for row in stage_outputs["mixing"]
    )
    assert count_ids("sharding") == count_ids("mixing")
    assert len({(row.shard, row.slot) for row in stage_outputs["sharding"]}) == len(
        stage_outputs["mixing"]
    )
    assert_extra_columns_preserved(stage_outputs["sharding"])


def test_empty_inputs_return_empty_output(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, folder, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
