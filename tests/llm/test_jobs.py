"""Tests that check each job on sample data against its reference SQL or documented properties."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import pytest

from spokehouse.llm import jobs
from spokehouse.statements import render_statement
from tests.llm.test_repeated_passages import remove_repeats_brute_force


def table(spark, source_dir, name):
    return sorted(jobs.read_table(spark, source_dir, name).collect())


@pytest.mark.parametrize(
    "name",
    ["contamination", "nearest_vectors", "near_duplicate_groups", "archived_pages"],
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    result_df = getattr(jobs, f"run_{name}")(spark, sample_dir)
    with duckdb.connect() as connection:
        for source in ("documents", "benchmark", "embeddings", "pages"):
            connection.read_parquet(f"{sample_dir}/{source}.parquet").create_view(
                source
            )
        reference = connection.sql(render_statement(name))
        assert result_df.columns == reference.columns
        assert Counter(map(tuple, result_df.collect())) == Counter(reference.fetchall())


def test_repeated_passages_match_brute_force(spark, tiny_dir):
    documents = table(spark, tiny_dir, "documents")
    expected = []
    for row, (spans, kept_bytes) in zip(
        documents, remove_repeats_brute_force([r.text for r in documents], 200, False)
    ):
        size = len(row.text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((row.doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert sorted(jobs.run_repeated_passages(spark, tiny_dir).collect()) == expected


def test_quality_model_meets_min_recall_on_holdout_set(spark, sample_dir):
    scored_df = jobs.run_quality_scores(spark, sample_dir)
    rows = scored_df.join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    for label, min_recall in (0, 0.7), (1, 0.95):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_source_mix_upsamples_word_count_by_fifty_percent(spark, sample_dir):
    rows = jobs.run_source_mix(spark, sample_dir).collect()
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(row.size for row in rows), abs=10
    )


def test_shard_sizes_are_balanced(spark, sample_dir):
    rows = sorted(jobs.run_shard_plan(spark, sample_dir).collect())
    shard_sizes = Counter()
    for row, document in zip(rows, table(spark, sample_dir, "documents"), strict=True):
        data = document.text.encode()
        assert row[:4] == (document.doc_id, len(data) + 8, zlib.crc32(data), "bytes")
        shard_sizes[row.shard] += row.size
    assert (
        sorted(shard_sizes) == list(range(24))
        and max(shard_sizes.values()) < 1.06 * shard_sizes.total() / 24
    )


def test_every_token_is_attributed_to_a_line(spark, tiny_dir):
    rows = jobs.run_token_counts(spark, tiny_dir).collect()
    assert len(rows) == 200 and all(
        sum(s.tokens for s in r.sections) == r.n_tokens > 0 for r in rows
    )


def test_main_texts_match_article_element_blocks(spark, sample_dir):
    expected = []
    for page in table(spark, sample_dir, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(jobs.run_main_texts(spark, sample_dir).collect()) == expected
