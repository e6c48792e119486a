"""Tests that a heavily duplicated row is processed once and every duplicate gets the result."""

import random

import pytest
from pyspark.sql.functions import lit

from spokehouse.llm.columns import identity_columns
from spokehouse.llm.near_duplicates import JaccardJoin
from spokehouse.llm.repeated_passages import remove_repeats
from spokehouse.llm.repeated_rows import DuplicateRows
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text

TEXT = generate_text(random.Random(0), 103)
REPEATS = 30_000


@pytest.fixture
def flooded(spark):
    duplicates_df = spark.range(REPEATS).select(lit(1).cast("long"), lit(TEXT))
    return spark.createDataFrame(
        [(2, f"{TEXT} more"), (3, "other")], DOCUMENT_SCHEMA
    ).union(duplicates_df)


def test_deduplicates_on_id_and_text(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (None, None),
        (None, None),
        (None, "a"),
    ]
    documents_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    actual = (
        DuplicateRows(documents_df.select(*identity_columns()))
        .once_each(documents_df)
        .collect()
    )
    assert len(actual) == len(set(rows)) and set(actual) == set(rows)


def test_duplicate_rows_are_not_compared_with_each_other(flooded):
    assert JaccardJoin(flooded).pairs().collect() == [(1, 2, 0.99)]


def test_shared_passage_is_removed_from_every_duplicate_row(flooded):
    counts_df = (
        remove_repeats(flooded, keep_first=False).groupBy("doc_id", "kept_text").count()
    )
    assert sorted(counts_df.collect()) == [
        (1, "", REPEATS),
        (2, " more", 1),
        (3, "other", 1),
    ]
