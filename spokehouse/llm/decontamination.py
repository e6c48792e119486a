"""Detect and remove training documents that overlap with a benchmark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from spokehouse.llm.columns import (
    IDENTITY_COLUMNS,
    identity_columns,
    pack_rows,
    unpack_rows,
)
from spokehouse.llm.phrase_index import build_index, find_phrases, indexed_documents
from spokehouse.operators.frames import null_safe_equal
from spokehouse.operators.lookup import Lookup
from spokehouse.sources.scratch import materialize_and_clean_up


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    *,
    min_percent: int = 5,
    **search_options: int
) -> DataFrame:
    """Measure how much of each indexed document is covered by benchmark n-gram matches.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words covered by any match),
    ``item_ids`` (sorted) and ``contaminated``, which is true when ``n_hit`` is positive and at
    least ``min_percent`` percent of all words. Documents with no words are never contaminated.

    Rows with duplicate or null IDs are each evaluated on their own text. Benchmark items with a
    null ID count towards ``n_hit`` but are omitted from ``item_ids``. ``search_options``, such as
    ``window`` and ``slop``, are passed to :func:`~spokehouse.llm.phrase_index.find_phrases`.
    """
    matches = find_phrases(index, benchmark, **search_options)
    preceding_window = (
        Window.partitionBy(*IDENTITY_COLUMNS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = greatest("start", F.max("end").over(preceding_window))
    hits = (
        matches.withColumn("new_words", greatest(col("end") - uncovered_start, lit(0)))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.sum("new_words").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        indexed_documents(index)
        .alias("document")
        .join(
            hits.alias("hit"),
            null_safe_equal("document", "hit", IDENTITY_COLUMNS),
            "left",
        )
        .select(
            "document.*",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    min_percent: int = 5,
    **search_options: int
) -> DataFrame:
    """Drop the rows flagged by :func:`measure_contamination`, preserving all input columns."""

    def find_contaminated_keys() -> DataFrame:
        index = build_index(documents)
        report = measure_contamination(
            index, benchmark, min_percent=min_percent, **search_options
        )
        return report.filter("contaminated").select(*IDENTITY_COLUMNS)

    contaminated = Lookup(
        materialize_and_clean_up(find_contaminated_keys),
        IDENTITY_COLUMNS,
        match_nulls=True,
    )
    return unpack_rows(
        contaminated.join(pack_rows(documents, *identity_columns()), "left_anti")
    )
