"""Document quality scoring with a line-level conditional random field (CRF)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, size, xxhash64

from spokehouse.llm import arrays
from spokehouse.llm.columns import IDENTITY_COLUMNS, identity_columns
from spokehouse.llm.line_crf import LineModel, fit_lines
from spokehouse.llm.line_features import FEATURES, Lines, extract_line_features
from spokehouse.sources.scratch import materialize


def _lines_by_slice(texts: pa.Array) -> Iterator[Lines]:
    batches = arrays.split_batches([pa.record_batch({"text": texts})], "text")
    return (extract_line_features(batch["text"]) for batch in batches)


def _flat_line_features(text: Column) -> Column:
    """Return each line's length and features, flattened into one array in row-major order."""

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features, lengths, counts = map(np.concatenate, zip(*_lines_by_slice(texts)))
        values = np.column_stack((lengths, features))
        return arrays.list_array(
            arrays.counts_to_offsets(counts) * values.shape[1], values.ravel()
        )

    return extract_features(text)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 10_000,
    max_lines: int = 200_000,
) -> LineModel:
    """Fit a model on documents with a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    The model has only about fifty weights, so it is fitted on a sample: labelled documents ordered
    by ID hash, up to ``max_documents`` documents and ``max_lines`` lines in total. Only their line
    features are collected to the driver. Other label values are ignored, and an ID with both labels
    is treated as 0. With no training data, every text containing a word scores 0.5.
    """
    sample_key = xxhash64("doc_id")
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("long").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_documents)
    )
    features_df = materialize(
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            *identity_columns(),
            "label",
            _flat_line_features(col("text")).alias("lines"),
        )
    )
    values_per_line = len(FEATURES) + 1
    eligible_df = features_df.withColumn("drawn", sample_key).filter(
        size("lines").between(1, max_lines * values_per_line)
    )
    cutoff_df = (
        eligible_df.withColumn(
            "values_so_far", F.sum(size("lines")).over(Window.orderBy("drawn"))
        )
        .filter(col("values_so_far") <= max_lines * values_per_line)
        .agg(F.max("drawn"))
    )
    sample = eligible_df.filter(col("drawn") <= cutoff_df.scalar()).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in IDENTITY_COLUMNS])
    values = pc.list_flatten(sample["lines"]).to_numpy().reshape(-1, values_per_line)
    line_counts = pc.list_value_length(sample["lines"]).to_numpy() // values_per_line
    return fit_lines(
        Lines(values[:, 1:], values[:, 0], line_counts), sample["label"].to_numpy()
    )


def quality(model: LineModel, text: Column | str = "text") -> Column:
    """Return a struct of the text's ``score`` and its per-line quality probabilities, ``lines``.

    The score is the mean of those probabilities, weighted by line length. Blank lines are omitted,
    and a text that is null or has no words scores 0. No column other than the text is used.
    """

    @arrow_udf("struct<score: double, lines: array<float>>")
    def score(texts: pa.Array) -> pa.Array:
        predictions = (
            (*model.score(lines), lines.counts) for lines in _lines_by_slice(texts)
        )
        scores, line_probs, counts = map(np.concatenate, zip(*predictions))
        lines = arrays.list_array(
            arrays.counts_to_offsets(counts), line_probs.astype(np.float32)
        )
        return pa.StructArray.from_arrays([scores, lines], ["score", "lines"])

    return score(text)


def filter_by_quality(
    documents: DataFrame, model: LineModel, min_score: float = 0.7
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, preserving all columns."""
    return documents.filter(quality(model)["score"] >= min_score)
