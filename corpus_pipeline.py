"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the source table
directory. Run it as ``spark-submit corpus_pipeline.py SOURCE_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from spokehouse.llm import jobs
from spokehouse.llm.columns import utf8
from spokehouse.llm.decontamination import drop_contaminated
from spokehouse.llm.mixing import cyclic_weights, mix_documents
from spokehouse.llm.near_duplicates import drop_near_duplicates
from spokehouse.llm.quality import filter_by_quality
from spokehouse.llm.sharding import assign_shards, write_shards
from spokehouse.session import create_session
from spokehouse.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line-level quality model, including those with no words."""
    return filter_by_quality(
        docs, jobs.train_quality_model(docs, sf_dir), jobs.MIN_QUALITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, words_per_shingle=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by benchmark n-grams."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents so that each source meets its word budget exactly."""
    weights = cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    mixed = mix_documents(docs, weights, epoch_column=None, **jobs.MIX_OPTIONS)
    with_char_counts = mixed.withColumn("n_chars", length("text").cast("long"))
    return with_char_counts if "n_chars" in docs.columns else mixed


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``, keeping identical texts in the same shard."""
    return assign_shards(
        docs,
        jobs.NUM_SHARDS,
        size=jobs.stored_size(),
        group=utf8("text"),
        order=col("doc_id"),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("source_dir", help="folder of documents, labels and benchmark")
    parser.add_argument("output_dir", help="new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(create_session(), arguments.source_dir), arguments.output_dir)
