"""Jobs that run the corpus operators on a source directory with production settings.

The directory contains these Parquet tables: ``documents`` (doc_id, text, source), ``labels``
(doc_id, quality), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from spokehouse.llm.columns import utf8
from spokehouse.llm.decontamination import measure_contamination
from spokehouse.llm.line_crf import LineModel
from spokehouse.llm.main_text import main_text
from spokehouse.llm.mixing import cyclic_weights, plan_mix
from spokehouse.llm.near_duplicates import shingle_count, with_components
from spokehouse.llm.phrase_index import build_index
from spokehouse.llm.quality import fit_quality_model, quality
from spokehouse.llm.repeated_passages import remove_repeats
from spokehouse.llm.sharding import assign_shards
from spokehouse.llm.token_counts import tokenizer_path, with_token_counts
from spokehouse.llm.vector_search import build_forest, top_k
from spokehouse.llm.web_archives import WebArchive
from spokehouse.sources.scratch import new_scratch_location

SOURCE_WEIGHTS = (5, 2, 1)
MIX_OPTIONS = {"total_share": 1.5, "max_epochs": 2}
MIN_QUALITY = 0.7
NUM_SHARDS = 24
ROW_OVERHEAD_BYTES = 8
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set reserved for testing."""
    return crc32(utf8(col("doc_id").cast("string"))) % 4 == 2


def train_quality_model(documents: DataFrame, source_dir: str) -> LineModel:
    """Train the quality model on the labels in ``source_dir``, excluding the holdout set."""
    labels = read_table(documents.sparkSession, source_dir, "labels")
    return fit_quality_model(documents, labels.filter(~is_held_out()))


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes, including row overhead."""
    return octet_length(utf8("text")).cast("long") + ROW_OVERHEAD_BYTES


def run_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan a data mix of 150% of the corpus word count, with at most two epochs per source."""
    documents = read_table(spark, source_dir, "documents")
    return plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHTS), **MIX_OPTIONS)


def run_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how much of each document is covered by word 13-grams from the benchmark."""
    index = build_index(read_table(spark, source_dir, "documents"))
    report = measure_contamination(index, read_table(spark, source_dir, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def run_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th quantized embedding."""

    def quantize(component: Column) -> Column:
        # floor() returns a long, so guard it to preserve NaN and infinity.
        scaled = 64 * component.cast("double")
        return when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).otherwise(
            scaled
        )

    embeddings = read_table(spark, source_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    neighbours = top_k(
        build_forest(vectors), vectors.filter(col("vec_id") % 20 == 0), 20
    )
    return neighbours.withColumn("score", col("score").try_cast("long"))


def run_near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a 90% similarity threshold."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    grouped = with_components(documents, words_per_shingle=3, threshold=0.9)
    return grouped.select(
        "doc_id", shingle_count("text", 3).alias("n_shingles"), "component_id"
    )


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report what remains of each document after removing all repeated 200-byte substrings."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    n_bytes = octet_length(utf8("text")).cast("long")
    return remove_repeats(documents, min_length=200, keep_first=False).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def run_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count each document's tokens and attribute them to its lines."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    token_counts = with_token_counts(
        documents, tokenizer_file or tokenizer_path(TOKENIZER_FILE)
    )
    return token_counts.select("doc_id", "tokens.*")


def run_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the quality model on 75% of the labels and score every document."""
    documents = read_table(spark, source_dir, "documents")
    score = quality(train_quality_model(documents, source_dir))["score"]
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def run_shard_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    metadata = read_table(spark, source_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        xxhash64(utf8("text")).alias("content"),
    )
    assignments = assign_shards(
        metadata,
        NUM_SHARDS,
        size=col("size"),
        group=col("content"),
        order=col("doc_id"),
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def run_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_table(spark, source_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def run_archived_pages(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to a web archive (in scratch space by default) and return its catalogue."""
    archive = WebArchive(spark, target or new_scratch_location(spark))
    archive.write(read_table(spark, source_dir, "pages"))
    return archive.catalogue().drop("record_id", "url")
