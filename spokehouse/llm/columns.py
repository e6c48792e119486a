"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_count, sha2, struct, unhex

# Word separators, written for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITE_SPACE}]+"

# Composite key that distinguishes documents even when their IDs are null or duplicated.
IDENTITY_COLUMNS = ("doc_id", "text_hash")
IDENTITY_SCHEMA = "doc_id long, text_hash int"


def identity_columns(
    doc_id: Column | str = "doc_id", text: Column | str = "text"
) -> list[Column]:
    """Return the column expressions for ``IDENTITY_COLUMNS``."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return [doc_id.cast("long").alias("doc_id"), F.hash(text).alias("text_hash")]


def utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def fingerprint(data: Column) -> Column:
    """Return the SHA-256 digest of a binary value, for use as a grouping key."""
    return unhex(sha2(data, 256))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def pack_rows(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest the input in a ``row`` struct and add ``extra_columns`` without name collisions."""
    return df.select(struct("*").alias("row"), *extra_columns)


def unpack_rows(packed_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``result_columns``, replacing columns of the same name."""
    row = col("row")
    for name, value in result_columns.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")
