"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "ÄÖ Ü x \x00 🙂 end"]
# Names that the operators use internally for temporary columns.
COLLIDING_COLUMNS = (
    "row key size group weight offset range ranges unit place words last epochs bytes start end"
    " spans text_hash label home tree block id vector lines payload content"
).split()


def frame(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with temporary columns."""
    df = spark.createDataFrame(list(rows), schema)
    return df.withColumns(
        {name: lit("extra") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete up to ``num_edits`` words."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) or 1)
        words[pos : pos + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split a text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def assert_extra_columns_preserved(rows) -> None:
    """Assert that the extra columns added by :func:`frame` are unchanged."""
    assert rows and all(
        row[name] == "extra" for row in rows for name in COLLIDING_COLUMNS
    )
