"""Write well-formed lines to a parsed table and malformed lines to a quarantine table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, xxhash64

from spokehouse.operators.frames import cached, union_all
from spokehouse.operators.lookup import Lookup
from spokehouse.sources.schemas import LINE_SCHEMA
from spokehouse.sources.scratch import materialize
from spokehouse.sources.warehouse import Table

MALFORMED = "MALFORMED"
MISSING_VALUE = "MISSING_VALUE"

# A redelivered file gets a new load time, so it is treated as a new delivery.
DELIVERY_KEY = ("file_name", "load_ts")


def get_new_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``incoming`` minus ``stored``, preserving duplicates as in ``EXCEPT ALL``.

    Deliveries are first compared by row count and checksum. Only partially stored deliveries are
    shuffled and compared row by row.
    """

    def compute_digests(rows: DataFrame, name: str) -> DataFrame:
        checksum = F.sum(xxhash64(*incoming.columns).cast("decimal(28)"))
        return rows.groupBy(*DELIVERY_KEY).agg(struct(count("*"), checksum).alias(name))

    pending_deliveries = materialize(
        compute_digests(incoming, "landed")
        .join(compute_digests(stored, "stored"), list(DELIVERY_KEY), "left")
        .filter(~col("landed").eqNullSafe(col("stored")))
        .select(*DELIVERY_KEY, isnull("stored").alias("is_new"))
    )
    new_deliveries, partial_deliveries = (
        Lookup(pending_deliveries.filter(cond), DELIVERY_KEY)
        for cond in ("is_new", "NOT is_new")
    )
    ingested_rows = partial_deliveries.join(
        stored.select(*incoming.columns), "left_semi"
    )
    remaining_rows = partial_deliveries.join(incoming, "left_semi").exceptAll(
        ingested_rows
    )
    return new_deliveries.join(incoming, "left_semi").unionByName(remaining_rows)


def _get_source_lines(rows: DataFrame) -> DataFrame:
    """Return the source lines of stored rows, keeping only each report's first language entry."""
    if "lang_index" in rows.columns:
        rows = rows.filter(coalesce("lang_index", lit("0")) == "0")
    return rows.select(*LINE_SCHEMA.names)


def ingest_lines(
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    parsed: Table,
    quarantine: Table,
) -> DataFrame:
    """Parse and store lines not yet ingested; return validation results for all stored lines.

    The two output tables also track which lines have been ingested. A file may therefore arrive
    in parts, and a run that fails between the two writes is safe to retry.
    """
    ingested = [
        t.read(t.partitions_of(lines)) for t in (parsed, quarantine) if t.exists()
    ]
    pending = (
        get_new_rows(lines, union_all(map(_get_source_lines, ingested)))
        if ingested
        else lines
    )
    is_malformed = col("error_reason").eqNullSafe(MALFORMED)
    with cached(parse(pending)) as parse_results:
        malformed = parse_results.filter(is_malformed).select(
            *LINE_SCHEMA.names, "error_reason"
        )
        quarantine.append(quarantine.clustered(malformed))
        parsed.append(parse_results.filter(~is_malformed))
    quarantined = quarantine.read().withColumn("is_valid", lit(False))
    stored = parsed.read().unionByName(quarantined, allowMissingColumns=True)
    return stored.drop("load_ts", "raw_record")
