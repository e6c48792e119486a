"""Read a source as a file stream and apply each micro-batch to a table exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from spokehouse.operators.frames import create_empty_df
from spokehouse.operators.merge import upsert
from spokehouse.sources.files import Folder
from spokehouse.sources.inputs import Source
from spokehouse.sources.warehouse import Marks, Table

STREAM_MARK = "stream"
COMPACT_AFTER_BATCHES = 100
_NO_DATA_ERROR_CLASSES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

# Applies one micro-batch to a table in a single commit that includes the given commit markers.
BatchHandler = Callable[[DataFrame, Marks], object]


class CheckpointLost(RuntimeError):
    """Raised when a table contains batches that are missing from its stream's checkpoint."""


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size and trigger settings for a file stream."""

    files_per_batch: int = 1000
    # Trigger interval, e.g. "5 minutes", to run until stopped. By default the stream stops once
    # it has processed all available files.
    interval: str | None = None

    def batch_time(self, run_time: datetime) -> datetime:
        """Return the batch timestamp: the current time if ``interval`` is set, else ``run_time``."""
        return datetime.now(UTC) if self.interval else run_time


CATCH_UP = TriggerConfig()


def read_available_rows(
    spark: SparkSession, source: Source, source_dir: str
) -> DataFrame:
    """Read the rows currently in a source, or return an empty DataFrame if there are none yet."""
    try:
        return source.read(spark, source_dir)
    except AnalysisException as error:
        if error.getCondition() not in _NO_DATA_ERROR_CLASSES:
            raise
        return create_empty_df(spark, source.schema)


def read_stream(
    spark: SparkSession, source: Source, source_dir: str, trigger: TriggerConfig
) -> DataFrame:
    """Read a source as a file stream, validating existing files against its schema first."""
    read_available_rows(spark, source, source_dir)
    location = source.location(source_dir)
    folder, _, name = location.rpartition("/")
    if Folder(spark, folder).holds_file(name):
        # File streams require a folder or a glob, so express a single file as a glob.
        location = folder + "/{" + name + "}"
    reader = spark.readStream.schema(source.schema)
    return reader.option("maxFilesPerTrigger", trigger.files_per_batch).parquet(
        location
    )


def run_foreach_batch(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], object],
    trigger: TriggerConfig = CATCH_UP,
    output_mode: str = "append",
) -> None:
    """Pass each batch and its ID to ``process_batch``, at least once, until the stream ends."""
    empty_df = create_empty_df(stream_df.sparkSession, stream_df.schema)
    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        # The union moves the batch out of the stream's session, where AQE may be disabled.
        .foreachBatch(
            lambda df, batch_id: process_batch(empty_df.unionByName(df), batch_id)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def feed(
    stream_df: DataFrame,
    table: Table,
    apply_batch: BatchHandler,
    trigger: TriggerConfig,
    output_mode: str = "append",
) -> DataFrame:
    """Write a stream to a table until the stream ends, then return the table's rows.

    The checkpoint is stored in the table's folder, so calling this again resumes the stream. Spark
    replays an interrupted batch on restart; the table's commit marker shows whether that batch was
    already committed.

    Filters and projections in ``apply_batch`` are not pushed down to the file scan, so apply them
    to the stream beforehand.
    """

    def apply_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        committed_id = table.version().marks.get(STREAM_MARK, -1)
        if batch_id < committed_id:
            raise CheckpointLost(
                f"{table.location} holds batch {committed_id}, but got batch {batch_id}"
            )
        if batch_id == committed_id:
            # Stateful operators commit their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        apply_batch(batch_df, {STREAM_MARK: batch_id})
        table.compact()

    run_foreach_batch(
        stream_df,
        f"{table.location}/checkpoint",
        apply_idempotently,
        trigger,
        output_mode,
    )
    if not table.exists():
        apply_batch(create_empty_df(table.spark, stream_df.schema), {})
    return table.read()


def upsert_aggregate_stream(
    aggregate_df: DataFrame,
    table: Table,
    key_columns: Sequence[str],
    trigger: TriggerConfig,
) -> DataFrame:
    """Upsert a streaming aggregation into a small table, keeping one current row per group."""

    def upsert_batch(updates_df: DataFrame, marks: Marks) -> None:
        upsert(table, updates_df, key_columns, marks)

    return feed(aggregate_df, table, upsert_batch, trigger, "update")


def get_latest_changes(
    changelog_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``batch`` for each key."""
    value_columns = [name for name in changelog_df.columns if name not in key_columns]
    return changelog_df.groupBy(*key_columns).agg(
        *(max_by(name, "batch").alias(name) for name in value_columns)
    )


def append_aggregate_changelog(
    aggregate_df: DataFrame,
    table: Table,
    key_columns: Sequence[str],
    trigger: TriggerConfig,
    compact_after: int = COMPACT_AFTER_BATCHES,
) -> DataFrame:
    """Append the updates of a streaming aggregation to a changelog table.

    Use this instead of :func:`upsert_aggregate_stream` when there are too many groups to rewrite
    in every batch. Each batch appends only its updated rows, tagged with the batch ID. Every
    ``compact_after`` batches the changelog is compacted with :func:`get_latest_changes`, which
    readers should also use between compactions.
    """

    def write_batch(updates_df: DataFrame, marks: Marks) -> None:
        batch_id = marks.get(STREAM_MARK, 0)
        changes_df = updates_df.withColumn("batch", lit(batch_id).cast("long"))
        if batch_id and batch_id % compact_after == 0:
            table.replace(
                get_latest_changes(table.read().unionByName(changes_df), key_columns),
                marks,
            )
        else:
            table.append(table.clustered(changes_df), marks)

    return feed(aggregate_df, table, write_batch, trigger, "update")
