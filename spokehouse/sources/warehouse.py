"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place corrupts it if the job fails midway, and cannot be done while
reading from it. Instead, every write goes to a new folder under ``<table>/data`` and is committed
by a small manifest under ``<table>/versions`` that lists the table's current folders. A job that
fails before the commit leaves the table unchanged, and a DataFrame keeps reading the snapshot it
was created from. This module never deletes files and assumes one writer per table at a time.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff, expr, lit
from pyspark.sql.types import StructType

from spokehouse import settings
from spokehouse.sources.files import Folder, Journal
from spokehouse.sources.schemas import SchemaMismatchError
from spokehouse.sources.scratch import get_shared_folder

log = logging.getLogger(__name__)

HASH_BUCKETS = 16
MAX_FOLDERS_PER_PARTITION = 200
SMALL_FOLDER_BYTES = 128 * 1024 * 1024
# A row is on time if it was loaded on its event date or up to this many days later.
LATE_ARRIVAL_THRESHOLD_DAYS = 1
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"

Marks = Mapping[str, int]


@dataclass(frozen=True)
class PartitionLayout:
    """How a table is partitioned."""

    # SQL expression that computes a row's partition ID; None for an unpartitioned table.
    partition_by: str | None = None
    # A date column that has one value per partition, and so is a partition column itself.
    day_column: str | None = None

    def folder_columns(self) -> list[str]:
        """Return the partition columns that Spark discovers from folder names."""
        names = [self.partition_by and _PARTITION_COLUMN, self.day_column]
        return [name for name in names if name]


UNPARTITIONED = PartitionLayout()


@dataclass(frozen=True)
class TableVersion(PartitionLayout):
    """Snapshot of a table's metadata after a commit."""

    number: int = 0
    schema: dict[str, Any] | None = None
    # Maps each partition to its data folders.
    folders: dict[str, list[str]] = field(default_factory=dict)
    # Commit markers: the last committed build or batch ID for each writer type.
    marks: dict[str, int] = field(default_factory=dict)

    def scan_schema(self) -> StructType:
        """Return the read schema, including the partition ID column if the table is partitioned."""
        schema = StructType.fromJson(self.schema).toNullable()
        return schema.add(_PARTITION_COLUMN, "long") if self.partition_by else schema


class Table:
    """A versioned Parquet table. ``layout`` takes effect when it is created or replaced.

    ``loaded_at`` is the load timestamp column used to identify late-arriving rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: PartitionLayout = UNPARTITIONED,
        loaded_at: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self._layout = layout
        self._loaded_at = loaded_at
        self._journal = Journal(spark, f"{location}/versions")

    def version(self) -> TableVersion:
        """Return the current version, numbered 0 if the table does not exist yet."""
        version_number = self._journal.last_number()
        if version_number == 0:
            return TableVersion(**asdict(self._layout))
        return TableVersion(**self._journal.read(version_number))

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._journal.last_number() > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions.

        Spark prunes daily partitions for any filter on their date, and monthly partitions for a
        filter on a single day.
        """
        version = self.version()
        if version.number == 0:
            raise FileNotFoundError(f"no table has been completed at {self.location}")
        folders = [
            folder
            for partition, folders in version.folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        return self._scan(version, folders)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        partition_expr = self.version().partition_by
        if partition_expr is None:
            return set() if df.isEmpty() else {_DEFAULT_PARTITION}
        return {
            str(part_id)
            for (part_id,) in df.selectExpr(partition_expr).distinct().collect()
        }

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to avoid small files; Spark splits any oversized partition."""
        partition_expr = self.version().partition_by
        if partition_expr is None:
            return df.hint("rebalance")
        with_partition_df = df.withColumn(_PARTITION_COLUMN, expr(partition_expr))
        return with_partition_df.hint("rebalance", _PARTITION_COLUMN).drop(
            _PARTITION_COLUMN
        )

    def replace(self, df: DataFrame, marks: Marks | None = None) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the stored rows."""
        current = self.version()
        folders = self.stage(self._late_rows_gathered(df, self._layout), self._layout)
        self._publish(current, df.schema, self._layout, folders, marks)
        return self.read()

    def append(self, df: DataFrame, marks: Marks | None = None) -> None:
        """Append ``df`` without modifying existing files."""
        self.rewrite((), self._late_rows_gathered(df, self.version()), marks)

    def rewrite(
        self, partitions: Collection[str], df: DataFrame, marks: Marks | None = None
    ) -> None:
        """Atomically truncate ``partitions`` and append ``df``, which may span other partitions."""
        current = self.version()
        if current.number:
            df = self._in_stored_layout(df, StructType.fromJson(current.schema))
        folders = {
            name: paths
            for name, paths in current.folders.items()
            if name not in partitions
        }
        for name, staged_paths in self.stage(df, current).items():
            folders[name] = folders.get(name, []) + staged_paths
        self._publish(current, df.schema, current, folders, marks)

    def compact(self, max_folders: int = MAX_FOLDERS_PER_PARTITION) -> None:
        """Compact small folders in partitions that have more than ``max_folders`` of them."""
        current = self.version()
        to_compact = set()
        for folders in current.folders.values():
            if len(folders) > max_folders:
                small_folders = [
                    name for name in folders if self._size(name) < SMALL_FOLDER_BYTES
                ]
                to_compact.update(
                    small_folders if len(small_folders) > max_folders else ()
                )
        if not to_compact:
            return
        df = self.clustered(self._scan(current, sorted(to_compact)))
        compacted = self.stage(df, current)
        folders = {
            partition: [p for p in paths if p not in to_compact]
            + compacted.get(partition, [])
            for partition, paths in current.folders.items()
        }
        self._publish(current, df.schema, current, folders, None)

    def mark(self, marks: Marks) -> None:
        """Commit the markers of a build or batch that changed no rows."""
        current = self.version()
        schema = StructType.fromJson(current.schema)
        self._publish(current, schema, current, current.folders, marks)

    def stage(
        self, df: DataFrame, layout: PartitionLayout = UNPARTITIONED
    ) -> dict[str, list[str]]:
        """Write ``df`` to new folders, one per partition, without committing them."""
        folder = f"data/write=w{uuid4().hex}"
        location = f"{self.location}/{folder}"
        prefix = f"{_PARTITION_COLUMN}="
        if layout.partition_by is None:
            df.write.parquet(f"{location}/{prefix}{_DEFAULT_PARTITION}")
        else:
            with_partition_df = df.withColumn(
                _PARTITION_COLUMN, expr(layout.partition_by)
            )
            with_partition_df.write.partitionBy(*layout.folder_columns()).parquet(
                location
            )
        return {
            name.removeprefix(prefix): [f"{folder}/{name}"]
            for name in Folder(self.spark, location).names()
            if name.startswith(prefix)
        }

    def plain_folder(self) -> str:
        """Return a Parquet folder with only the current rows, for readers unaware of versioning.

        The table is rewritten first if it spans several writes or uses only part of one.
        """
        current = self.version()
        referenced = {
            folder for folders in current.folders.values() for folder in folders
        }
        write_dir = min(referenced, default="data/none/").rpartition("/")[0]
        entries = Folder(self.spark, f"{self.location}/{write_dir}").names()
        if referenced != {
            f"{write_dir}/{name}" for name in entries if name != "_SUCCESS"
        }:
            df = self.read()
            self.rewrite(current.folders, self.clustered(df))
            return self.plain_folder()
        return (
            f"{self.location}/{write_dir if current.partition_by else min(referenced)}"
        )

    def unused_folders(self) -> list[str]:
        """List folders left by older versions and failed writes, for a retention job to remove.

        In-progress writes are also listed, so call this only while no job is writing.
        """
        referenced = {
            folder for folders in self.version().folders.values() for folder in folders
        }
        return [
            f"{self.location}/data/{write_dir}/{name}"
            for write_dir in Folder(self.spark, f"{self.location}/data").names()
            for name in Folder(self.spark, f"{self.location}/data/{write_dir}").names()
            if name != "_SUCCESS" and f"data/{write_dir}/{name}" not in referenced
        ]

    def _late_rows_gathered(self, df: DataFrame, layout: PartitionLayout) -> DataFrame:
        """Rebalance only the late-arriving rows by day, at the cost of a second scan.

        Sources are in load order, so a task holds rows for a day or two plus a few late rows for
        dozens of other days, and would write a tiny file for each. Monthly partitions are too few
        for this to matter.
        """
        if not (self._loaded_at and layout.day_column):
            return df
        delay_days = datediff(self._loaded_at, layout.day_column)
        is_on_time = coalesce(
            delay_days.between(0, LATE_ARRIVAL_THRESHOLD_DAYS), lit(False)
        )
        late_df = df.filter(~is_on_time).hint("rebalance", layout.day_column)
        return df.filter(is_on_time).unionByName(late_df)

    def _size(self, folder: str) -> int:
        return Folder(self.spark, f"{self.location}/{folder}").size()

    def _scan(self, version: TableVersion, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        locations = [f"{self.location}/{folder}" for folder in folders]
        if version.partition_by is None or not folders:
            return self.spark.read.schema(schema).parquet(*locations)
        reader = self.spark.read.schema(version.scan_schema())
        df = reader.option("basePath", f"{self.location}/data").parquet(*locations)
        if version.day_column is None:
            # Always true, but lets the optimizer derive a partition filter from a one-day filter.
            df = df.filter(
                col(_PARTITION_COLUMN).eqNullSafe(expr(version.partition_by))
            )
        return df.select(*schema.names)

    def _in_stored_layout(self, df: DataFrame, table_schema: StructType) -> DataFrame:
        expected = {
            (column.name, column.dataType.simpleString()) for column in table_schema
        }
        if differences := expected ^ set(df.dtypes):
            raise SchemaMismatchError(
                f"rows do not fit {self.location}: {sorted(differences)}"
            )
        return (
            df if df.columns == table_schema.names else df.select(*table_schema.names)
        )

    def _publish(
        self,
        current: TableVersion,
        schema: StructType,
        layout: PartitionLayout,
        folders: dict[str, list[str]],
        marks: Marks | None,
    ) -> None:
        version = TableVersion(
            partition_by=layout.partition_by,
            day_column=layout.day_column,
            number=current.number + 1,
            schema=schema.jsonValue(),
            folders=folders,
            marks={**current.marks, **(marks or {})},
        )
        self._journal.write(version.number, asdict(version))


def _period_number_sql(column: str, period: str) -> str:
    month = f"year({column}) * 100L + month({column})"
    return f"coalesce({month if period == 'month' else f'({month}) * 100 + day({column})'}, 0)"


class Warehouse:
    """A folder of tables. ``location`` defaults to a new folder in shared scratch space."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(
            location or f"{get_shared_folder(spark)}/spokehouse-{uuid4().hex}"
        )
        if not location:
            log.info("no target was given; tables go to %s", self.location)

    def table(
        self,
        name: str,
        *,
        dated_by: str | None = None,
        period: str | None = None,
        hashed_by: str | None = None,
        loaded_at: str | None = None,
    ) -> Table:
        """Return a table by name. Writers may specify a date or hash key to partition it by.

        ``dated_by`` is a column or SQL expression of type date. Its partitions are named yyyyMM or
        yyyyMMdd, or 0 for null dates. ``period`` defaults to the session setting. Pass the load
        timestamp column as ``loaded_at`` to keep late-arriving rows from creating many small files
        in daily partitions.
        """
        layout = UNPARTITIONED
        if dated_by:
            period = period or settings.get_partition_period(self.spark)
            is_daily_column = period == "day" and dated_by.isidentifier()
            layout = PartitionLayout(
                _period_number_sql(dated_by, period),
                dated_by if is_daily_column else None,
            )
        elif hashed_by:
            layout = PartitionLayout(f"pmod(xxhash64({hashed_by}), {HASH_BUCKETS})")
        return Table(self.spark, f"{self.location}/{name}", layout, loaded_at)

    def live_table(self, name: str, *, timed_by: str, hashed_by: str) -> Table:
        """Return a table for micro-batch updates, partitioned by day and hash bucket."""
        buckets = settings.get_buckets_per_day(self.spark)
        day = _period_number_sql(timed_by, "day")
        bucket = f"pmod(xxhash64({hashed_by}), {buckets})"
        return Table(
            self.spark,
            f"{self.location}/{name}",
            PartitionLayout(f"{day} * {buckets} + {bucket}"),
        )

    def table_names(self) -> list[str]:
        """Return the names of all tables with a committed version."""
        names = Folder(self.spark, self.location).names()
        return [name for name in names if self.table(name).exists()]


def register_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df
