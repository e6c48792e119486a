"""Input tables, validated on read against their declared schemas.

An input location can be a Parquet file or folder, a warehouse table folder, or the name of a table
in the Spark catalog.
"""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from spokehouse.sources import schemas
from spokehouse.sources.files import Folder
from spokehouse.sources.schemas import SchemaMismatchError
from spokehouse.sources.warehouse import Table

# Duplicate counts may arrive as BIGINT. Clamp them to the INT maximum, above which the exact
# value does not matter.
_WIDE_COUNT_COLUMNS = ("dup_count", "dup_rank")
_INT32_MAX = 2**31 - 1


def is_catalog_table(spark: SparkSession, place: str) -> bool:
    """Return whether ``place`` refers to an existing catalog table rather than a path."""
    identifier_match = re.fullmatch(
        r"[A-Za-z_]\w*(\.[A-Za-z_]\w*){0,2}", place, re.ASCII
    )
    return bool(identifier_match) and spark.catalog.tableExists(place)


def qualify_location(spark: SparkSession, place: str) -> str:
    """Resolve a path to a fully qualified URI, leaving catalog table names unchanged."""
    return place if is_catalog_table(spark, place) else Folder(spark, place).uri()


def _read_location(spark: SparkSession, place: str) -> DataFrame:
    if is_catalog_table(spark, place):
        return spark.table(place)
    table = Table(spark, place)
    return table.read() if table.exists() else spark.read.parquet(place)


@dataclass(frozen=True)
class Source:
    """An input table, stored in a source folder as the file or directory ``<name>.parquet``."""

    name: str
    schema: StructType

    def location(self, source_dir: str) -> str:
        """Return this table's path in a source folder."""
        return f"{source_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read this table from a source folder."""
        return self.read_from(spark, self.location(source_dir))

    def read_from(self, spark: SparkSession, *locations: str) -> DataFrame:
        """Read and union one or more locations, validating each against the declared schema."""
        dfs = [
            self.conform(_read_location(spark, location), location)
            for location in locations
        ]
        return reduce(DataFrame.unionByName, dfs)

    def conform(self, df: DataFrame, origin: str) -> DataFrame:
        """Select only the declared columns, raising if any is missing or has the wrong type.

        Passing the schema to the reader is not enough, because it reads missing columns as nulls.
        """
        actual_types = {field.name.lower(): field.dataType for field in df.schema}
        errors = []
        select_exprs = dict(zip(self.schema.names, self.schema.names))
        for field in self.schema:
            if field.name not in actual_types:
                errors.append(f"{field.name} is missing")
            elif (
                field.name in _WIDE_COUNT_COLUMNS
                and actual_types[field.name] == LongType()
            ):
                clamp_expr = (
                    f"if({field.name} > {_INT32_MAX}, {_INT32_MAX}, {field.name})"
                )
                select_exprs[field.name] = (
                    f"try_cast({clamp_expr} AS INT) AS {field.name}"
                )
            elif actual_types[field.name] != field.dataType:
                actual = actual_types[field.name].simpleString()
                expected = field.dataType.simpleString()
                errors.append(f"{field.name} is {actual}, not {expected}")
        if errors:
            raise SchemaMismatchError(
                f"{origin} is no valid {self.name}: {'; '.join(errors)}"
            )
        return df.selectExpr(*select_exprs.values())


TRIPS = Source("trips_clean", schemas.TRIP_SCHEMA)
WEATHER = Source("weather_clean", schemas.WEATHER_SCHEMA)
TRIPS_DELTA = Source("trips_delta", schemas.TRIP_SCHEMA)
WEATHER_DELTA = Source("weather_delta", schemas.WEATHER_SCHEMA)
TRIP_LINES = Source("trip_lines", schemas.LINE_SCHEMA)
WEATHER_LINES = Source("weather_lines", schemas.LINE_SCHEMA)
CALENDAR_STATE = Source("calendar_state", schemas.CALENDAR_STATE_SCHEMA)
