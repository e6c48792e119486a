"""Publish the models to the Spark catalog so that other sessions can query them by name.

Tables are registered as external tables over their current data directories, so no data is copied.
Views are defined by the Spark SQL in ``views``, so consumers do not need this library. Entries last
as long as the catalog does; with a metastore, they outlive the application.
"""

from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from spokehouse.functions.clock import format_utc
from spokehouse.plans.build import get_latest_build_plan
from spokehouse.plans.lineage import MODELS, SOURCES, VIEW
from spokehouse.sources.files import Folder
from spokehouse.sources.inputs import Source, is_catalog_table
from spokehouse.sources.warehouse import Table, Warehouse

_VIEWS_DIR = Path(__file__).parent / "views"


def _path_literal(spark: SparkSession, location: str) -> str:
    escaped = Folder(spark, location).uri().replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _ensure_schema_exists(warehouse: Warehouse, qualified_name: str) -> None:
    schema = qualified_name.rpartition(".")[0]
    location = _path_literal(warehouse.spark, f"{warehouse.location}/_schemas/{schema}")
    warehouse.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")


def register_parquet(
    warehouse: Warehouse,
    name: str,
    location: str,
    schema: StructType,
    partitioned_by: Sequence[str] = (),
) -> None:
    """Register a Parquet directory as ``<schema>.<table>``, keeping any replaced table's files."""
    spark = warehouse.spark
    _ensure_schema_exists(warehouse, name)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is taken by a view or a managed table")
        spark.sql(f"DROP TABLE {name}")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause}"
        f" LOCATION {_path_literal(spark, location)}"
    )
    if partitioned_by and Folder(spark, location).names():
        spark.catalog.recoverPartitions(name)


def _source_query(spark: SparkSession, source: Source, locations: Sequence[str]) -> str:
    def to_relation(location: str) -> str:
        if is_catalog_table(spark, location):
            return location
        table = Table(spark, location)
        folder = table.plain_folder() if table.exists() else location
        return f"parquet.`{folder.replace('`', '``')}`"

    columns = ", ".join(source.schema.names)
    return (
        "("
        + " UNION ALL ".join(
            f"SELECT {columns} FROM {to_relation(loc)}" for loc in locations
        )
        + ")"
    )


def publish_models(warehouse: Warehouse, run_time: datetime) -> None:
    """Register the models of a built warehouse in the ``stage`` and ``mart`` schemas.

    Call it again after a build or load to point the catalog at the current data. A partitioned
    table exposes its partition value, such as the month as yyyyMM, in an extra ``part`` column.
    """
    spark = warehouse.spark
    relations = {name: f"{model.layer}.{name}" for name, model in MODELS.items()}
    for name, locations in get_latest_build_plan(warehouse).locations.items():
        relations[name] = _source_query(spark, SOURCES[name], locations)
    for name, model in MODELS.items():
        if model.materialized == VIEW:
            template = (_VIEWS_DIR / f"{name}.sql").read_text(encoding="utf-8")
            query = template.format(
                run_time=f"TIMESTAMP_NTZ '{format_utc(run_time)}'", **relations
            )
            _ensure_schema_exists(warehouse, relations[name])
            spark.sql(f"CREATE OR REPLACE VIEW {relations[name]} AS {query}")
        else:
            table = warehouse.table(name)
            folder = table.plain_folder()
            version = table.version()
            partition_cols = version.folder_columns()
            register_parquet(
                warehouse,
                relations[name],
                folder,
                version.scan_schema(),
                partition_cols,
            )
