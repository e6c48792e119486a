"""Factories for synthetic source rows, with valid defaults that tests can override."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spokehouse.models.staging import stg_trips, stg_weather
from spokehouse.sources import inputs
from spokehouse.sources.inputs import Source

SOURCES = [value for value in vars(inputs).values() if isinstance(value, Source)]

TRIP_DATE = date(2021, 3, 10)
LOAD_TS = datetime(2021, 3, 11, 1)

_VALID_CLEANSING_FIELDS = {
    "is_valid": True,
    "file_name": "feed/a",
    "load_ts": LOAD_TS,
    "dup_count": 1,
    "is_duplicate": False,
    "dup_rank": 1,
}


def trip(**changes) -> dict:
    return {
        "bike_id": 1,
        "row_num": 1,
        "trip_date": TRIP_DATE,
        "start_time": datetime(2021, 3, 10, 8),
        "stop_time": datetime(2021, 3, 10, 8, 10),
        "start_station_id": 1,
        "start_station_name": "Quay",
        "start_lat": 40.0,
        "start_lng": -60.0,
        "end_station_id": 2,
        "end_station_name": "Park",
        "end_lat": 40.01,
        "end_lng": -60.0,
        "user_type": "CUSTOMER",
        "birth_year": 1990,
        "gender": 1,
        "tripduration_seconds": 600,
        "duration_seconds_calc": 600,
        **_VALID_CLEANSING_FIELDS,
        **changes,
    }


def timestamp_at_minute(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after midnight on TRIP_DATE."""
    return datetime(TRIP_DATE.year, TRIP_DATE.month, TRIP_DATE.day) + timedelta(
        minutes=minutes
    )


def ride(start_minute: float, stop_minute: float, **changes) -> dict:
    return trip(
        start_time=timestamp_at_minute(start_minute),
        stop_time=timestamp_at_minute(stop_minute),
        **changes,
    )


def make_trip_between(start_id: int | None, end_id: int | None, **changes) -> dict:
    return trip(start_station_id=start_id, end_station_id=end_id, **changes)


def report(**changes) -> dict:
    return {
        "city_id": 1,
        "weather_id": 800,
        "weather_date": TRIP_DATE,
        "time_num": 1615363200,
        "city_name": "Port",
        "weather_main": "Clear",
        "weather_desc": "open sky",
        "weather_icon": "01d",
        "temp_k": 280.0,
        "humidity_pct": 50.0,
        "cloud_pct": 0.0,
        "wind_speed": 2.0,
        **_VALID_CLEANSING_FIELDS,
        **changes,
    }


def lines(*raw_records: str | None, file_name: str = "landed/a") -> list[dict]:
    return [
        {
            "file_name": file_name,
            "line_num": line_num,
            "load_ts": LOAD_TS,
            "raw_record": record,
        }
        for line_num, record in enumerate(raw_records, 1)
    ]


def _table(source: Source, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(source.schema))


def frame(spark: SparkSession, source: Source, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the source's schema, filling missing columns with nulls."""
    return spark.createDataFrame(_table(source, rows), source.schema)


def create_df_from_columns(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def make_staged_trips(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return stg_trips(frame(spark, inputs.TRIPS, rows))


def make_staged_weather(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return stg_weather(frame(spark, inputs.WEATHER, rows))


def add_source_file(
    source_dir: Path | str, source: Source, rows: Sequence[dict]
) -> None:
    """Append the rows to a source table as a new Parquet file."""
    table_dir = Path(source.location(str(source_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_table(source, rows), table_dir / f"{uuid4().hex}.parquet")


def write_sources(source_dir: Path, files: int = 1, **tables: Sequence[dict]) -> str:
    """Write the given rows to a source directory, creating unspecified tables empty."""
    for source in SOURCES:
        for file_index in range(files):
            add_source_file(
                source_dir, source, tables.get(source.name, [])[file_index::files]
            )
    return str(source_dir)
