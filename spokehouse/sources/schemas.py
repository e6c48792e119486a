"""Declared schemas of the input tables. All columns are nullable and rows may be duplicated."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Metadata columns added to every row by upstream cleansing.
_CLEANSING_COLUMNS = {
    "is_valid": BooleanType(),
    "error_reason": StringType(),
    "file_name": StringType(),
    "load_ts": TimestampNTZType(),
    "row_hash": StringType(),
    "dup_count": IntegerType(),
    "is_duplicate": BooleanType(),
    "dup_rank": IntegerType(),
    "raw_record": StringType(),
}

# Ride attributes of a trip record.
_RIDE_COLUMNS = {
    "start_time": TimestampNTZType(),
    "stop_time": TimestampNTZType(),
    "start_station_id": LongType(),
    "start_station_name": StringType(),
    "start_lat": DoubleType(),
    "start_lng": DoubleType(),
    "end_station_id": LongType(),
    "end_station_name": StringType(),
    "end_lat": DoubleType(),
    "end_lng": DoubleType(),
    "user_type": StringType(),
    "birth_year": IntegerType(),
    "gender": IntegerType(),
    "tripduration_seconds": IntegerType(),
}

# Weather report attributes: city, conditions, measures and localized city name.
_CITY_COLUMNS = {
    "city_name": StringType(),
    "city_findname": StringType(),
    "country": StringType(),
    "city_lat": DoubleType(),
    "city_lon": DoubleType(),
    "city_zoom": IntegerType(),
}
_CONDITION_COLUMNS = {
    "weather_main": StringType(),
    "weather_desc": StringType(),
    "weather_icon": StringType(),
}
_MEASURE_COLUMNS = {
    "temp_k": DoubleType(),
    "temp_min_k": DoubleType(),
    "temp_max_k": DoubleType(),
    "humidity_pct": DoubleType(),
    "pressure_hpa": DoubleType(),
    "cloud_pct": DoubleType(),
    "wind_speed": DoubleType(),
    "wind_deg": DoubleType(),
}
_LANGUAGE_COLUMNS = {
    "lang_abbr": StringType(),
    "lang_link": StringType(),
    "lang_value": StringType(),
}

TRIP_SCHEMA = _build_schema(
    bike_id=LongType(),
    row_num=LongType(),
    trip_date=DateType(),
    **_RIDE_COLUMNS,
    duration_seconds_calc=IntegerType(),
    **_CLEANSING_COLUMNS,
)

WEATHER_SCHEMA = _build_schema(
    city_id=LongType(),
    weather_id=LongType(),
    weather_date=DateType(),
    time_num=LongType(),
    **_CITY_COLUMNS,
    **_CONDITION_COLUMNS,
    **_MEASURE_COLUMNS,
    lang_index=StringType(),
    **_LANGUAGE_COLUMNS,
    **_CLEANSING_COLUMNS,
)

CALENDAR_STATE_SCHEMA = _build_schema(
    date_day=DateType(), dw_load_ts=TimestampNTZType()
)

# A raw ingested line, before parsing.
LINE_SCHEMA = _build_schema(
    file_name=StringType(),
    line_num=LongType(),
    load_ts=TimestampNTZType(),
    raw_record=StringType(),
)

# Fields of a raw CSV trip line, in file order.
TRIP_LINE_SCHEMA = _build_schema(
    bike_id=LongType(), row_num=LongType(), **_RIDE_COLUMNS
)

# Fields of a raw JSON weather report.
WEATHER_LINE_SCHEMA = _build_schema(
    time_num=LongType(),
    city=_build_schema(city_id=LongType(), **_CITY_COLUMNS),
    weather=ArrayType(_build_schema(weather_id=LongType(), **_CONDITION_COLUMNS)),
    main=_build_schema(**_MEASURE_COLUMNS),
    langs=ArrayType(_build_schema(**_LANGUAGE_COLUMNS)),
)
