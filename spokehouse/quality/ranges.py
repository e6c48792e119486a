"""Range checks for implausible values that upstream cleansing marked as valid."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from spokehouse.functions.admission import is_fact_eligible, is_valid_first_occurrence
from spokehouse.functions.dates import age_in_year_of
from spokehouse.functions.geo import distance_km
from spokehouse.operators.frames import union_all
from spokehouse.sources.inputs import TRIPS, WEATHER

Ranges = Mapping[str, tuple[float, float]]

# Inclusive (min, max) bounds on the plausible values of each measure.
TRIP_RANGES: Ranges = {
    "start_lat": (-90, 90),
    "start_lng": (-180, 180),
    "end_lat": (-90, 90),
    "end_lng": (-180, 180),
    # Devices without a position report (0, 0), which is in the open sea.
    "start_km_from_zero": (1, math.inf),
    "end_km_from_zero": (1, math.inf),
    "distance_km": (0, 100),
    "gender": (0, 2),
    "rider_age": (10, 99),
    "tripduration_seconds": (1, 86_400),
}
WEATHER_RANGES: Ranges = {
    "temp_k": (180, 335),
    "humidity_pct": (0, 100),
    "pressure_hpa": (850, 1100),
    "cloud_pct": (0, 100),
    "wind_speed": (0, 120),
    "wind_deg": (0, 360),
}


def count_range_violations(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Count the values below and above each measure's range, with its min and max, in one scan."""
    measure_stats = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            count_if(col(name) < lower_bound).alias("too_low"),
            count_if(col(name) > upper_bound).alias("too_high"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name, (lower_bound, upper_bound) in ranges.items()
    ]
    return (
        df.agg(array(*measure_stats).alias("findings"))
        .select(inline("findings"))
        .withColumn("passed", col("too_low") + col("too_high") == 0)
    )


def with_derived_measures(trips_df: DataFrame) -> DataFrame:
    """Add the ``TRIP_RANGES`` measures that are not already columns of the cleansed trips."""
    start, end = (
        (col(f"{prefix}_lat"), col(f"{prefix}_lng")) for prefix in ("start", "end")
    )
    zero_coords = lit(0.0), lit(0.0)
    return trips_df.withColumns(
        {
            "start_km_from_zero": distance_km(*start, *zero_coords),
            "end_km_from_zero": distance_km(*end, *zero_coords),
            "distance_km": distance_km(*start, *end),
            "rider_age": age_in_year_of(col("trip_date"), col("birth_year")),
        }
    )


def run_check_value_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count out-of-range values in the trips and weather reports that feed the fact tables."""
    trips_df = with_derived_measures(
        TRIPS.read(spark, source_dir).filter(is_fact_eligible())
    )
    reports_df = WEATHER.read(spark, source_dir).filter(is_valid_first_occurrence())
    checks_by_source = {
        TRIPS.name: (trips_df, TRIP_RANGES),
        WEATHER.name: (reports_df, WEATHER_RANGES),
    }
    return union_all(
        count_range_violations(df, ranges).select(lit(name).alias("source_name"), "*")
        for name, (df, ranges) in checks_by_source.items()
    )
