"""As-of joins and hourly resampling for irregularly spaced weather reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from spokehouse.functions.clock import (
    epoch_seconds,
    from_epoch_seconds,
    epoch_hour_from_seconds,
    hour_start,
)
from spokehouse.functions.weather import condition_from_rank, severity_rank
from spokehouse.models.staging import read_admitted_trips, read_valid_reports
from spokehouse.operators.frames import all_not_null
from spokehouse.operators.lookup import Lookup
from spokehouse.sources.scratch import materialize

MAX_REPORT_AGE = timedelta(hours=3)
MAX_INTERPOLATION_GAP_HOURS = 24


def _build_observation_intervals(reports: DataFrame, max_age_sec: int) -> DataFrame:
    """Aggregate reports into one observation per timestamp, valid through ``last_second``."""
    most_severe = condition_from_rank(F.min(severity_rank(col("weather_condition"))))
    report_period = floor(col("time_num") / max_age_sec)
    # Only a later observation in the same or the next period can truncate the validity interval.
    next_time = lead("time_num").over(Window.partitionBy("period").orderBy("time_num"))
    return (
        reports.groupBy("time_num")
        .agg(
            from_epoch_seconds(col("time_num")).alias("weather_time"),
            most_severe.alias("weather_condition"),
            avg("temp_k").alias("temp_k"),
            avg("wind_speed").alias("wind_speed"),
        )
        .filter(isnotnull("weather_time"))
        .withColumn("period", explode(array(report_period - 1, report_period)))
        .withColumn("last_second", least(next_time - 1, col("time_num") + max_age_sec))
        .filter(col("period") == report_period)
        .drop("period")
    )


def join_weather_as_of(
    trips: DataFrame, reports: DataFrame, max_age: timedelta = MAX_REPORT_AGE
) -> DataFrame:
    """Join each trip to the latest weather from any city, at most ``max_age`` before its start.

    Reports with the same timestamp are averaged and take their most severe condition.

    This is a binned range join: each observation is exploded into the time bins its validity
    interval overlaps, and each trip joins on the bin of its start time. The bin size is the mean
    interval length, so a bin holds about two observations regardless of report frequency. If the
    lookup table is small enough to broadcast, the trips are neither sorted nor shuffled.
    """
    start_time, valid_from, valid_to = map(
        col, ("start_time", "time_num", "last_second")
    )
    observations = materialize(
        _build_observation_intervals(reports, int(max_age.total_seconds()))
    )
    bin_seconds = observations.agg(ceil(avg(valid_to - valid_from + 1))).first()[0] or 1
    bins = sequence(floor(valid_from / bin_seconds), floor(valid_to / bin_seconds))
    weather_lookup = Lookup(observations.withColumn("bin", explode(bins)), ["bin"])

    start_sec = col("second")
    return weather_lookup.join(
        trips.select(
            "bike_id", "row_num", start_time, epoch_seconds(start_time).alias("second")
        ),
        on=[floor(start_sec / bin_seconds)],
        where=start_sec.between(valid_from, valid_to)
        & (start_time <= col("weather_time") + lit(max_age)),
    ).drop("second", "time_num", "last_second")


def interpolate_hourly_weather(
    reports: DataFrame, max_gap_hours: int = MAX_INTERPOLATION_GAP_HOURS
) -> DataFrame:
    """Resample each city's temperature hourly, linearly interpolating gaps up to ``max_gap_hours``.

    Rows with the same city and timestamp, such as language variants and duplicates, count as one
    observation.
    """
    city_window = Window.partitionBy("city_id").orderBy("hour")
    hourly_temps = (
        reports.filter(all_not_null("city_id", "time_num", "temp_k"))
        .groupBy("city_id", "time_num")
        .agg(avg("temp_k").alias("temp_k"))
        .groupBy("city_id", epoch_hour_from_seconds(col("time_num")).alias("hour"))
        .agg(count("*").alias("observations"), avg("temp_k").alias("temp_k"))
        .withColumn("hours_to_next", lead("hour").over(city_window) - col("hour"))
        .withColumn("rise", lead("temp_k").over(city_window) - col("temp_k"))
    )
    gap_hours = col("hours_to_next")
    step = col("step")
    temperature = col("temp_k")
    last_step = when(gap_hours <= max_gap_hours, gap_hours - 1).otherwise(0)
    is_filled = step > 0
    interpolated = temperature + col("rise") * step / gap_hours
    return hourly_temps.withColumn("step", explode(sequence(lit(0), last_step))).select(
        "city_id",
        hour_start(col("hour") + step).alias("hour_start"),
        when(is_filled, 0).otherwise(col("observations")).alias("observations"),
        when(is_filled, interpolated).otherwise(temperature).alias("temp_k"),
        is_filled.alias("is_filled"),
    )


def run_trips_weather_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each trip with the latest weather as of its start time."""
    trips = read_admitted_trips(spark, source_dir)
    reports = read_valid_reports(spark, source_dir)
    return join_weather_as_of(trips, reports)


def run_weather_hourly_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resample weather reports to hourly temperatures per city, interpolating short gaps."""
    return interpolate_hourly_weather(read_valid_reports(spark, source_dir))
