"""Reports on the effect of weather on ridership.

Trips and weather reports are aggregated by day or hour before joining to avoid join fan-out.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    isnotnull,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from spokehouse.functions.aggregates import merged_mean, partial_mean, sum_or_zero
from spokehouse.functions.clock import epoch_hour_from_seconds, epoch_hour
from spokehouse.functions.dates import is_weekend
from spokehouse.functions.weather import (
    CONDITIONS,
    DAILY_MEASURES,
    condition_from_rank,
    is_wet,
)
from spokehouse.models.staging import read_admitted_trips, read_valid_reports
from spokehouse.operators.frames import all_not_null
from spokehouse.operators.lookup import Lookup
from spokehouse.sources.scratch import materialize
from spokehouse.sources.warehouse import Warehouse

TEMPERATURE_BAND_K = 5
MIN_CORRELATION_DAYS = 3

# Means of equal values can differ by floating-point error; treat a smaller relative range as zero.
_FLOAT_TOLERANCE = 1e-12


def _count_reports_per_condition() -> Column:
    return array(*(count_if(col("weather_condition") == name) for name in CONDITIONS))


def dominant_condition() -> Column:
    """Return an aggregate for the most frequent condition; ties go to the more severe one."""
    counts = _count_reports_per_condition()
    return condition_from_rank(array_position(counts, array_max(counts)).cast("int"))


def _count_trips_per_day(trips: DataFrame) -> DataFrame:
    return trips.groupBy("trip_date").agg(count("*").alias("trip_count"))


def join_daily_trips_and_weather(trips: DataFrame, reports: DataFrame) -> DataFrame:
    """Inner join daily trip counts with the daily mean of each weather measure."""
    daily_means = reports.groupBy(col("weather_date").alias("trip_date")).agg(
        *(avg(measure).alias(measure) for measure in DAILY_MEASURES)
    )
    return _count_trips_per_day(trips).join(daily_means, "trip_date")


def daily_dominant_weather(trips: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per trip date with its most frequent weather condition.

    Unlike in the daily fact table, trip counts are additive.
    """
    daily_weather = reports.groupBy(col("weather_date").alias("trip_date")).agg(
        count("*").alias("report_count"),
        dominant_condition().alias("weather_condition"),
        (array_max(_count_reports_per_condition()) / count("*")).alias(
            "condition_share"
        ),
        avg("temp_k").alias("avg_temp_k"),
    )
    return (
        _count_trips_per_day(trips)
        .join(daily_weather, "trip_date", "left")
        .fillna({"report_count": 0, "weather_condition": "Unknown"})
    )


def ridership_by_weather(trips: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute trips per clock hour by the hour's dominant condition and max temperature band.

    Hours with reports but no trips are included; trips in hours without reports are excluded.
    """
    temp_band = (
        floor(F.max("temp_k") / TEMPERATURE_BAND_K).cast("double") * TEMPERATURE_BAND_K
    )
    hourly_weather = (
        reports.filter(all_not_null("time_num", "temp_k"))
        .groupBy(epoch_hour_from_seconds(col("time_num")).alias("hour"))
        .agg(
            dominant_condition().alias("weather_condition"),
            temp_band.try_cast("int").alias("temp_band_k"),
        )
    )
    hourly_trips = trips.groupBy(epoch_hour(col("start_time")).alias("hour")).agg(
        count("*").alias("trips"), *partial_mean("tripduration_sec")
    )
    return (
        hourly_weather.join(hourly_trips, "hour", "left")
        .groupBy("weather_condition", "temp_band_k")
        .agg(
            count("*").alias("hour_count"),
            sum_or_zero("trips").alias("trip_count"),
            (sum_or_zero("trips") / count("*")).alias("trips_per_hour"),
            merged_mean("tripduration_sec").alias("avg_duration_sec"),
        )
    )


def compute_weather_correlation(trips: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute Pearson correlation and regression slope of daily trips on each measure's daily mean.

    Weekdays and weekends are grouped separately. Both statistics are null if there are fewer than
    three days or either variable is constant.
    """
    samples = (
        join_daily_trips_and_weather(trips, reports)
        .withColumn("is_weekend", is_weekend(col("trip_date")))
        .unpivot(["is_weekend", "trip_count"], list(DAILY_MEASURES), "measure", "mean")
        .filter(isnotnull("mean"))
    )

    def has_variance(column: str) -> Column:
        return F.max(column) - F.min(column) > _FLOAT_TOLERANCE * F.max(F.abs(column))

    is_defined = (
        (count("*") >= MIN_CORRELATION_DAYS)
        & has_variance("mean")
        & has_variance("trip_count")
    )
    covariance = when(is_defined, covar_pop("mean", "trip_count"))
    stddev_product = stddev_pop("mean") * stddev_pop("trip_count")
    return samples.groupBy("measure", "is_weekend").agg(
        count("*").alias("day_count"),
        try_divide(covariance, stddev_product).alias("correlation"),
        try_divide(covariance, var_pop("mean")).alias("slope"),
    )


def compute_station_rain_effect(trips: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare each station's average departures on wet and dry days.

    A day is wet if at least half its reports show wet weather. Days without reports are excluded.
    """
    is_wet_day = col("is_wet")
    daily_weather = materialize(
        reports.filter(isnotnull("weather_date"))
        .groupBy(col("weather_date").alias("trip_date"))
        .agg(
            (2 * count_if(is_wet(col("weather_condition"))) >= count("*")).alias(
                "is_wet"
            )
        )
    )
    wet_days, dry_days = daily_weather.agg(
        count_if(is_wet_day), count_if(~is_wet_day)
    ).collect()[0]
    return (
        Lookup(daily_weather, ["trip_date"])
        .join(trips.filter(isnotnull("start_station_id")), "inner")
        .groupBy(col("start_station_id").alias("station_id"))
        .agg(
            count_if(is_wet_day).alias("wet_trips"),
            count_if(~is_wet_day).alias("dry_trips"),
        )
        .withColumn("trips_per_wet_day", try_divide("wet_trips", lit(wet_days)))
        .withColumn("trips_per_dry_day", try_divide("dry_trips", lit(dry_days)))
        .withColumn("wet_ratio", try_divide("trips_per_wet_day", "trips_per_dry_day"))
    )


def run_daily_dominant_weather(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild ``daily_dominant_weather``, a fact table with exactly one row per trip date."""
    trips = read_admitted_trips(spark, source_dir)
    reports = read_valid_reports(spark, source_dir)
    table = Warehouse(spark, target).table("daily_dominant_weather")
    return table.replace(daily_dominant_weather(trips, reports))


def run_ridership_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report trips per hour by weather condition and temperature band."""
    trips = read_admitted_trips(spark, source_dir)
    reports = read_valid_reports(spark, source_dir)
    return ridership_by_weather(trips, reports)


def run_weather_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how daily ridership correlates with temperature, humidity, cloud cover and wind."""
    trips = read_admitted_trips(spark, source_dir)
    reports = read_valid_reports(spark, source_dir)
    return compute_weather_correlation(trips, reports)


def run_station_rain_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the effect of wet weather on each station's departures."""
    trips = read_admitted_trips(spark, source_dir)
    reports = read_valid_reports(spark, source_dir)
    return compute_station_rain_effect(trips, reports)
