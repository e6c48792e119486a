"""Ridership reports by time period and rider segment.

Each report pre-aggregates the trips once, so subtotals and windows run on the smaller result.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    grouping_id,
    hour,
    isnotnull,
    lit,
    sequence,
    trunc,
    unix_date,
    weekofyear,
    when,
)

from spokehouse.functions import dates
from spokehouse.functions.aggregates import merged_mean, partial_mean
from spokehouse.functions.dates import DEFAULT_BOUNDS, CalendarBounds
from spokehouse.functions.keys import normalize_user_type
from spokehouse.models.staging import read_admitted_trips
from spokehouse.operators.quantiles import quantile, with_positions
from spokehouse.sources.scratch import materialize

MOVING_AVERAGE_DAYS = (7, 28)
AGE_BAND_YEARS = 10
MAX_PLAUSIBLE_AGE = 99


def _user_type() -> Column:
    return normalize_user_type(col("user_type")).alias("user_type")


def fiscal_rollup(
    trips: DataFrame, bounds: CalendarBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Roll up trips within ``bounds`` by fiscal month, quarter and year, with a grand total."""
    trip_date = col("trip_date")
    # Distinct bike counts are not additive across periods, so pre-aggregate by month and bike.
    monthly_bike_stats = (
        trips.filter(bounds.covers(trip_date))
        .groupBy(trunc(trip_date, "month").alias("trip_date"), "bike_id")
        .agg(
            count("*").alias("trips"),
            *partial_mean("tripduration_sec"),
            F.sum("distance_km").alias("distance_km"),
        )
    )
    period_columns = {
        "fiscal_year": dates.fiscal_year(trip_date),
        "fiscal_quarter": dates.fiscal_quarter(trip_date),
        "fiscal_month_num": dates.fiscal_month(trip_date),
    }
    grain = (
        when(isnotnull("fiscal_month_num"), "month")
        .when(isnotnull("fiscal_quarter"), "quarter")
        .when(isnotnull("fiscal_year"), "year")
        .otherwise("total")
    )
    return (
        monthly_bike_stats.withColumns(period_columns)
        .rollup(*period_columns)
        .agg(
            F.sum("trips").alias("trip_count"),
            count_distinct("bike_id").alias("active_bikes"),
            F.sum("tripduration_sec_sum").alias("total_duration_sec"),
            merged_mean("tripduration_sec").alias("avg_duration_sec"),
            F.sum("distance_km").alias("total_distance_km"),
        )
        .select(grain.alias("grain"), "*")
    )


def weekly_ridership(
    trips: DataFrame, bounds: CalendarBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Count trips within ``bounds`` per ISO week and user type, with 1- and 52-week lags."""
    trip_date = col("trip_date")
    weekly_counts = (
        trips.filter(bounds.covers(trip_date))
        .groupBy(trunc(trip_date, "week").alias("week_start_date"), _user_type())
        .agg(
            count("*").alias("trip_count"),
            count_if(dates.is_weekend(trip_date)).alias("weekend_trips"),
        )
    )
    week_window = Window.partitionBy("week_start_date")
    type_window = Window.partitionBy("user_type").orderBy(unix_date("week_start_date"))

    def lag_trip_count(days: int) -> Column:
        return coalesce(
            F.sum("trip_count").over(type_window.rangeBetween(-days, -days)), lit(0)
        )

    return weekly_counts.select(
        "week_start_date",
        weekofyear("week_start_date").alias("week_of_year"),
        "user_type",
        "trip_count",
        "weekend_trips",
        (col("trip_count") / F.sum("trip_count").over(week_window)).alias("week_share"),
        lag_trip_count(7).alias("prior_week_trips"),
        lag_trip_count(52 * 7).alias("prior_year_trips"),
    )


def compute_daily_ridership_trend(
    trips: DataFrame, bounds: CalendarBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Compute gap-filled daily trip counts with moving averages and fiscal year-to-date totals.

    Missing days between the first and last trip count as 0. Trips outside ``bounds`` are excluded.
    """
    day = col("date_day")
    daily_counts = materialize(
        trips.filter(bounds.covers(col("trip_date")))
        .groupBy(col("trip_date").alias("date_day"))
        .agg(count("*").alias("trip_count"))
    )
    filled_counts = (
        daily_counts.agg(
            sequence(unix_date(F.min(day)), unix_date(F.max(day))).alias("days")
        )
        .select(explode("days").alias("day_number"))
        .select(date_from_unix_date("day_number").alias("date_day"))
        .join(daily_counts, "date_day", "left")
        .fillna(0)
    )
    # Windows are partitioned by fiscal year, so replicate moving-average lookback rows into each.
    last_frame_end = date_add(day, max(MOVING_AVERAGE_DAYS) - 1)
    target_years = sequence(dates.fiscal_year(day), dates.fiscal_year(last_frame_end))
    is_in_year = col("fiscal_year") == dates.fiscal_year(day)
    year_window = Window.partitionBy("fiscal_year").orderBy(day)
    return (
        filled_counts.withColumn("fiscal_year", explode(target_years))
        .select(
            day,
            "trip_count",
            *(
                avg("trip_count")
                .over(year_window.rowsBetween(1 - days, 0))
                .alias(f"avg_{days}d")
                for days in MOVING_AVERAGE_DAYS
            ),
            "fiscal_year",
            F.sum(when(is_in_year, col("trip_count")))
            .over(year_window)
            .alias("fiscal_ytd_trips"),
        )
        .filter(is_in_year)
    )


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Compute trip counts and exact duration percentiles by user type, start weekday and hour."""
    start_time = col("start_time")
    group_keys = ["user_type", "day_of_week_iso", "hour_of_day"]
    histogram = (
        trips.filter(start_time.isNotNull())
        .groupBy(
            _user_type(),
            dates.iso_weekday(start_time.cast("date")).alias("day_of_week_iso"),
            hour(start_time).alias("hour_of_day"),
            "tripduration_sec",
        )
        .agg(count("*").alias("trips"))
    )
    user_type_total = F.sum("trip_count").over(Window.partitionBy("user_type"))
    return (
        with_positions(histogram, group_keys, "tripduration_sec", "trips")
        .groupBy(*group_keys)
        .agg(
            F.sum("trips").alias("trip_count"),
            quantile(0.5).alias("median_duration_sec"),
            quantile(0.9).alias("p90_duration_sec"),
        )
        .select(
            *group_keys,
            "trip_count",
            (col("trip_count") / user_type_total).alias("type_share"),
            "median_duration_sec",
            "p90_duration_sec",
        )
    )


def rider_segments_cube(trips: DataFrame) -> DataFrame:
    """Compute trip counts and mean duration by user type, gender and age band, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask that distinguishes subtotals from null values: 4 if
    user type is rolled up, 2 for gender and 1 for age band.
    """
    age = dates.age_in_year_of(col("trip_date"), col("birth_year"))
    age_band = when(age.between(0, MAX_PLAUSIBLE_AGE), age - age % AGE_BAND_YEARS).cast(
        "int"
    )
    dimensions = ["user_type", "gender", "age_band"]
    return (
        trips.groupBy(_user_type(), "gender", age_band.alias("age_band"))
        .agg(count("*").alias("trips"), *partial_mean("tripduration_sec"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("trips").alias("trip_count"),
            merged_mean("tripduration_sec").alias("avg_duration_sec"),
        )
        .select("rolled_up", *dimensions, "trip_count", "avg_duration_sec")
    )


def run_fiscal_rollup(
    spark: SparkSession, source_dir: str, bounds: CalendarBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Report trip counts, duration and distance by fiscal month, quarter and year."""
    return fiscal_rollup(read_admitted_trips(spark, source_dir), bounds)


def run_weekly_ridership(
    spark: SparkSession, source_dir: str, bounds: CalendarBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Report trips per ISO week and user type, with prior-week and prior-year counts."""
    return weekly_ridership(read_admitted_trips(spark, source_dir), bounds)


def run_daily_ridership_trend(
    spark: SparkSession, source_dir: str, bounds: CalendarBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Report gap-filled daily trip counts with moving averages and fiscal year-to-date totals."""
    return compute_daily_ridership_trend(read_admitted_trips(spark, source_dir), bounds)


def run_hourly_demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report trip counts and durations by user type, weekday and hour."""
    return hourly_demand_profile(read_admitted_trips(spark, source_dir))


def run_rider_segments_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report trips for every combination of user type, gender and age band."""
    return rider_segments_cube(read_admitted_trips(spark, source_dir))
