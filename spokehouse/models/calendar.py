"""Date dimension: one row per day with calendar and fiscal attributes, loaded incrementally."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    element_at,
    lit,
    month,
    quarter,
    trunc,
    weekofyear,
    year,
)

from spokehouse.functions import dates
from spokehouse.functions.clock import utc_literal
from spokehouse.functions.keys import UNKNOWN_ID
from spokehouse.settings import DEFAULT_RUN_TIME
from spokehouse.sources.inputs import CALENDAR_STATE
from spokehouse.sources.warehouse import Marks, Table, Warehouse

# English month and weekday names, in ISO order.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

# Default watermark when the calendar table is empty.
EMPTY_CALENDAR_WATERMARK = date(1900, 1, 1)

_PERIOD_START_FUNCS = {
    "month": lambda day: trunc(day, "month"),
    "quarter": lambda day: trunc(day, "quarter"),
    "year": lambda day: trunc(day, "year"),
    "fiscal_year": dates.fiscal_year_start,
}


def _boundary_flags(day: Column) -> list[Column]:
    """Build start and end flags for each period. A day ends a period if the next day starts one."""
    return [
        (period_start(check_date) == check_date).alias(f"is_{period}_{boundary}")
        for period, period_start in _PERIOD_START_FUNCS.items()
        for boundary, check_date in (("start", day), ("end", date_add(day, 1)))
    ]


def build_date_attributes(days: DataFrame) -> DataFrame:
    """Build calendar rows from ``date_day`` and ``dw_load_ts``. Weeks are ISO weeks."""
    day = col("date_day")
    week_start = trunc(day, "week")
    month_name = element_at(lit(MONTH_NAMES), month(day))
    day_name = element_at(lit(DAY_NAMES), dates.iso_weekday(day))
    return days.select(
        day,
        dates.date_key(day).alias("date_key"),
        year(day).alias("year_num"),
        quarter(day).alias("quarter_num"),
        month(day).alias("month_num"),
        month_name.alias("month_name"),
        dayofmonth(day).alias("day_of_month"),
        dates.iso_weekday(day).alias("day_of_week_iso"),
        day_name.substr(1, 3).alias("day_name_short"),
        day_name.alias("day_name"),
        weekofyear(day).alias("week_of_year"),
        week_start.alias("week_start_date"),
        date_add(week_start, 6).alias("week_end_date"),
        dates.is_weekend(day).alias("is_weekend"),
        dates.fiscal_year(day).alias("fiscal_year"),
        dates.fiscal_month(day).alias("fiscal_month_num"),
        dates.fiscal_quarter(day).alias("fiscal_quarter"),
        month_name.alias("fiscal_month_name"),
        *_boundary_flags(day),
        "dw_load_ts",
    )


def generate_calendar(
    spark: SparkSession,
    run_time: datetime = DEFAULT_RUN_TIME,
    first: date = dates.CALENDAR_START,
    last: date = dates.CALENDAR_END,
) -> DataFrame:
    """Generate a calendar row for every day from ``first`` to ``last``, inclusive."""
    days = spark.range((last - first).days + 1, numPartitions=1).select(
        date_add(lit(first), col("id").cast("int")).alias("date_day"),
        utc_literal(run_time).alias("dw_load_ts"),
    )
    return build_date_attributes(days)


def with_unknown_day(calendar: DataFrame, run_time: datetime) -> DataFrame:
    """Add the unknown member (``date_key`` -1), which represents any date not in the calendar."""
    unknown_member = calendar.sparkSession.range(1, numPartitions=1).select(
        lit(UNKNOWN_ID).alias("date_key"), utc_literal(run_time).alias("dw_load_ts")
    )
    return calendar.unionByName(unknown_member, allowMissingColumns=True)


def extend_calendar(
    table: Table, calendar: DataFrame, marks: Marks | None = None
) -> DataFrame:
    """Append the ``calendar`` rows after the table's latest date and return the full table.

    Existing rows are never updated, and gaps before the latest date are not backfilled. To fill
    them, replace the table.
    """
    if not table.exists():
        return table.replace(calendar, marks)
    existing = table.read()
    watermark = (
        existing.agg(F.max("date_day")).collect()[0][0] or EMPTY_CALENDAR_WATERMARK
    )
    new_days = calendar.filter(col("date_day") > watermark)
    if not new_days.isEmpty():
        table.append(new_days.join(existing, "date_key", "left_anti"), marks)
    elif marks:
        table.mark(marks)
    return table.read()


def _get_staged_calendar(warehouse: Warehouse, source_dir: str) -> Table:
    """Return the table ``stg_date``, seeding it from ``calendar_state`` if it does not exist."""
    staging_table = warehouse.table("stg_date")
    if not staging_table.exists():
        staging_table.replace(
            build_date_attributes(CALENDAR_STATE.read(warehouse.spark, source_dir))
        )
    return staging_table


def run_dim_date_increment(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    last_day: date = dates.CALENDAR_END,
) -> DataFrame:
    """Extend the stored calendar past its latest date and republish it as ``dim_date``."""
    warehouse = Warehouse(spark, target)
    days = generate_calendar(spark, run_time, last=last_day)
    calendar = extend_calendar(_get_staged_calendar(warehouse, source_dir), days)
    return warehouse.table("dim_date").replace(calendar)


def run_dim_date(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    bounds: dates.CalendarBounds = dates.DEFAULT_BOUNDS,
) -> DataFrame:
    """Fully refresh the stored calendar, filling any gaps, and republish it as ``dim_date``."""
    warehouse = Warehouse(spark, target)
    days = generate_calendar(spark, run_time, bounds.first_day, bounds.last_day)
    calendar = _get_staged_calendar(warehouse, source_dir).replace(days)
    return warehouse.table("dim_date").replace(calendar)
