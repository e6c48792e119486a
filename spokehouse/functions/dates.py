"""Calendar and fiscal attributes of a date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    dayofmonth,
    month,
    quarter,
    trunc,
    weekday,
    year,
)

CALENDAR_START = date(1990, 1, 1)
CALENDAR_END = date(2026, 12, 31)
FIRST_FISCAL_MONTH = 4


@dataclass(frozen=True)
class CalendarBounds:
    """Inclusive date range of the calendar dimension and the reports bounded by it."""

    first_day: date = CALENDAR_START
    last_day: date = CALENDAR_END

    def __post_init__(self):
        if self.last_day < self.first_day:
            raise ValueError(
                f"the calendar cannot end on {self.last_day}, before it starts"
            )

    def covers(self, day: Column) -> Column:
        """Check whether the date is within the bounds."""
        return day.between(self.first_day, self.last_day)


DEFAULT_BOUNDS = CalendarBounds()


def date_key(day: Column) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def is_weekend(day: Column) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return iso_weekday(day) >= 6


def age_in_year_of(day: Column, birth_year: Column) -> Column:
    """Return the age reached in the year of ``day``, as a BIGINT to avoid overflow."""
    return year(day) - birth_year.cast("long")


def _shift_to_fiscal_calendar(day: Column) -> Column:
    """Shift the date forward so that the fiscal year aligns with a calendar year."""
    return add_months(day, (13 - FIRST_FISCAL_MONTH) % 12)


def fiscal_year(day: Column) -> Column:
    """Return the fiscal year, which starts on 1 April and is named after the year it ends in."""
    return year(_shift_to_fiscal_calendar(day))


def fiscal_quarter(day: Column) -> Column:
    """Return the fiscal quarter, from 1 (April to June) to 4 (January to March)."""
    return quarter(_shift_to_fiscal_calendar(day))


def fiscal_month(day: Column) -> Column:
    """Return the fiscal month, from 1 (April) to 12 (March)."""
    return month(_shift_to_fiscal_calendar(day))


def fiscal_year_start(day: Column) -> Column:
    """Return the first day (1 April) of the fiscal year containing the date."""
    return add_months(trunc(day, "month"), 1 - fiscal_month(day))
