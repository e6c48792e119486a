"""Classification of weather reports into four conditions."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, element_at, lit, lower, when

# Ordered from most to least severe; the first match takes precedence.
CONDITIONS = ("Rain", "Snow", "Clouds", "Clear")
WET_CONDITIONS = ("Rain", "Snow")

# Keywords to match for each condition, as (group keywords, description keywords).
CONDITION_KEYWORDS = {
    "Rain": (["rain"], ["rain", "drizzle"]),
    "Snow": (["snow"], ["snow"]),
    "Clouds": (["cloud"], ["cloud"]),
}

# Measures averaged in the daily summaries.
DAILY_MEASURES = ("temp_k", "humidity_pct", "cloud_pct", "wind_speed")


def weather_condition(group: Column, description: Column) -> Column:
    """Return the most severe condition with a case-insensitive keyword match, else ``Clear``."""

    def contains_any(text: Column, keywords: list[str]) -> Column:
        return reduce(or_, (lower(text).contains(keyword) for keyword in keywords))

    matches = [
        when(
            contains_any(group, group_keywords)
            | contains_any(description, desc_keywords),
            name,
        )
        for name, (group_keywords, desc_keywords) in CONDITION_KEYWORDS.items()
    ]
    return coalesce(*matches, lit(CONDITIONS[-1]))


def is_wet(condition: Column) -> Column:
    """Check whether the condition is rain or snow."""
    return condition.isin(*WET_CONDITIONS)


def severity_rank(condition: Column) -> Column:
    """Return the condition's rank, from 1 (most severe) to 4 (least severe)."""
    return array_position(lit(list(CONDITIONS)), condition).cast("int")


def condition_from_rank(rank: Column) -> Column:
    """Return the condition with the given :func:`severity_rank`."""
    return element_at(lit(list(CONDITIONS)), rank)
