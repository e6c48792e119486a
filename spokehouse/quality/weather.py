"""Coverage gap and schema drift checks for the weather feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    inline,
    isnotnull,
    lag,
    regexp_replace,
    row_number,
    udf,
)

from spokehouse.functions.admission import is_first_occurrence
from spokehouse.operators.frames import all_not_null
from spokehouse.quality.json_leaves import NUMBER_PATTERN, STRING, json_leaves
from spokehouse.sources.inputs import WEATHER

# Each pattern resumes at the end of the previous match and captures the text to preserve as group 1.
_NEXT_STRING_VALUE_PATTERN = rf'\G((?:[^"]++|{STRING}\s*+:)*+){STRING}'
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{STRING})*+){NUMBER_PATTERN}'


def find_coverage_gaps(weather_df: DataFrame) -> DataFrame:
    """Return each city's date ranges without valid weather that fall between two covered days.

    ``invalid_days`` counts the days in a gap on which the city had records, but no valid ones.
    """
    city_window = Window.partitionBy("city_id").orderBy("weather_date")
    covered_days_df = (
        weather_df.filter(
            is_first_occurrence() & all_not_null("city_id", "weather_date")
        )
        .groupBy("city_id", "weather_date")
        .agg(bool_or("is_valid").alias("is_covered"))
        .withColumn("delivery_day", row_number().over(city_window))
        .filter(col("is_covered"))
    )
    prev_covered_date = lag("weather_date").over(city_window)
    return covered_days_df.select(
        "city_id",
        date_add(prev_covered_date, 1).alias("gap_start"),
        date_sub("weather_date", 1).alias("gap_end"),
        (datediff("weather_date", prev_covered_date) - 1).alias("gap_days"),
        (col("delivery_day") - lag("delivery_day").over(city_window) - 1).alias(
            "invalid_days"
        ),
    ).filter(col("gap_days") > 0)


def _mask_json_values(json_text: Column) -> Column:
    """Replace every JSON string value with an empty string and every number with 0.

    Valid JSON stays valid and invalid JSON stays invalid: the space after each 0 prevents it from
    merging with the following characters into a new number.
    """
    strings_masked = regexp_replace(json_text, _NEXT_STRING_VALUE_PATTERN, '$1""')
    return regexp_replace(strings_masked, _NEXT_NUMBER_PATTERN, r"$1\0 ")


def profile_json_schema(weather_df: DataFrame) -> DataFrame:
    """Return the record count and date range for each leaf path and JSON type in the raw records.

    Paths are inferred from the data. Records are first grouped by structure, since a feed has few
    distinct structures, and each structure is parsed once, to any depth. Records that are not one
    complete JSON object are counted under the path ``$`` as ``malformed``.
    """
    json_leaves_udf = udf(
        json_leaves, "array<struct<path: string, json_type: string>>", useArrow=True
    )
    return (
        weather_df.filter(is_first_occurrence() & isnotnull("raw_record"))
        .groupBy(_mask_json_values(col("raw_record")).alias("shape"))
        .agg(
            count("*").alias("row_count"),
            F.min("weather_date").alias("first_date"),
            F.max("weather_date").alias("last_date"),
        )
        .select("*", inline(json_leaves_udf("shape")))
        .groupBy("path", "json_type")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def run_weather_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the date ranges in which a city has no valid weather reports."""
    return find_coverage_gaps(WEATHER.read(spark, source_dir))


def run_weather_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the fields in the raw weather JSON, with their types and when they were seen."""
    return profile_json_schema(WEATHER.read(spark, source_dir))
