"""Parse raw JSON weather reports and flatten them to one row per language entry.

Numbers are first read as VARIANT, since a typed ``from_json`` cannot distinguish an invalid number
from a missing one.
"""

from collections import defaultdict
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    forall,
    from_json,
    get,
    is_variant_null,
    isnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    sha2,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NumericType,
    StructField,
    StructType,
    VariantType,
)

from spokehouse.functions.clock import from_epoch_seconds
from spokehouse.functions.numbers import is_finite
from spokehouse.ingest.landing import MALFORMED, MISSING_VALUE, ingest_lines
from spokehouse.operators.frames import all_not_null
from spokehouse.sources.inputs import WEATHER_LINES
from spokehouse.sources.schemas import LINE_SCHEMA, WEATHER_LINE_SCHEMA, WEATHER_SCHEMA
from spokehouse.sources.warehouse import Warehouse

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _numeric_types_to_variant(dtype: DataType) -> DataType:
    """Recursively replace numeric types with VARIANT so raw values can be validated."""
    if isinstance(dtype, StructType):
        return StructType(
            [StructField(f.name, _numeric_types_to_variant(f.dataType)) for f in dtype]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_numeric_types_to_variant(dtype.elementType))
    return VariantType() if isinstance(dtype, NumericType) else dtype


def _with_parsed_report(lines: DataFrame) -> DataFrame:
    """Add ``report``, which is null unless the line is exactly one JSON object."""
    line = col("raw_record")
    schema = _numeric_types_to_variant(WEATHER_LINE_SCHEMA).simpleString()
    # The parser stops after one value, so wrap the line in an array with a sentinel to detect
    # trailing content. A line cannot forge the sentinel, as it would have to contain its own hash.
    sentinel = sha2(line, 256)
    json_array = concat(lit("["), line, lit(',"'), sentinel, lit('"]'))
    variant_report = when(
        try_variant_get("variant", "$[1]", "string") == sentinel,
        try_variant_get("variant", "$[0]", schema),
    )
    # VARIANT rejects duplicate keys, so fall back to from_json, which keeps the last value.
    fallback_report = when(
        get(from_json(json_array, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == sentinel,
        from_json(line, schema, _STRICT_JSON_OPTIONS),
    )
    report = when(isnull("variant"), fallback_report).otherwise(variant_report)
    return lines.withColumn("variant", try_parse_json(json_array)).withColumn(
        "report", when(line.rlike(r"\A\s*+\{"), report)
    )


def _get_leaf_fields(report: Column) -> dict[str, Column]:
    """Return the report-level scalar fields, using the first element of the ``weather`` array."""
    schema = WEATHER_LINE_SCHEMA
    structs = [
        (report["city"], schema["city"].dataType),
        (get(report["weather"], 0), schema["weather"].dataType.elementType),
        (report["main"], schema["main"].dataType),
    ]
    nested_fields = {
        name: struct[name] for struct, dtype in structs for name in dtype.names
    }
    return {"time_num": report["time_num"], **nested_fields}


def _all_fit_numeric_type(values: Column, dtype: DataType) -> Column:
    """Return whether each VARIANT in an array is missing, null or a number that fits ``dtype``."""

    def is_valid_value(value: Column) -> Column:
        number = value.try_cast("double")
        # Strings and booleans also cast to numbers, so exclude them; arrays and objects do not.
        is_number = number.isNotNull() & ~schema_of_variant(value).isin(
            "STRING", "BOOLEAN"
        )
        fits_type = (
            is_finite(number)
            if dtype == DoubleType()
            else value.try_cast(dtype).eqNullSafe(number)
        )
        return value.isNull() | is_variant_null(value) | (is_number & fits_type)

    return values.isNull() | forall(values, is_valid_value)


def parse_weather_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate non-empty lines into one row per language entry, at least one per line.

    ``error_reason`` is MALFORMED (a single row of nulls) if the line is not a JSON object or has an
    invalid numeric field, MISSING_VALUE if the time or city id is missing, and null otherwise.
    Missing fields become null and unknown fields are ignored.
    """
    report = col("report")
    fields = _get_leaf_fields(report)
    dtypes = {name: WEATHER_SCHEMA[name].dataType for name in fields}
    numeric_fields = defaultdict(list)
    for name, dtype in dtypes.items():
        if isinstance(dtype, NumericType):
            numeric_fields[dtype].append(name)
    type_checks = [
        _all_fit_numeric_type(array(*names), dtype)
        for dtype, names in numeric_fields.items()
    ]
    types_valid = reduce(
        and_,
        type_checks,
        _all_fit_numeric_type(report["weather"]["weather_id"], dtypes["weather_id"]),
    )

    is_well_formed = col("is_well_formed")
    typed = {
        name: when(is_well_formed, col(name).try_cast(dtypes[name])) for name in fields
    }
    error_reason = when(~is_well_formed, MALFORMED).when(
        ~all_not_null("time_num", "city_id"), MISSING_VALUE
    )
    reports = (
        _with_parsed_report(lines.filter(col("raw_record") != ""))
        .withColumns(fields)
        .withColumn("is_well_formed", report.isNotNull() & types_valid)
        .withColumns({**typed, "langs": when(is_well_formed, report["langs"])})
        .withColumn("error_reason", error_reason)
    )
    return reports.select(
        "*", posexplode_outer("langs").alias("position", "lang")
    ).select(
        *LINE_SCHEMA.names,
        "time_num",
        from_epoch_seconds(col("time_num")).cast("date").alias("weather_date"),
        *(name for name in fields if name != "time_num"),
        col("position").cast("string").alias("lang_index"),
        "lang.*",
        isnull("error_reason").alias("is_valid"),
        "error_reason",
    )


def run_weather_files_ingest(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Parse raw JSON lines into ``weather_lines_parsed`` and ``weather_lines_quarantine``."""
    warehouse = Warehouse(spark, target)
    return ingest_lines(
        WEATHER_LINES.read(spark, source_dir).filter(col("raw_record") != ""),
        parse_weather_lines,
        warehouse.table("weather_lines_parsed", dated_by="date(load_ts)"),
        warehouse.table("weather_lines_quarantine"),
    )
