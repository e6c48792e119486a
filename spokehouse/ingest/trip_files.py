"""Strict parsing of raw CSV trip lines.

``from_csv`` is too permissive to decide what to quarantine: it accepts stray and unclosed quotes,
and numbers such as ``1e3`` or ``NaN``. Each line is instead validated against a regex built from
the declared schema before it is split.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    struct,
    substring,
    when,
)
from pyspark.sql.types import DoubleType, StructField

from spokehouse.functions.clock import epoch_seconds
from spokehouse.functions.numbers import is_finite
from spokehouse.ingest.landing import MALFORMED, MISSING_VALUE, ingest_lines
from spokehouse.operators.frames import all_not_null
from spokehouse.sources.inputs import TRIP_LINES
from spokehouse.sources.schemas import LINE_SCHEMA, TRIP_LINE_SCHEMA
from spokehouse.sources.warehouse import Warehouse

STOP_BEFORE_START = "STOP_BEFORE_START"

# Regex for each field type. Text either has no commas or quotes, or is fully quoted with inner
# quotes doubled. Possessive quantifiers keep matching time linear in the line length.
_TEXT_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_TYPE_PATTERNS = {
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def _field_pattern(field: StructField) -> str:
    pattern = _TYPE_PATTERNS.get(field.dataType.simpleString())
    return (
        f'(?:"(?:{pattern})?"|(?:{pattern})?)'
        if pattern
        else f"(?:{_TEXT_FIELD_PATTERN})"
    )


def _cast_field(text: Column, field: StructField) -> Column:
    """Cast text to the field's type; return null if it is out of range or an invalid timestamp."""
    value = text.try_cast(field.dataType)
    return when(is_finite(value), value) if field.dataType == DoubleType() else value


def _unquote(token: Column) -> Column:
    """Strip enclosing quotes and unescape inner quotes; return null for an empty field."""
    unescaped = replace(substring(token, 2, length(token) - 2), lit('""'), lit('"'))
    text = when(token.startswith('"'), unescaped).otherwise(token)
    return when(~token.isin("", '""'), text)


def _is_data_line() -> Column:
    line = col("raw_record")
    return (line != "") & ~line.startswith(f"{TRIP_LINE_SCHEMA.names[0]},")


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate CSV lines into one row each, skipping empty lines and headers.

    ``error_reason`` is the first that applies: MALFORMED (unparseable line or value; all fields are
    set to null), MISSING_VALUE (no bike id, start or stop time), STOP_BEFORE_START, or null.
    """
    line = col("raw_record")
    names = TRIP_LINE_SCHEMA.names
    line_pattern = rf"\A{','.join(map(_field_pattern, TRIP_LINE_SCHEMA))}\z"
    tokens = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_TEXT_FIELD_PATTERN}),")
    )
    unquoted_fields = struct(
        *(
            _unquote(get("written", index)).alias(name)
            for index, name in enumerate(names)
        )
    )
    typed = (
        lines.filter(_is_data_line())
        .withColumn("written", when(line.rlike(line_pattern), tokens))
        .withColumn("texts", when(isnotnull("written"), unquoted_fields))
        .withColumns(
            {f.name: _cast_field(col("texts")[f.name], f) for f in TRIP_LINE_SCHEMA}
        )
    )
    casts_valid = reduce(
        and_, (isnull(f"texts.{name}") | isnotnull(name) for name in names)
    )
    parsed = typed.withColumn(
        "is_well_formed", isnotnull("texts") & casts_valid
    ).withColumns({name: when(col("is_well_formed"), col(name)) for name in names})

    start = col("start_time")
    stop = col("stop_time")
    error_reason = (
        when(~col("is_well_formed"), MALFORMED)
        .when(~all_not_null("bike_id", "start_time", "stop_time"), MISSING_VALUE)
        .when(stop < start, STOP_BEFORE_START)
    )
    return parsed.select(
        *LINE_SCHEMA.names,
        *names,
        start.cast("date").alias("trip_date"),
        (epoch_seconds(stop) - epoch_seconds(start)).alias("duration_seconds_calc"),
        error_reason.isNull().alias("is_valid"),
        error_reason.alias("error_reason"),
    )


def run_trip_files_ingest(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into ``trip_lines_parsed`` and ``trip_lines_quarantine``."""
    warehouse = Warehouse(spark, target)
    return ingest_lines(
        TRIP_LINES.read(spark, source_dir).filter(_is_data_line()),
        parse_trip_lines,
        warehouse.table("trip_lines_parsed", dated_by="date(load_ts)"),
        warehouse.table("trip_lines_quarantine"),
    )
