"""Arithmetic on timestamps without a time zone.

All timestamps are stored as ``timestamp_ntz`` in UTC. ``date_trunc``, ``unix_timestamp`` and
``timestampdiff`` convert such values through the session time zone, shifting them around
daylight saving transitions. The expressions here avoid that conversion.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    floor,
    from_utc_timestamp,
    lit,
    timestamp_add,
    timestamp_seconds,
    try_multiply,
    unix_seconds,
    when,
)

REPORTING_ZONE = "Pacific/Auckland"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_EPOCH = datetime(1970, 1, 1)
_FIRST_SECOND = (datetime.min - _EPOCH).days * SECONDS_PER_DAY
_LAST_SECOND = ((datetime.max - _EPOCH).days + 1) * SECONDS_PER_DAY - 1


def format_utc(dt: datetime) -> str:
    """Format ``dt`` as a UTC timestamp string. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return dt.isoformat(sep=" ")


def utc_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal in UTC."""
    return lit(format_utc(dt)).cast("timestamp_ntz")


def to_nz(utc_ts: Column) -> Column:
    """Convert a UTC timestamp to New Zealand local time, accounting for daylight saving."""
    # Several times cheaper than `convert_timezone`, which resolves the time zones for every row.
    seconds = epoch_seconds(utc_ts)
    local_ts = from_utc_timestamp(timestamp_seconds(seconds), REPORTING_ZONE)
    return timestamp_add("SECOND", unix_seconds(local_ts) - seconds, utc_ts)


def load_audit_columns(layer: str, utc_ts: Column) -> list[Column]:
    """Return the audit columns ``<layer>_load_ts_utc`` and ``<layer>_load_ts_nz``."""
    return [
        utc_ts.alias(f"{layer}_load_ts_utc"),
        to_nz(utc_ts).alias(f"{layer}_load_ts_nz"),
    ]


def run_stamps(layer: str, run_time: datetime) -> list[Column]:
    """Return the audit columns for ``layer``, using ``run_time`` as the load timestamp."""
    return load_audit_columns(layer, utc_literal(run_time))


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch, rounding down."""
    # Measure from year 1, since the cast truncates towards zero and would round pre-1970 times up.
    return (timestamp - utc_literal(datetime.min)).cast("long") + _FIRST_SECOND


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp, or null outside the years 1 to 9999."""
    return when(
        seconds.between(_FIRST_SECOND, _LAST_SECOND),
        timestamp_add("SECOND", seconds, utc_literal(_EPOCH)),
    )


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Floor a timestamp to the start of its fixed-length period, with periods aligned to year 1."""
    origin = utc_literal(datetime.min)
    step = lit(duration)
    return origin + step * call_function("div", timestamp - origin, step)


def epoch_hour_from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to whole hours since the Unix epoch, rounding down."""
    return floor(seconds / SECONDS_PER_HOUR)


def epoch_hour(timestamp: Column) -> Column:
    """Convert a UTC timestamp to whole hours since the Unix epoch, rounding down."""
    return epoch_hour_from_seconds(epoch_seconds(timestamp))


def hour_start(hour_index: Column) -> Column:
    """Return the UTC timestamp at the start of the given :func:`epoch_hour`."""
    return from_epoch_seconds(try_multiply(hour_index, lit(SECONDS_PER_HOUR)))
