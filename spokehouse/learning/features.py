"""Feature expressions over staged trips, shared by several models."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, nullif, trim, when

from spokehouse.functions.dates import is_weekend

CUSTOMER = "customer"
SUBSCRIBER = "subscriber"


@dataclass(frozen=True)
class FeatureBounds:
    """Valid ranges for model inputs. Trips with out-of-range values are not dropped.

    Use the same bounds for training and scoring.
    """

    # Longer distances indicate invalid coordinates, such as (0, 0).
    longest_km: float = 100.0
    # Durations outside this range indicate a faulty dock or an unreturned bike.
    shortest_sec: int = 30
    longest_sec: int = 6 * 3600
    youngest_age: int = 10
    oldest_age: int = 99


DEFAULT_FEATURE_BOUNDS = FeatureBounds()


def rider_label() -> Column:
    """Return the trimmed, lowercased user type, or null if it is blank."""
    return nullif(lower(trim("user_type")), lit(""))


def returns_to_start() -> Column:
    """Return whether the trip is a round trip, for which start-to-end distance is uninformative."""
    same_station = col("start_station_id") == col("end_station_id")
    return (same_station | (col("distance_km") == 0)).eqNullSafe(True)


def trip_distance_km(bounds: FeatureBounds) -> Column:
    """Return the start-to-end distance, or null if missing, out of bounds or a round trip."""
    is_usable = ~returns_to_start() & (col("distance_km") <= bounds.longest_km)
    return when(is_usable, col("distance_km"))


def starts_on_weekend() -> Column:
    """Return whether the trip starts on a Saturday or Sunday."""
    return is_weekend(col("start_time").cast("date"))
