"""Geospatial distance and coordinate validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance between points given in degrees; null if any input is."""
    cos_product = cos(radians(lat_a)) * cos(radians(lat_b))
    haversine = _haversine(lat_b - lat_a) + cos_product * _haversine(lon_b - lon_a)
    # Floating-point error can push the value just above 1 for antipodal points, making the arcsine
    # NaN. `least` and `greatest` cannot be used to clamp it because they skip nulls.
    clamped = when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return lat.between(-90, 90) & lon.between(-180, 180)
