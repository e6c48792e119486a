"""Guards for floating-point values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check whether the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf
