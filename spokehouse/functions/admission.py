"""Source row filters based on the flags set by upstream cleansing.

Each filter is stricter than the previous one. A null flag fails the filter.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_first_occurrence() -> Column:
    """Match the rows to stage: the first occurrence of each record, valid or not."""
    return col("dup_rank") == 1


def is_valid_first_occurrence() -> Column:
    """Match valid first occurrences, used for weather reports and station data from trips."""
    return is_first_occurrence() & col("is_valid")


def is_fact_eligible() -> Column:
    """Match the trips eligible for the fact tables."""
    return is_valid_first_occurrence() & ~col("is_duplicate")
