"""Surrogate key generation and business key normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, sha2, trim, upper, when

UNKNOWN_ID = -1
UNKNOWN = "UNKNOWN"


def surrogate_key(*parts: Column | str | int) -> Column:
    """Return the lowercase hex SHA-256 of the parts joined by ``|``, with nulls as empty strings.

    The result depends only on the business key, so independent loads produce the same key without
    a shared sequence. Plain strings and numbers are treated as literals.
    """
    string_parts = [coalesce(lit(part).cast("string"), lit("")) for part in parts]
    return sha2(concat_ws("|", *string_parts), 256)


def normalize_user_type(user_type: Column) -> Column:
    """Trim a user type for the dimension, preserving case and mapping null or blank to UNKNOWN."""
    trimmed = trim(user_type)
    return when(trimmed != "", trimmed).otherwise(UNKNOWN)


def user_type_lookup_key(user_type: Column) -> Column:
    """Return the trip fact's join key for a user type: uppercased, but not trimmed.

    This differs from :func:`normalize_user_type`, so some spellings do not match the dimension.
    The ``check_user_type_lookup`` job reports them.
    """
    return coalesce(upper(user_type), lit(UNKNOWN))
