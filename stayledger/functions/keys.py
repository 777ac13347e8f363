"""Surrogate key generation and normalization of names and codes for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null placeholder and separator for hashed key components. Changing either would invalidate existing keys.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"

# Characters that prefix the numeric LGA code in census tables.
LGA_CODE_PREFIX_CHARS = "LGA"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the concatenated column values. The result is never null."""
    return F.md5(F.concat_ws(KEY_SEPARATOR, *map(key_part, columns)))


def key_part(column: str) -> Column:
    """Cast a column to a string for use in a surrogate key, replacing nulls with a placeholder."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_KEY_PLACEHOLDER))


def trim_and_lower(column: Column | str) -> Column:
    """Trim leading and trailing spaces and convert to lowercase."""
    return F.lower(F.trim(column))


def trim_and_upper(column: Column | str) -> Column:
    """Trim leading and trailing spaces and convert to uppercase."""
    return F.upper(F.trim(column))


def strip_lga_prefix(code: Column | str) -> Column:
    """Strip the prefix from a census code such as ``LGA10050`` to match the LGA lookup table.

    All leading ``L``, ``G`` and ``A`` characters are removed, regardless of order or count.
    """
    return F.ltrim(code, F.lit(LGA_CODE_PREFIX_CHARS))
