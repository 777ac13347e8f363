"""Helpers for calendar months and validity intervals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

MONTHS_PER_YEAR = 12

# Sentinel end date for the current version of a record.
OPEN_END_DATE = "9999-12-31"


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def to_month_index(date_col: Column | str) -> Column:
    """Convert a date to an integer index in which consecutive calendar months differ by one."""
    return F.year(date_col) * MONTHS_PER_YEAR + F.month(date_col)


def fill_open_end(valid_to: Column | str) -> Column:
    """Replace a null ``valid_to`` with the ``OPEN_END_DATE`` sentinel."""
    return F.coalesce(valid_to, F.lit(OPEN_END_DATE).cast("date"))


def monthly_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``month_start``.

    With one row per key and month, partition size is bounded by the number of months.
    """
    return Window.partitionBy(*keys).orderBy("month_start")


def get_first_month(df: DataFrame) -> Column:
    """Return the earliest ``month_start`` in ``df`` as a scalar subquery."""
    return df.select(F.min("month_start")).scalar()


def get_last_month(df: DataFrame) -> Column:
    """Return the latest ``month_start`` in ``df`` as a scalar subquery."""
    return df.select(F.max("month_start")).scalar()


def trailing_year_window(*keys: str) -> WindowSpec:
    """Return a range window over a row's ``month_start`` and the 11 preceding calendar months, regardless of gaps."""
    return (
        Window.partitionBy(*keys)
        .orderBy(to_month_index("month_start"))
        .rangeBetween(1 - MONTHS_PER_YEAR, 0)
    )


def lag_calendar_month(value: Column | str, window: WindowSpec) -> Column:
    """Return the previous calendar month's ``value``, or null after a gap. Assumes one row per ``month_start``."""
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return F.when(is_consecutive, F.lag(value).over(window))


def has_next_month(window: WindowSpec) -> Column:
    """Check whether the series has a row for the next calendar month. Assumes one row per ``month_start``."""
    return F.lead("month_start").over(window).eqNullSafe(F.add_months("month_start", 1))


def utc_now() -> Column:
    """Return the query start time in UTC as a ``timestamp_ntz``, regardless of the session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def to_utc_literal(timestamp: datetime | str) -> Column:
    """Convert a UTC timestamp to a ``timestamp_ntz`` literal, unaffected by the session or system time zone."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def is_loaded_before(cutoff: datetime) -> Column:
    return F.col("loaded_at") < to_utc_literal(cutoff)
