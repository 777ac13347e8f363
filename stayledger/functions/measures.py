"""Occupancy and revenue estimates shared by all models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of the availability_30 look-ahead window.
AVAILABILITY_WINDOW_NIGHTS = 30

REVENUE_TYPE = "decimal(29,2)"


def is_active() -> Column:
    """Check whether the listing is active. A null ``has_availability`` is treated as inactive."""
    return F.col("has_availability").eqNullSafe(True)


def if_active(value: Column | str) -> Column:
    """Return ``value`` for active listings and null otherwise, so that aggregates ignore inactive listings."""
    return F.when(is_active(), F.col(value) if isinstance(value, str) else value)


def stay_measures() -> dict[str, Column]:
    """Return ``stays_in_month`` (unavailable nights) and ``est_revenue`` (price times stays, or 0 if inactive)."""
    stays = AVAILABILITY_WINDOW_NIGHTS - F.coalesce("availability_30", F.lit(0))
    revenue = if_active(F.col("price") * stays).otherwise(0)
    return {"stays_in_month": stays, "est_revenue": revenue.cast(REVENUE_TYPE)}
