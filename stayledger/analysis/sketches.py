"""Approximate aggregates by area and month, using sketches whose size is independent of the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.dates import trailing_year_window
from stayledger.functions.measures import is_active

_GROUP_KEYS = ("listing_neighbourhood", "month_start")
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# 2**15 registers give a standard error of about 0.6 percent and use at most 16 KiB.
_HLL_LG_CONFIG_K = 15


def estimate_price_quantiles(
    fact_df: DataFrame, relative_error: float = 0.002
) -> DataFrame:
    """Estimate four quantiles of active listing prices.

    Each estimate is an observed price whose rank error is at most ``relative_error`` times the group's row count.
    """
    estimates = F.percentile_approx(
        F.col("price").cast("double"),
        list(_QUANTILES.values()),
        round(1 / relative_error),
    )
    quantiles_df = (
        fact_df.filter(is_active() & F.col("price").isNotNull())
        .groupBy(*_GROUP_KEYS)
        .agg(*alias_columns(price_count=F.count("*"), estimates=estimates))
    )
    return quantiles_df.select(
        *_GROUP_KEYS,
        "price_count",
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(_QUANTILES))
    )


def build_host_sketches(fact_df: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of host IDs. Unlike distinct counts, they can be merged across months or areas."""
    grouped = fact_df.filter(F.col("host_id").isNotNull()).groupBy(*_GROUP_KEYS)
    return grouped.agg(
        *alias_columns(
            row_count=F.count("*"), sketch=F.hll_sketch_agg("host_id", _HLL_LG_CONFIG_K)
        )
    )


def estimate_distinct_hosts(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct hosts using only the output of ``build_host_sketches``."""
    trailing_sketch = F.hll_union_agg("sketch").over(
        trailing_year_window("listing_neighbourhood")
    )
    estimates = alias_columns(
        hosts_month=F.hll_sketch_estimate("sketch"),
        hosts_12m=F.hll_sketch_estimate(trailing_sketch),
    )
    return sketches_df.select(*_GROUP_KEYS, "row_count", *estimates)
