"""Mortgage coverage: whether a single listing's revenue covers a year of its area's median mortgage repayments."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.dates import (
    MONTHS_PER_YEAR,
    get_first_month,
    get_last_month,
    trailing_year_window,
)
from stayledger.functions.numbers import money_total, percentage, rounded_ratio, varies
from stayledger.models import census
from stayledger.operators.joins import lookup_join
from stayledger.operators.series import forward_fill_months
from stayledger.session import materialize, create_local_dataframe
from stayledger.settings import Period


def compute_mortgage_coverage(
    fact: DataFrame, lga_codes: DataFrame, g02: DataFrame, period: Period
) -> DataFrame:
    """Per area, count the hosts with one listing there whose revenue in ``period`` covers the annual mortgage.

    Each host is counted once per census record matching the area name, in every metric except ``total_hosts``.
    Duplicate lookup rows can therefore push the percentage above 100.
    """
    hosts = (
        fact.filter(period.contains("month_start") & F.col("host_id").isNotNull())
        .groupBy("host_id", F.upper("listing_neighbourhood").alias("lga_name"))
        .agg(
            *alias_columns(
                has_several=varies("listing_id"), revenue=F.sum("est_revenue")
            )
        )
        .filter(~F.col("has_several"))
    )
    mortgages = (
        census.build_lga_code_lookup(lga_codes)
        .join(
            census.extract_numeric_fields(
                g02, monthly=census.MONTHLY_MORTGAGE
            ).dropna(),
            "lga_code",
        )
        .groupBy(*alias_columns(lga_name="lga_key", annual=_annualize("monthly")))
        .agg(F.count("*").alias("records"))
    )
    per_mortgage = (
        lookup_join(hosts, mortgages, ["lga_name"], "inner")
        .groupBy(*mortgages.columns)
        .agg(
            *alias_columns(
                hosts=F.count("*"),
                covering=F.count_if(F.col("revenue") >= F.col("annual")),
            ),
            *alias_columns(revenue=F.sum("revenue"), earning=F.count("revenue")),
        )
    )

    def weighted_sum(value: Column) -> Column:
        return F.sum(value * F.col("records"))

    host_count = F.col("hosts")
    covering_count = weighted_sum(F.col("covering"))
    area_coverage = per_mortgage.groupBy("lga_name").agg(
        *alias_columns(
            total_hosts=F.max(host_count),
            hosts_covering_mortgage=covering_count,
            pct_hosts_covering=rounded_ratio(covering_count * 100, F.max(host_count)),
            avg_host_revenue=rounded_ratio(
                weighted_sum(F.col("revenue")), weighted_sum(F.col("earning")), digits=0
            ),
            avg_annual_mortgage=rounded_ratio(
                weighted_sum(F.col("annual") * host_count), weighted_sum(host_count), 0
            ),
        )
    )
    return area_coverage.orderBy(F.desc("pct_hosts_covering"), "lga_name")


def compute_rolling_coverage(
    latest: DataFrame, lga_codes: DataFrame, g02: DataFrame
) -> DataFrame:
    """Compute mortgage coverage over every full twelve-month window for hosts with one listing across all areas."""
    host_months = latest.groupBy("host_id", "month_start").agg(
        *alias_columns(lowest_id=F.min("listing_id"), highest_id=F.max("listing_id")),
        *alias_columns(
            lga_name=F.max("listing_neighbourhood"), revenue=money_total("est_revenue")
        ),
    )
    host_months = materialize(host_months, "host-months")
    # Months and window ends have at most one row per calendar month, so they are safe to collect and broadcast.
    months = host_months.select("month_start").distinct()
    months = create_local_dataframe(
        latest.sparkSession, months.collect(), months.schema
    )
    window_ends = months.filter(
        F.col("month_start")
        >= F.add_months(get_first_month(months), MONTHS_PER_YEAR - 1)
    )
    mortgages = census.census_metrics_by_lga(
        lga_codes, g02, monthly=census.MONTHLY_MORTGAGE
    ).dropna()
    annual_mortgage = _annualize("monthly")
    covering_count = F.count_if(F.col("revenue") >= _annualize("monthly"))
    hosts = _get_single_listing_windows(host_months, get_last_month(months)).join(
        F.broadcast(window_ends), "month_start"
    )
    return (
        lookup_join(hosts, mortgages, ["lga_name"], "inner")
        .groupBy(
            *alias_columns(
                last_month="month_start",
                lga_name="lga_name",
                annual_mortgage=annual_mortgage.cast("double"),
            )
        )
        .agg(
            *alias_columns(total_hosts=F.count("*"), hosts_covering=covering_count),
            percentage(covering_count, F.count("*")).alias("pct_hosts_covering"),
        )
    )


def _get_single_listing_windows(
    host_months: DataFrame, last_month: Column
) -> DataFrame:
    """Return area and revenue for each twelve-month window ending at ``month_start`` in which a host had one listing."""
    last_window_end = F.least(
        F.add_months("month_start", MONTHS_PER_YEAR - 1), last_month
    )
    filled = forward_fill_months(
        host_months.filter(F.col("host_id").isNotNull()),
        ["host_id"],
        until=last_window_end,
    )

    def agg_trailing_year(agg_fn: Callable[[Column], Column], column: str) -> Column:
        return agg_fn(F.when(F.col("was_seen"), F.col(column))).over(
            trailing_year_window("host_id")
        )

    has_single_listing = agg_trailing_year(F.min, "lowest_id") == agg_trailing_year(
        F.max, "highest_id"
    )
    host_windows = filled.select(
        "month_start",
        "lga_name",
        *alias_columns(
            revenue=agg_trailing_year(F.sum, "revenue"), is_single=has_single_listing
        ),
    )
    return host_windows.filter("is_single")


def _annualize(monthly_col: str) -> Column:
    """Annualize a monthly amount using decimals, so revenue exactly equal to the mortgage counts as covering it."""
    return F.col(monthly_col).try_cast("decimal(18,4)") * MONTHS_PER_YEAR
