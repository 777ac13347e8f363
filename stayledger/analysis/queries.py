"""Standalone analysis queries that read the source tables in ``source_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayledger.analysis import (
    areas,
    comparables,
    demographics,
    hosts,
    lifecycle,
    mortgages,
    prices,
    sketches,
)
from stayledger.models import marts
from stayledger.models.derived import load_models
from stayledger.settings import AS_OF, REPORT_PERIOD, Period
from stayledger.sources.warehouse import Warehouse

_AREA = "listing_neighbourhood"


def top_bottom_lga_demographics(
    spark: SparkSession,
    source_dir: str,
    period: Period = REPORT_PERIOD,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the top and bottom three host LGAs by revenue per active listing, with their demographics."""
    models = load_models(spark, source_dir, as_of)
    mart_df = marts.host_mart(models.fact(period), models.dim_location())
    return demographics.get_top_and_bottom_lgas(
        mart_df, models.codes(), models.g01(), models.g02(), period
    )


def age_revenue_points(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each area's revenue per active listing and the median age of its LGA."""
    models = load_models(spark, source_dir, as_of)
    mart_df = marts.area_revenue(models.fact(), models.dim_host())
    return demographics.get_age_revenue_points(
        mart_df, models.suburbs(), models.codes(), models.g02()
    )


def age_revenue_correlation(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the correlation and regression line between median age and revenue per active listing."""
    return demographics.fit_age_revenue_regression(
        age_revenue_points(spark, source_dir, as_of)
    )


def lga_market_profile(
    spark: SparkSession, source_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Rank areas by revenue per active listing, and include listings per resident and age distribution."""
    models = load_models(spark, source_dir)
    latest_df = models.latest(period, up_to=_AREA)
    return demographics.build_market_profile(
        latest_df, models.codes(), models.g01(), models.g02(), period
    )


def census_revenue_correlations(
    spark: SparkSession, source_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute the correlation between revenue per active listing and each census field."""
    models = load_models(spark, source_dir)
    tables = {"g01": models.g01(), "g02": models.g02()}
    return demographics.compute_census_correlations(
        models.latest(period, up_to=_AREA), models.codes(), tables, period
    )


def best_listing_type(
    spark: SparkSession,
    source_dir: str,
    period: Period = REPORT_PERIOD,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the listing type with the most stays in each of the five highest-earning areas."""
    models = load_models(spark, source_dir, as_of)
    mart_df = marts.area_revenue(models.fact(), models.dim_host())
    return areas.get_top_listing_types_in_top_areas(
        mart_df, models.fact(period), period
    )


def listing_type_ranking(
    spark: SparkSession,
    source_dir: str,
    period: Period = REPORT_PERIOD,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the top three listing types by stays in each area."""
    return areas.rank_listing_types(
        load_models(spark, source_dir, as_of).fact(period), period
    )


def market_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up listings, hosts, median price and revenue by month, area and room type, with subtotals and a total."""
    return areas.build_market_rollup(
        load_models(spark, source_dir).latest(up_to="room_type")
    )


def multi_listing_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hosts with multiple listings and the number of LGAs those listings span."""
    return hosts.multi_listing_hosts(load_models(spark, source_dir).raw())


def multi_listing_host_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count multi-listing hosts operating in a single LGA versus multiple LGAs."""
    return hosts.count_hosts_by_area_spread(multi_listing_hosts(spark, source_dir))


def single_listing_hosts(
    spark: SparkSession,
    source_dir: str,
    period: Period = REPORT_PERIOD,
    as_of: date = AS_OF,
) -> DataFrame:
    """Count hosts with exactly one listing."""
    return hosts.count_single_listing_hosts(
        load_models(spark, source_dir, as_of).fact(period), period
    )


def host_monthly_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each host's listings, areas and revenue by month, with trailing 12-month revenue."""
    return hosts.build_monthly_portfolios(
        load_models(spark, source_dir).latest(up_to=_AREA)
    )


def top_hosts_by_area(
    spark: SparkSession, source_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return the top ten hosts by revenue in each area, with their share of the area's revenue."""
    return hosts.get_top_hosts(
        load_models(spark, source_dir).latest(period, up_to=_AREA), period
    )


def host_revenue_concentration(
    spark: SparkSession, source_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Measure revenue concentration across the hosts in each area."""
    return hosts.compute_revenue_concentration(
        load_models(spark, source_dir).latest(period, up_to=_AREA), period
    )


def superhost_performance(
    spark: SparkSession, source_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compare superhosts with other hosts on price, stays, rating and revenue, by area and room type."""
    return hosts.compare_superhosts(
        load_models(spark, source_dir).latest(period), period
    )


def host_revenue_flows(
    spark: SparkSession,
    source_dir: str,
    period: Period = REPORT_PERIOD,
    as_of: date = AS_OF,
) -> DataFrame:
    """Break down each area's revenue by the hosts' home LGA to show how much is retained locally."""
    models = load_models(spark, source_dir, as_of)
    return hosts.compute_revenue_flows(models.fact(period), models.suburbs(), period)


def host_handover_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group hosts connected by listing transfers to identify portfolios that span multiple accounts."""
    return hosts.find_connected_host_groups(load_models(spark, source_dir).raw())


def mortgage_coverage(
    spark: SparkSession,
    source_dir: str,
    period: Period = REPORT_PERIOD,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute, per LGA, the share of hosts with one listing there whose revenue covers the annual median mortgage."""
    models = load_models(spark, source_dir, as_of)
    return mortgages.compute_mortgage_coverage(
        models.fact(period), models.codes(), models.g02(), period
    )


def rolling_mortgage_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute mortgage coverage for hosts with one listing overall, by LGA and rolling 12-month window."""
    models = load_models(spark, source_dir)
    return mortgages.compute_rolling_coverage(
        models.latest(up_to=_AREA), models.codes(), models.g02()
    )


def listing_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new, continuing, returning and churned listings by area and month."""
    return lifecycle.compute_turnover(
        load_models(spark, source_dir).latest(up_to=_AREA)
    )


def listing_active_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each listing's runs of consecutive active months, with stays and revenue per run."""
    return lifecycle.find_active_spells(
        load_models(spark, source_dir).latest(up_to="has_availability")
    )


def listing_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the listings in each monthly cohort that remain listed and active in subsequent months."""
    return lifecycle.compute_cohort_retention(
        load_models(spark, source_dir).latest(up_to="has_availability")
    )


def area_revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each area's month-over-month revenue change into exits, entries, prices and stays."""
    return lifecycle.build_revenue_bridge(
        load_models(spark, source_dir).latest(up_to=_AREA)
    )


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find active listings whose price is an outlier for their area, room type and month."""
    return prices.find_outliers(
        load_models(spark, source_dir).latest(up_to="room_type")
    )


def comparable_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark each active listing's monthly price, stays and revenue against its five closest competitors."""
    return comparables.benchmark_listings(
        load_models(spark, source_dir).latest(up_to="accommodates")
    )


def like_for_like_price_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each area's month-over-month price change using the same listings in both months."""
    return prices.compute_like_for_like_change(
        load_models(spark, source_dir).latest(up_to=_AREA)
    )


def repeat_listing_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a market-wide monthly price index that controls for changes in the listing mix."""
    return prices.compute_repeat_listing_index(
        load_models(spark, source_dir).latest(up_to="has_availability")
    )


def approx_price_quantiles(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate price quantiles by area and month."""
    return sketches.estimate_price_quantiles(
        load_models(spark, source_dir, as_of).fact()
    )


def approx_distinct_hosts(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct host counts per area from stored monthly sketches."""
    sketches_df = sketches.build_host_sketches(
        load_models(spark, source_dir, as_of).fact()
    )
    return sketches.estimate_distinct_hosts(
        Warehouse.sandbox(spark).write("gold.host_sketches", sketches_df)
    )
