"""Host analysis: portfolio size, geographic spread and market concentration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.dates import trailing_year_window
from stayledger.functions.keys import trim_and_lower, trim_and_upper
from stayledger.functions.measures import is_active
from stayledger.functions.numbers import money_total, safe_divide, varies
from stayledger.operators.components import connected_components
from stayledger.operators.distribution import (
    MEDIAN,
    distinct_count,
    quantile,
    with_positions,
    with_positions_in_bands,
)
from stayledger.operators.joins import lookup_join, union_all
from stayledger.operators.ranking import top_ranked
from stayledger.session import materialize
from stayledger.settings import Period

_AREA = "listing_neighbourhood"


def multi_listing_hosts(fact: DataFrame, min_listings: int = 2) -> DataFrame:
    """Return listing and area counts for hosts with at least ``min_listings`` listings, by descending area count."""
    return (
        fact.groupBy("host_id")
        .agg(
            *alias_columns(
                n_listings=F.count_distinct("listing_id"),
                n_lgas=F.count_distinct(F.upper(_AREA)),
            )
        )
        .filter(F.col("n_listings") >= min_listings)
        .orderBy(F.desc("n_lgas"), F.desc("n_listings"), "host_id")
    )


def count_hosts_by_area_spread(hosts: DataFrame) -> DataFrame:
    """Count single-area hosts and all other hosts in ``multi_listing_hosts`` output. Zero counts become null.

    The columns keep their published names, but superhost status is not used.
    """

    def count_hosts_where(condition: Column) -> Column:
        return F.nullifzero(F.count_if(condition))

    is_single_lga = F.col("n_lgas") == 1
    return hosts.agg(
        *alias_columns(
            superhosts_single_lga=count_hosts_where(is_single_lga),
            superhosts_multiple_lga=count_hosts_where(~is_single_lga),
        )
    )


def count_single_listing_hosts(fact: DataFrame, period: Period) -> DataFrame:
    """Return one row with the number of hosts who had exactly one listing in ``period``."""
    hosts = (
        fact.filter(period.contains("month_start"))
        .groupBy("host_id")
        .agg(varies("listing_id").alias("has_several"))
    )
    return hosts.agg(F.count_if(~F.col("has_several")).alias("single_listing_hosts"))


def build_monthly_portfolios(latest: DataFrame) -> DataFrame:
    """Aggregate listings, areas and revenue by host and month, with trailing twelve-month revenue."""
    host_months = (
        latest.filter(F.col("host_id").isNotNull())
        .groupBy("host_id", "month_start")
        .agg(
            *alias_columns(
                listings=F.count("*"),
                active_listings=F.count_if(is_active()),
                areas=F.count_distinct(_AREA),
                revenue=money_total("est_revenue"),
            )
        )
    )
    trailing_revenue = F.sum("revenue").over(trailing_year_window("host_id"))
    return host_months.withColumn(
        "revenue_12m", trailing_revenue.cast("double")
    ).withColumn("revenue", F.col("revenue").cast("double"))


def get_top_hosts(latest: DataFrame, period: Period, top_n: int = 10) -> DataFrame:
    """Return each area's ``top_n`` hosts by revenue in ``period``, with their share of the area's revenue."""
    host_revenue = materialize(_aggregate_host_revenue(latest, period), "earners")
    area_totals = host_revenue.groupBy(_AREA).agg(F.sum("revenue").alias("total"))
    top_hosts = top_ranked(
        host_revenue, [_AREA], [F.desc("revenue"), F.asc("host_id")], top_n
    ).join(area_totals, _AREA)
    revenue_cols = alias_columns(
        revenue=F.col("revenue").cast("double"),
        revenue_share=safe_divide(F.col("revenue"), F.col("total")),
    )
    return top_hosts.select(
        _AREA, F.col("rank").alias("host_rank"), "host_id", "listings", *revenue_cols
    )


def compute_revenue_concentration(latest: DataFrame, period: Period) -> DataFrame:
    """Compute host revenue concentration per area: Herfindahl index, top-decile share and Gini coefficient.

    The pairwise Gini sum is computed from ranks: each revenue is added once for every host with lower revenue,
    and subtracted once for every host with higher revenue.
    """
    histogram = (
        _aggregate_host_revenue(latest, period)
        .groupBy(_AREA, "revenue")
        .agg(F.count("*").alias("equals"))
    )
    frequency = F.col("equals")
    hosts_below = F.col("rows_below")
    host_count = F.col("rows_in_group")
    hosts_above = host_count - hosts_below - frequency
    top_decile_count = F.greatest(
        F.lit(0), F.least(frequency, F.ceil(host_count / 10) - hosts_above)
    )
    revenue = F.col("revenue")
    total = F.sum(F.col("revenue") * frequency).cast("double")
    return (
        with_positions_in_bands(histogram, [_AREA], "revenue", "equals")
        .groupBy(_AREA)
        .agg(
            *alias_columns(
                hosts=F.sum(frequency),
                total_revenue=total,
                hhi=F.sum(revenue**2 * frequency) / total**2,
                top_decile_share=safe_divide(F.sum(revenue * top_decile_count), total),
                gini=safe_divide(
                    F.sum(revenue * frequency * (hosts_below - hosts_above)),
                    F.sum(frequency) * total,
                ),
            )
        )
    )


def compare_superhosts(latest: DataFrame, period: Period) -> DataFrame:
    """Compare the active listings of superhosts and non-superhosts within each area and room type."""
    market_keys = [_AREA, "room_type"]
    keys = [*market_keys, "host_is_superhost"]
    active_listings = latest.filter(
        period.contains("month_start")
        & is_active()
        & F.col("host_is_superhost").isNotNull()
    )
    by_price = active_listings.groupBy(*keys, "price").agg(
        *alias_columns(
            listing_months=F.count("*"),
            stays=F.sum("stays_in_month"),
            rating_total=F.sum("review_scores_rating"),
            rated=F.count("review_scores_rating"),
            revenue=F.sum("est_revenue"),
        )
    )
    partial_aggregates = union_all(
        [by_price, distinct_count(active_listings, keys, "host_id", "hosts")]
    )
    group_metrics = (
        with_positions(partial_aggregates, keys, "price", "listing_months")
        .groupBy(*keys)
        .agg(
            *alias_columns(
                listing_months=F.sum("listing_months"),
                hosts=F.sum("hosts"),
                median_price=quantile("price", MEDIAN).cast("double"),
                avg_stays=safe_divide(F.sum("stays"), F.sum("listing_months")),
                avg_rating=safe_divide(F.sum("rating_total"), F.sum("rated")),
                avg_revenue=safe_divide(F.sum("revenue"), F.max("rows_in_group")),
            )
        )
    )
    non_superhost_revenue = F.max(
        F.when(~F.col("host_is_superhost"), F.col("avg_revenue"))
    ).over(Window.partitionBy(*market_keys))
    return group_metrics.withColumn(
        "revenue_ratio", safe_divide(F.col("avg_revenue"), non_superhost_revenue)
    )


def compute_revenue_flows(
    fact: DataFrame, suburbs: DataFrame, period: Period
) -> DataFrame:
    """Break down each area's revenue by the host's home LGA, which is null when unknown.

    If a suburb spans several LGAs, its revenue is split equally between them to avoid double counting.
    """
    suburb_lgas = (
        suburbs.select(
            *alias_columns(
                place=trim_and_lower("suburb_name"), host_lga=trim_and_upper("lga_name")
            )
        )
        .dropna()
        .distinct()
    )
    suburb_lgas = suburb_lgas.withColumn(
        "lgas", F.count("*").over(Window.partitionBy("place"))
    )
    revenue_by_host_suburb = (
        fact.filter(period.contains("month_start"))
        .groupBy(
            *alias_columns(
                listing_lga=trim_and_upper(_AREA),
                place=trim_and_lower("host_neighbourhood"),
            )
        )
        .agg(money_total("est_revenue").alias("revenue"))
    )
    flows = (
        lookup_join(revenue_by_host_suburb, suburb_lgas, ["place"])
        .groupBy("listing_lga", "host_lga")
        .agg(
            F.sum(safe_divide(F.col("revenue"), F.coalesce("lgas", F.lit(1)))).alias(
                "revenue"
            )
        )
    )
    area_total = F.sum("revenue").over(Window.partitionBy("listing_lga"))
    is_local = F.col("listing_lga") == F.col("host_lga")
    return flows.withColumns(
        {
            "revenue_share": safe_divide(F.col("revenue"), area_total),
            "is_local": is_local,
        }
    )


def find_connected_host_groups(raw: DataFrame) -> DataFrame:
    """Group hosts into connected components by shared listings, using the smallest host id as the group id.

    Each host of a listing gets one edge to that listing's smallest host id, which connects them without generating
    all pairs.
    """
    listing_hosts = materialize(
        raw.select("listing_id", "host_id").dropna().distinct(), "holders"
    )
    listings = listing_hosts.groupBy("listing_id").agg(
        *alias_columns(first_host=F.min("host_id"), handed_over=varies("host_id"))
    )
    edges = lookup_join(
        listing_hosts, listings.filter("handed_over"), ["listing_id"], "inner"
    )
    components = connected_components(edges, "host_id", "first_host").withColumnRenamed(
        "node", "host_id"
    )

    # Attribute each listing to its smallest host id so it is counted only once in its group.
    attributed_listings = union_all(
        [
            listing_hosts.select("host_id"),
            listings.select("listing_id", *alias_columns(host_id="first_host")),
        ]
    )
    hosts = attributed_listings.groupBy("host_id").agg(
        F.count("listing_id").alias("listings")
    )
    members = hosts.join(components, "host_id", "left").withColumn(
        "group_id", F.coalesce("root", "host_id")
    )
    members = materialize(members.drop("root"), "members")
    group_totals = members.groupBy("group_id").agg(
        *alias_columns(group_hosts=F.count("*"), group_listings=F.sum("listings"))
    )
    return lookup_join(members.drop("listings"), group_totals, ["group_id"], "inner")


def _aggregate_host_revenue(latest: DataFrame, period: Period) -> DataFrame:
    """Return one row per area and host with positive revenue in ``period``."""
    return (
        latest.filter(
            period.contains("month_start")
            & F.col("host_id").isNotNull()
            & F.col(_AREA).isNotNull()
        )
        .groupBy(_AREA, "host_id")
        .agg(
            *alias_columns(
                listings=F.count_distinct("listing_id"), revenue=F.sum("est_revenue")
            )
        )
        .filter(F.col("revenue") > 0)
    )
