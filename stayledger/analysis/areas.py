"""Revenue rankings and rollups by area and listing type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.keys import trim_and_upper
from stayledger.functions.measures import REVENUE_TYPE, if_active, is_active
from stayledger.functions.numbers import money_mean, money_total, rounded_mean
from stayledger.models.marts import LISTING_TYPE_KEYS
from stayledger.models.star import normalize_name_keys
from stayledger.operators.distribution import MEDIAN, quantile, with_positions
from stayledger.operators.joins import union_all
from stayledger.operators.ranking import NullHandling, filter_rankable, top_ranked
from stayledger.settings import Period

_AREA = "listing_neighbourhood"

# Rollup grouping columns, and level names indexed by the number of columns each level groups by.
_ROLLUP_KEYS = ("month_start", _AREA, "room_type")
_ROLLUP_LEVELS = ("total", "month", "area", "room")


def compute_mean_monthly_revenue(mart: DataFrame, area_col: str) -> DataFrame:
    """Return each area's unweighted mean monthly revenue per active listing, as ``revenue`` and ``rounded``."""
    monthly_revenue = F.col("avg_est_revenue_active").cast(REVENUE_TYPE)
    return mart.groupBy(area_col).agg(
        *alias_columns(
            revenue=money_mean(monthly_revenue), rounded=rounded_mean(monthly_revenue)
        )
    )


def get_top_listing_types_in_top_areas(
    area_mart: DataFrame,
    fact: DataFrame,
    period: Period,
    areas: int = 5,
    nulls: NullHandling = "highest",
) -> DataFrame:
    """Return the listing type with the most stays in ``period`` for each of the top ``areas`` by revenue, keeping ties."""
    top_areas = (
        filter_rankable(
            compute_mean_monthly_revenue(area_mart, _AREA), "revenue", nulls
        )
        .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last(_AREA))
        .limit(areas)
        .select(F.upper(_AREA).alias(_AREA))
    )
    stays = if_active("stays_in_month")
    revenue = if_active("est_revenue")
    listing_types = (
        normalize_name_keys(fact.filter(period.contains("month_start")))
        .groupBy(F.upper(_AREA).alias(_AREA), *LISTING_TYPE_KEYS)
        .agg(
            *alias_columns(stays=F.avg(stays), revenue=money_mean(revenue)),
            *alias_columns(
                avg_stays_active=rounded_mean(stays),
                avg_revenue_active=rounded_mean(revenue),
            ),
        )
        .join(F.broadcast(top_areas.distinct()), _AREA)
    )
    rank_order = [F.desc_nulls_first("stays"), F.desc_nulls_first("revenue")]
    top_types = top_ranked(
        filter_rankable(listing_types, "stays", nulls), [_AREA], rank_order, places=1
    )
    return top_types.drop("stays", "revenue", "rank").orderBy(
        F.desc_nulls_first("avg_revenue_active"), _AREA
    )


def rank_listing_types(fact: DataFrame, period: Period, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` listing types in each area by average stays per active listing in ``period``."""
    listing_types = (
        normalize_name_keys(
            fact.filter(
                period.contains("month_start") & is_active() & F.col(_AREA).isNotNull()
            )
        )
        .groupBy(trim_and_upper(_AREA).alias(_AREA), *LISTING_TYPE_KEYS)
        .agg(
            *alias_columns(
                active_rows=F.count("*"),
                avg_stays_active=F.avg("stays_in_month"),
                avg_revenue_active=money_mean("est_revenue"),
            )
        )
    )
    rank_order = [F.desc("avg_stays_active"), F.desc_nulls_last("avg_revenue_active")]
    return top_ranked(listing_types, [_AREA], rank_order, top_n).withColumnRenamed(
        "rank", "type_rank"
    )


def build_market_rollup(latest: DataFrame) -> DataFrame:
    """Aggregate listings, hosts, median price and revenue by month, area and room type, with subtotals and a grand total.

    Each measure is pre-aggregated to the finest grain it needs before being rolled up.
    """
    level = F.element_at(
        F.lit(list(_ROLLUP_LEVELS)), -1 - F.bit_count(F.grouping_id())
    ).alias("level_name")
    by_price = latest.groupBy(*_ROLLUP_KEYS, if_active("price").alias("price")).agg(
        *alias_columns(listing_months=F.count("*"), revenue=F.sum("est_revenue"))
    )
    key_prefixes = [list(_ROLLUP_KEYS[:depth]) for depth in range(len(_ROLLUP_LEVELS))]
    price_rollup = by_price.groupingSets(
        [[*keys, "price"] for keys in key_prefixes], *_ROLLUP_KEYS, "price"
    ).agg(
        level,
        *alias_columns(
            listing_months=F.sum("listing_months"), revenue=F.sum("revenue")
        ),
    )
    # There is one row per listing and month, so only the grand total needs a distinct count.
    total_listings = latest.agg(
        *alias_columns(
            level_name=F.lit("total"), listings=F.count_distinct("listing_id")
        )
    )

    keys = ["level_name", *_ROLLUP_KEYS]
    return (
        with_positions(
            union_all([price_rollup, _count_hosts_by_level(latest), total_listings]),
            keys,
            "price",
            "listing_months",
        )
        .groupBy(*keys)
        .agg(
            *alias_columns(
                listings=F.coalesce(F.sum("listings"), F.sum("listing_months")),
                hosts=F.sum("hosts"),
                median_price=quantile("price", MEDIAN).cast("double"),
                revenue=money_total("revenue").cast("double"),
            )
        )
        .filter(F.col("listings") > 0)
    )


def _count_hosts_by_level(latest: DataFrame) -> DataFrame:
    """Count the distinct ``hosts`` in every rollup group.

    Each host's finest-grain groups are collected once and the coarser groups are derived from them. This avoids
    buffering and shuffling hosts once per level, and bounds each host's array by the number of groups, regardless
    of its listing count.
    """

    def groups_at_level(depth: int, level: str) -> Column:
        def roll_up_group(leaf_group: Column) -> Column:
            keys = {
                key: F.when(F.lit(index < depth), leaf_group[key])
                for index, key in enumerate(_ROLLUP_KEYS)
            }
            return F.struct(*alias_columns(level_name=F.lit(level), **keys))

        return F.array_distinct(F.transform("groups", roll_up_group))

    by_host = latest.groupBy("host_id").agg(
        F.collect_set(F.struct(*_ROLLUP_KEYS)).alias("groups")
    )
    groups = F.concat(
        *(groups_at_level(depth, level) for depth, level in enumerate(_ROLLUP_LEVELS))
    )
    host_groups = by_host.select("host_id", F.inline(groups))
    return host_groups.groupBy("level_name", *_ROLLUP_KEYS).agg(
        F.count("host_id").alias("hosts")
    )
