"""Benchmark each listing against its comparables: similar listings from other hosts that are nearest in price.

No pairwise self-join is needed. Each price level in a market is first pruned to the few listings that could be selected
as comparables, so the search scales with the number of distinct prices rather than with market size. Price levels are
then sorted and searched with a bounded window in each direction.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.measures import is_active
from stayledger.operators.joins import lookup_join
from stayledger.operators.ranking import top_ranked
from stayledger.session import materialize

_MARKET_KEYS = ("month_start", "listing_neighbourhood", "room_type", "accommodates")
_COMPARABLE_MEAN_COLUMNS = {
    "comparable_price": "price",
    "comparable_stays": "stays_in_month",
    "comparable_revenue": "est_revenue",
}


def benchmark_listings(latest: DataFrame, k: int = 5) -> DataFrame:
    """Return each active, priced listing with the mean price, stays and revenue of its ``k`` nearest competitors.

    Competitors have the same month, area, room type and capacity, but a different host. Price ties are broken by the
    smaller listing id. A listing with a null in any of these columns has no competitors and is never selected as one.
    """
    output_cols = ["listing_id", "month_start", *_COMPARABLE_MEAN_COLUMNS.values()]
    priced_listings = latest.filter(is_active() & (F.col("price") > 0)).select(
        *output_cols, *_MARKET_KEYS[1:], "host_id"
    )
    priced_listings = materialize(priced_listings, "offers")

    # Keeping ``k`` listings per host and ``2 * k`` per price level leaves enough candidates after excluding any one host.
    level_keys = [*_MARKET_KEYS, "price"]
    id_order = [F.col("listing_id")]
    candidates = top_ranked(
        priced_listings.dropna(subset=[*_MARKET_KEYS, "host_id"]),
        [*level_keys, "host_id"],
        id_order,
        k,
    )
    candidates = top_ranked(candidates.drop("rank"), level_keys, id_order, 2 * k)
    listing = F.struct("listing_id", "host_id", *_COMPARABLE_MEAN_COLUMNS.values())
    price_levels = _with_price_neighbours(
        candidates.groupBy(*level_keys).agg(
            F.sort_array(F.collect_list(listing)).alias("level")
        ),
        k,
    )

    def summarize_for_host(host: Column) -> Column:
        competitor_arrays = [
            F.slice(_exclude_host_listings(column, host), 1, k)
            for column in ("level", "dearer", "cheaper")
        ]
        return _summarize_nearest_competitors(F.concat(*competitor_arrays), k)

    hosts = F.array_distinct("level.host_id")
    by_host = F.map_from_arrays(hosts, F.transform(hosts, summarize_for_host))
    # For a host with no listing among the candidates, all comparables come from the same price level.
    price_levels = price_levels.select(
        *level_keys,
        *alias_columns(
            by_host=by_host,
            for_others=_summarize_nearest_competitors(F.col("level"), k),
        )
    )
    summary = F.coalesce(F.try_element_at("by_host", F.col("host_id")), "for_others")
    joined = lookup_join(
        priced_listings,
        price_levels,
        level_keys,
        where=F.col("host_id").isNotNull(),
        spread_by=["listing_id"],
    )
    return (
        joined.withColumn("closest", summary)
        .select(*output_cols, "closest.*")
        .fillna({"comparable_count": 0})
    )


def _with_price_neighbours(price_levels: DataFrame, k: int) -> DataFrame:
    """Add ``dearer`` and ``cheaper`` listing arrays, nearest first, sized to give each host at a price ``k`` competitors.

    Consecutive price levels held exclusively by the same host form a block, and every other level is its own block.
    Any two adjacent blocks therefore contain a competitor for any host. The arrays are built after the final sort,
    so no task holds many of them in memory.
    """
    market_window = Window.partitionBy(*_MARKET_KEYS)
    price_window = market_window.orderBy("price")
    block_window = market_window.orderBy("block")
    search_limit = 2 * k
    hosts = F.col("level.host_id")
    sole_host = F.when(F.array_min(hosts) == F.array_max(hosts), F.array_min(hosts))
    blocks = (
        price_levels.withColumn(
            "starts_block",
            F.coalesce(sole_host != F.lag(sole_host).over(price_window), F.lit(True)),
        )
        .withColumn("block", F.count_if("starts_block").over(price_window))
        .groupBy(*_MARKET_KEYS, "block")
        .agg(F.sort_array(F.collect_list(F.struct("price", "level"))).alias("levels"))
    )
    lowest_priced, highest_priced = (
        F.slice(F.flatten(levels), 1, search_limit)
        for levels in (F.col("levels.level"), F.reverse("levels.level"))
    )
    neighbour_cols = alias_columns(
        dearer=F.flatten(
            F.collect_list(lowest_priced).over(
                block_window.rowsBetween(1, search_limit)
            )
        ),
        cheaper=F.flatten(
            F.reverse(
                F.collect_list(highest_priced).over(
                    block_window.rowsBetween(-search_limit, -1)
                )
            )
        ),
    )
    return blocks.select(*_MARKET_KEYS, "levels", *neighbour_cols).select(
        *_MARKET_KEYS, F.inline("levels"), "dearer", "cheaper"
    )


def _exclude_host_listings(listings_col: str, host: Column) -> Column:
    return F.filter(listings_col, lambda listing: listing["host_id"] != host)


def _summarize_nearest_competitors(competitors: Column, k: int) -> Column:
    def with_price_gap(competitor: Column) -> Column:
        return F.struct(
            *alias_columns(
                gap=F.abs(competitor["price"] - F.col("price")), rival=competitor
            )
        )

    def summarize(nearest: Column) -> Column:
        size = F.size(nearest)
        nearest_id = F.get(nearest, 0)["listing_id"]
        means = {
            name: F.try_divide(
                F.aggregate(
                    nearest[column], F.lit(0.0), lambda acc, value: acc + value
                ),
                size,
            )
            for name, column in _COMPARABLE_MEAN_COLUMNS.items()
        }
        return F.struct(
            *alias_columns(
                comparable_count=size, nearest_listing_id=nearest_id, **means
            )
        )

    # Bind the array to a lambda variable via ``transform`` so it is sorted once rather than once per metric.
    return F.transform(
        F.array(
            F.slice(F.sort_array(F.transform(competitors, with_price_gap)), 1, k)[
                "rival"
            ]
        ),
        summarize,
    )[0]
