"""Record linkage for properties that were delisted and then relisted under a new listing id.

The data has no addresses, so matching is heuristic: the same host lists the same type of property in the
same area, soon afterwards, at a similar price.

To avoid an all-pairs comparison, candidates are sorted by price and paired by bracket matching, innermost first:
a delisted listing opens a bracket and a new listing closes one. Each round keeps the best match per listing, then
repeats on the unmatched listings until no more matches are possible.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.dates import get_first_month, get_last_month
from stayledger.operators.distribution import distinct_count
from stayledger.operators.joins import join_group_aggregates, union_all
from stayledger.operators.latest import max_row_per_key
from stayledger.session import materialize

# Columns that must match between the old listing's last month and the new listing's first month.
_MATCH_KEYS = (
    "host_id",
    "listing_neighbourhood",
    "property_type",
    "room_type",
    "accommodates",
)


def match_relistings(
    listings: DataFrame, max_months: int = 3, max_price_change: float = 0.3
) -> DataFrame:
    """Match delisted listings one-to-one to new listings that appeared at most ``max_months`` later.

    Log price may differ by up to ``max_price_change``. Matches are ranked by smallest change, then shortest gap.
    Listings that have no host or never had a positive price are not matched. ``lookalikes`` counts the host's other
    listings with the same match keys that appeared in the same month or were recently delisted. A higher count
    means the match is more likely to be a false positive.
    """
    events = materialize(
        _build_entry_exit_events(listings, max_months), "listing-events"
    )
    matches_by_round = []
    while True:
        matches_by_round.append(
            materialize(
                _select_best_matches(_find_candidate_matches(events, max_price_change)),
                "relistings",
            )
        )
        if matches_by_round[-1].isEmpty():
            return union_all(matches_by_round)
        matched = matches_by_round[-1].selectExpr(
            "stack(2, old_listing_id, false, new_listing_id, true) AS (listing_id, is_new)"
        )
        events = materialize(
            events.join(matched, matched.columns, "left_anti"), "listing-events"
        )


def count_host_properties(listings: DataFrame, relistings: DataFrame) -> DataFrame:
    """Count each host's distinct ``listing_ids``, and its ``properties`` after deduplicating relistings."""
    listing_counts = distinct_count(
        listings.filter(F.col("host_id").isNotNull()),
        ["host_id"],
        "listing_id",
        "listing_ids",
    )
    relisting_counts = relistings.groupBy("host_id").agg(
        F.count("*").alias("relistings")
    )
    host_counts = listing_counts.join(relisting_counts, "host_id", "left").fillna(
        {"relistings": 0}
    )
    return host_counts.withColumn(
        "properties", F.col("listing_ids") - F.col("relistings")
    )


def _find_candidate_matches(events: DataFrame, max_price_change: float) -> DataFrame:
    """Pair each new listing with the ``old`` listings adjacent in price order at the same bracket depth.

    Windows are partitioned into overlapping price bands, wide enough that any valid pair shares a band.
    """
    band = F.floor(F.log("price") / max_price_change)
    banded_events = events.withColumn("band", F.explode(F.array(band - 1, band)))
    depth_delta = F.when(F.col("is_new"), -1).otherwise(1)
    blocking_keys = [*_MATCH_KEYS, "return_month", "band"]
    sort_keys = ["price", "is_new", "month_start", -depth_delta * F.col("listing_id")]
    depth = F.sum(depth_delta).over(
        Window.partitionBy(*blocking_keys).orderBy(*sort_keys)
    ) + F.col("is_new").cast("int")
    depth_window = Window.partitionBy(*blocking_keys, "depth").orderBy(*sort_keys)
    listing = F.struct("price", "month_start", "listing_id")
    return (
        banded_events.withColumn("depth", depth)
        .withColumn(
            "neighbours",
            F.array(
                F.lag(listing).over(depth_window), F.lead(listing).over(depth_window)
            ),
        )
        .filter("is_new")
        .withColumn("old", F.explode("neighbours"))
        .filter(_abs_log_price_change() <= max_price_change)
    )


def _select_best_matches(candidates: DataFrame) -> DataFrame:
    """Keep the best candidate per new listing, then the best remaining candidate per old listing."""
    ranking_cols = alias_columns(
        nearness=-_abs_log_price_change(),
        promptness=F.datediff("old.month_start", "month_start"),
        old_first=F.bitwise_not("old.listing_id"),
        new_first=F.bitwise_not("listing_id"),
    )
    detail_cols = alias_columns(
        host_id="host_id",
        listing_neighbourhood="listing_neighbourhood",
        old_last_month="old.month_start",
        new_first_month="month_start",
        price_ratio=F.col("price").cast("double") / F.col("old.price"),
        lookalikes="lookalikes",
    )
    pairs = candidates.select(
        *alias_columns(old_listing_id="old.listing_id", new_listing_id="listing_id"),
        *alias_columns(merit=F.struct(*ranking_cols), details=F.struct(*detail_cols)),
    )
    best_per_new = max_row_per_key(
        pairs, ["new_listing_id"], ["merit", "old_listing_id", "details"]
    )
    best_per_old = max_row_per_key(
        best_per_new, ["old_listing_id"], ["merit", "new_listing_id", "details"]
    )
    return best_per_old.select("old_listing_id", "new_listing_id", "details.*")


def _abs_log_price_change() -> Column:
    return F.abs(F.log("price") - F.log("old.price"))


def _build_entry_exit_events(listings: DataFrame, max_months: int) -> DataFrame:
    """Build one entry event per new listing and one exit event per delisting and possible ``return_month``.

    Groups (match keys and ``return_month``) that contain only entries or only exits are dropped.
    """
    endpoints = materialize(_get_first_and_last_records(listings), "listing-ends")
    boundary_month = F.when(F.col("is_new"), get_first_month(endpoints)).otherwise(
        get_last_month(endpoints)
    )
    events = endpoints.filter(F.col("month_start") != boundary_month).dropna(
        subset=["host_id", "price"]
    )
    month_offsets = F.when(F.col("is_new"), F.lit([0])).otherwise(
        F.lit(list(range(1, max_months + 1)))
    )
    return_months = F.transform(
        month_offsets, lambda offset: F.add_months("month_start", offset)
    )
    events = events.withColumn("return_month", F.explode(return_months))
    keys = [*_MATCH_KEYS, "return_month"]
    group_stats = events.groupBy(*keys).agg(
        *alias_columns(
            lookalikes=F.count("*") - 2, mixed=F.min("is_new") < F.max("is_new")
        )
    )
    return join_group_aggregates(
        events, group_stats.filter("mixed").drop("mixed"), keys
    )


def _get_first_and_last_records(listings: DataFrame) -> DataFrame:
    """Return two rows per listing: its first (``is_new``) and last month, match keys and positive price."""
    state = F.struct("month_start", *_MATCH_KEYS)
    priced_month = F.when(F.col("price") > 0, F.col("month_start"))
    first_record = F.struct(
        *alias_columns(
            is_new=F.lit(True),
            state=F.min(state),
            price=F.min_by("price", priced_month),
        )
    )
    last_record = F.struct(
        *alias_columns(
            is_new=F.lit(False),
            state=F.max(state),
            price=F.max_by("price", priced_month),
        )
    )
    endpoints = listings.groupBy("listing_id").agg(
        F.array(first_record, last_record).alias("ends")
    )
    return endpoints.select("listing_id", F.inline("ends")).select(
        "listing_id", "is_new", "price", "state.*"
    )
