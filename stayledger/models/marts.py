"""The three monthly marts.

The marts are defined by joins to dimensions with duplicate keys, so a fact row can count several times. This
fan-out is never materialized: each row is weighted by its match count, ``copies``, instead.
Rates use integer division to match previously published reports; see ``exact_marts`` for exact values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.dates import monthly_window
from stayledger.functions.measures import if_active, is_active
from stayledger.functions.numbers import (
    nan_to_null,
    safe_divide,
    rounded_ratio,
    safe_integer_divide,
)
from stayledger.models.star import normalize_name_keys
from stayledger.operators.distribution import (
    MEDIAN,
    distinct_count,
    quantile,
    with_positions,
)
from stayledger.operators.joins import (
    lookup_join,
    materialize_for_size_estimate,
    union_all,
)
from stayledger.operators.timeline import (
    join_timeline,
    oldest_first_timeline,
    filter_to_month_starts,
)
from stayledger.sources.warehouse import publish_view

AREA_KEYS = ("listing_neighbourhood",)
LISTING_TYPE_KEYS = ("property_type", "room_type", "accommodates")
HOST_LGA_KEYS = ("host_neighbourhood_lga",)


def weigh_by_host(fact: DataFrame, dim_host: DataFrame) -> DataFrame:
    """Add ``copies``, the number of dimension rows that share the row's host version, and ``superhost_copies``.

    A gold fact references its version by ``host_sk``. For a silver fact, the same join also resolves the version.
    """
    if "host_sk" in fact.columns:
        weights = (
            dim_host.groupBy("host_sk")
            .agg(*_version_counts())
            .filter(_has_non_default_weight())
        )
        weighted_fact = lookup_join(
            fact, weights, ["host_sk"], spread_by=["month_start"]
        )
    else:
        weighted_fact = join_timeline(
            fact,
            materialize_for_size_estimate(host_weights(dim_host)),
            "host_id",
            "month_start",
        )
    return weighted_fact.fillna({"copies": 1, "superhost_copies": 0})


def host_weights(dim_host: DataFrame) -> DataFrame:
    """Return the month ranges in which a host's version has ``copies`` > 1 or ``superhost_copies`` > 0."""
    versions = dim_host.groupBy("host_id", "valid_from").agg(
        *_version_counts(), F.max("valid_to").alias("valid_to")
    )
    timeline = oldest_first_timeline(
        versions, "host_id", ["copies", "superhost_copies"]
    )
    return filter_to_month_starts(timeline.filter(_has_non_default_weight()))


def build_neighbourhood_lga_lookup(dim_location: DataFrame) -> DataFrame:
    """Map each lowercased host neighbourhood to its LGAs, with the version count for each pair in ``copies``."""
    versions_with_lga = dim_location.filter(F.col("lga_name").isNotNull())
    group_keys = alias_columns(
        host_neighbourhood=F.lower("host_neighbourhood"),
        host_neighbourhood_lga="lga_name",
    )
    return versions_with_lga.groupBy(*group_keys).agg(F.count("*").alias("copies"))


def compute_area_measures(fact: DataFrame, dim_host: DataFrame) -> DataFrame:
    """Compute the area mart columns that depend only on a single month."""
    superhost_rate = safe_integer_divide(F.sum("superhosts"), F.sum("hosts")) * 100
    return _compute_segment_measures(
        fact, dim_host, AREA_KEYS, superhost_rate, total_stays=F.sum("active_stays")
    )


def area_mart(fact: DataFrame, dim_host: DataFrame) -> DataFrame:
    """Aggregate supply, prices, hosts, ratings, stays and revenue per listing area and month."""
    return with_percent_changes(compute_area_measures(fact, dim_host), AREA_KEYS)


def build_property_mart(fact: DataFrame, dim_host: DataFrame) -> DataFrame:
    """Compute the area mart's measures per listing type and month. Here ``total_stays`` includes inactive listings."""
    superhost_rate = safe_integer_divide(F.sum("superhosts"), F.sum("hosts") * 100)
    measures = _compute_segment_measures(
        normalize_name_keys(fact),
        dim_host,
        LISTING_TYPE_KEYS,
        superhost_rate,
        total_stays=F.sum("stays"),
    )
    return with_percent_changes(measures, LISTING_TYPE_KEYS)


def area_revenue(fact: DataFrame, dim_host: DataFrame) -> DataFrame:
    """Compute only the area mart's ``active_listings`` and ``avg_est_revenue_active``, in a single aggregation."""
    grouped = weigh_by_host(fact, dim_host).groupBy(*AREA_KEYS, "month_start")
    return grouped.agg(
        *alias_columns(
            active_listings=_weighted_active_count(),
            avg_est_revenue_active=_revenue_per_active_listing(),
        )
    )


def host_mart(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Aggregate hosts and revenue per host LGA and month. Each row counts once per version of its location."""
    fact_with_lga = lookup_join(
        normalize_name_keys(fact),
        build_neighbourhood_lga_lookup(dim_location),
        ["host_neighbourhood"],
        "inner",
    )
    return compute_host_lga_measures(fact_with_lga)


def compute_host_lga_measures(weighted_fact: DataFrame) -> DataFrame:
    """Compute the host mart from fact rows that have a ``host_neighbourhood_lga`` and a ``copies`` weight."""
    host_count = F.count_distinct("host_id")
    return weighted_fact.groupBy(*HOST_LGA_KEYS, "month_start").agg(
        *alias_columns(
            distinct_hosts=host_count,
            avg_est_revenue_active=_revenue_per_active_listing(),
            est_revenue_per_host=rounded_ratio(
                _weighted_sum(F.col("est_revenue")), host_count
            ),
        )
    )


def with_percent_changes(measures: DataFrame, segment: Sequence[str]) -> DataFrame:
    """Add percent changes in active and inactive listings from the segment's previous row, even across month gaps."""

    def percent_change(count: Column) -> Column:
        previous = F.lag(count).over(monthly_window(*segment))
        return rounded_ratio((count - previous) * 100, previous)

    active = F.col("active_listings")
    return measures.withColumns(
        {
            "pct_change_active": percent_change(active),
            "pct_change_inactive": percent_change(F.col("total_listings") - active),
        }
    )


def publish_mart(name: str, mart: DataFrame) -> DataFrame:
    """Publish a mart as a gold view, sorted by its leading columns up to and including ``month_start``."""
    sort_keys = mart.columns[: mart.columns.index("month_start") + 1]
    return publish_view(f"gold.{name}", mart.orderBy(*map(F.asc_nulls_last, sort_keys)))


def _compute_segment_measures(
    fact: DataFrame,
    dim_host: DataFrame,
    segment: Sequence[str],
    superhost_rate: Column,
    total_stays: Column,
) -> DataFrame:
    """Compute measures per segment and month, pre-aggregating by price, which also yields the exact median.

    Distinct hosts are counted separately, so the only shuffle that grows with the data carries just key columns.
    Revenue is price times stays, so it needs one decimal multiplication per price rather than per row.
    """
    group_keys = [*segment, "month_start"]
    score = if_active(nan_to_null("review_scores_rating"))
    weighted_fact = weigh_by_host(fact, dim_host)
    by_price = weighted_fact.groupBy(
        *group_keys, if_active("price").alias("price")
    ).agg(
        *alias_columns(
            listings=F.sum("copies"),
            active=_weighted_active_count(),
            superhosts=F.sum("superhost_copies"),
            score_total=_weighted_sum(score),
            scored=_weighted_count(score),
            stays=_weighted_sum(F.col("stays_in_month")),
            active_stays=_weighted_sum(if_active("stays_in_month")),
        )
    )
    host_counts = distinct_count(fact, group_keys, "host_id", "hosts")
    price = F.col("price")
    priced_count = F.max("rows_in_group")
    return (
        with_positions(
            union_all([by_price, host_counts]), group_keys, "price", "listings"
        )
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                total_listings=F.sum("listings"),
                active_listings=F.sum("active"),
                active_listings_rate=(
                    safe_integer_divide(F.sum("active"), F.sum("listings")) * 100
                ).cast("double"),
                min_price=F.min(price),
                max_price=F.max(price),
                median_price=quantile("price", MEDIAN).cast("double"),
                avg_price=safe_divide(F.sum(price * F.col("listings")), priced_count),
                distinct_hosts=F.sum("hosts"),
                superhost_rate=superhost_rate.cast("double"),
                avg_review_score=rounded_ratio(F.sum("score_total"), F.sum("scored")),
                total_stays=total_stays,
                avg_est_revenue_active=rounded_ratio(
                    F.sum(price * F.col("active_stays")), priced_count
                ),
            )
        )
    )


def _version_counts() -> list[Column]:
    return alias_columns(
        copies=F.count("*"), superhost_copies=F.count_if("host_is_superhost")
    )


def _has_non_default_weight() -> Column:
    """Exclude single-row, non-superhost versions. They are the majority, so this keeps the lookup table small."""
    return (F.col("copies") > 1) | (F.col("superhost_copies") > 0)


def _weighted_active_count() -> Column:
    return F.sum(F.when(is_active(), F.col("copies")).otherwise(0))


def _revenue_per_active_listing() -> Column:
    revenue = if_active("est_revenue")
    return rounded_ratio(_weighted_sum(revenue), _weighted_count(revenue))


def _weighted_sum(value: Column) -> Column:
    return F.sum(value * F.col("copies"))


def _weighted_count(value: Column) -> Column:
    return F.sum(F.when(value.isNotNull(), F.col("copies")))
