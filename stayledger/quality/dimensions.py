"""Audits of data quality issues in the dimensions and their histories, and of their impact on the marts."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.dates import fill_open_end
from stayledger.functions.numbers import money_total, varies
from stayledger.models.marts import build_neighbourhood_lga_lookup, weigh_by_host
from stayledger.models.star import (
    NATURAL_KEYS,
    normalize_name_keys,
    get_surrogate_key_column,
)
from stayledger.operators.distribution import distinct_count
from stayledger.operators.joins import lookup_join, union_all
from stayledger.operators.timeline import (
    join_timeline,
    newest_first_timeline,
    filter_to_month_starts,
)
from stayledger.schemas import HISTORY_KEYS, HOST_PROFILE

_DIFFERENCE_FLAGS = dict(
    zip(("name_differs", "since_differs", "superhost_differs"), HOST_PROFILE)
)


def find_duplicate_hosts(dim_hosts_df: DataFrame) -> DataFrame:
    """Return hosts with multiple profiles, flagging the attributes that differ. Null counts as a distinct value."""
    difference_flags = {
        flag: varies(column).eqNullSafe(True)
        | F.count(column).between(1, F.count("*") - 1)
        for flag, column in _DIFFERENCE_FLAGS.items()
    }
    hosts_df = dim_hosts_df.groupBy("host_id").agg(
        *alias_columns(profile_count=F.count("*"), **difference_flags)
    )
    return hosts_df.filter(F.col("profile_count") > 1)


def find_interval_violations(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Return the keys in each history that lack contiguous, non-overlapping intervals with exactly one open version."""
    keys = ["history_name", "natural_key"]
    versions_df = union_all(
        history_df.select(
            *alias_columns(
                history_name=F.lit(name),
                natural_key=F.col(HISTORY_KEYS[name]).cast("string"),
            ),
            *alias_columns(
                start="valid_from",
                end=fill_open_end("valid_to"),
                is_open=F.col("valid_to").isNull(),
            ),
        )
        for name, history_df in histories.items()
    )
    intervals_df = versions_df.groupBy(*keys, "start", "end").agg(
        *alias_columns(rows=F.count("*"), open=F.count_if("is_open"))
    )

    start = F.col("start")
    row_count = F.col("rows")
    max_prev_end = F.col("reached")
    window = Window.partitionBy(*keys).orderBy("start", "end")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    windowed_df = intervals_df.withColumns(
        {
            "reached": F.max(F.when(start.isNotNull(), F.col("end"))).over(
                preceding_window
            ),
            "is_new_start": ~start.eqNullSafe(F.lag(start).over(window)),
        }
    )
    violations = {
        "undated_count": F.sum(F.when(start.isNull(), row_count).otherwise(0)),
        "shared_start_count": F.sum(F.when(start.isNull(), 0).otherwise(row_count))
        - F.count_if("is_new_start"),
        "overlap_count": F.count_if(start < max_prev_end),
        "gap_count": F.count_if(start > max_prev_end),
    }
    per_key_df = windowed_df.groupBy(*keys).agg(
        *alias_columns(
            version_count=F.sum(row_count), open_count=F.sum("open"), **violations
        )
    )
    return per_key_df.filter((F.col("open_count") != 1) | (F.greatest(*violations) > 0))


def reconcile_marts(
    fact_df: DataFrame, dim_host_df: DataFrame, dim_location_df: DataFrame
) -> DataFrame:
    """Compare monthly fact row counts and revenue before and after the marts' dimension joins."""
    neighbourhoods_df = (
        weigh_by_host(fact_df, dim_host_df)
        .groupBy("month_start", "host_neighbourhood")
        .agg(
            *alias_columns(
                rows=F.count("*"),
                weighed_rows=F.sum("copies"),
                revenue=F.sum("est_revenue"),
            )
        )
    )
    fanout_df = (
        build_neighbourhood_lga_lookup(dim_location_df)
        .groupBy("host_neighbourhood")
        .agg(F.sum("copies").alias("versions"))
    )
    joined_df = lookup_join(
        normalize_name_keys(neighbourhoods_df), fanout_df, ["host_neighbourhood"]
    ).fillna({"versions": 0})
    row_count = F.col("rows")
    version_count = F.col("versions")
    return (
        union_all(
            [
                joined_df,
                distinct_count(fact_df, ["month_start"], "listing_id", "listings"),
            ]
        )
        .groupBy("month_start")
        .agg(
            *alias_columns(
                fact_rows=F.sum(row_count),
                distinct_listings=F.sum("listings"),
                area_mart_rows=F.sum("weighed_rows"),
                host_mart_pairs=F.sum(row_count * version_count),
                host_mart_lost_rows=F.sum(
                    F.when(version_count == 0, row_count).otherwise(0)
                ),
                fact_revenue=money_total("revenue").cast("double"),
                host_mart_revenue=money_total(F.col("revenue") * version_count).cast(
                    "double"
                ),
            )
        )
    )


def count_version_matches(
    fact_df: DataFrame, dim_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Count the fact rows matching an active version, a fallback version or no version, per gold dimension and month."""
    return union_all(
        _count_dim_version_matches(
            normalize_name_keys(fact_df), normalize_name_keys(dim_df)
        )
        for dim_df in dim_dfs
    )


def _count_dim_version_matches(fact_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    surrogate_key = get_surrogate_key_column(dim_df)
    natural_key = NATURAL_KEYS[surrogate_key]
    monthly_counts_df = fact_df.groupBy(natural_key, "month_start").agg(
        F.count("*").alias("rows")
    )
    # An undated version is never active, but the fact table still uses it as a fallback.
    timeline_df = newest_first_timeline(
        dim_df.withColumn("valid_from", fill_open_end("valid_from")), natural_key, []
    )
    joined_df = join_timeline(
        monthly_counts_df,
        filter_to_month_starts(timeline_df),
        natural_key,
        "month_start",
    )
    match_kind = F.col("match_kind")
    has_key = F.col(natural_key).isNotNull()
    conditions = {
        "in_force_rows": match_kind == "in_force",
        "fallback_rows": match_kind != "in_force",
        "unknown_key_rows": match_kind.isNull() & has_key,
        "keyless_rows": ~has_key,
    }
    counts = {
        name: F.sum(F.when(condition, F.col("rows")).otherwise(0))
        for name, condition in conditions.items()
    }
    return joined_df.groupBy(
        F.lit(surrogate_key).alias("surrogate_key"), "month_start"
    ).agg(*alias_columns(**counts))
