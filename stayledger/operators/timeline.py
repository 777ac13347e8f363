"""As-of joins: match each row to the single dimension version that applies on its date.

Stored versions can have overlaps, duplicates and gaps. These are resolved once, on the dimension side,
by flattening each key's versions into a *timeline*: non-overlapping ``[from_day, to_day)`` intervals that
cover all dates. Rows are then matched to it with a plain equi-join that neither drops nor duplicates them.

Versions with the same start date are merged before any per-key processing, so the size of a key's
timeline is bounded by the number of distinct dates rather than by its row count.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.operators.joins import lookup_join

Fallback = Literal["earliest", "latest_prior"]

# Sentinel epoch days that sort before and after every date.
_MIN_DAY = -(2**31)
_MAX_DAY = 2**31 - 1


def join_timeline(
    df: DataFrame, timeline_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Add the timeline's values as of each row's ``date_col``. Values are null for a null date or an unmatched key."""
    epoch_day = F.unix_date(date_col)
    in_interval = (F.col("from_day") <= epoch_day) & (epoch_day < F.col("to_day"))
    return lookup_join(
        df, timeline_df, [key], where=in_interval, spread_by=[date_col]
    ).drop("from_day", "to_day")


def filter_to_month_starts(timeline_df: DataFrame) -> DataFrame:
    """Keep only intervals that contain the first day of a month, leaving at most one per key and month."""
    prev_month_end = F.last_day(F.date_from_unix_date(F.col("from_day") - 1))
    contains_month_start = F.unix_date(prev_month_end) + 1 < F.col("to_day")
    return timeline_df.filter(
        F.when(F.col("from_day") == _MIN_DAY, True).otherwise(contains_month_start)
    )


def oldest_first_timeline(
    versions_df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    fallback: Fallback = "earliest",
) -> DataFrame:
    """Build a timeline that resolves overlaps to the active version with the earliest start.

    Ties go to the smallest values in ``value_cols``. Dates with no active version use the key's earliest version,
    or the most recently started one with ``fallback="latest_prior"``. Undated versions sort last.
    """
    window = Window.partitionBy(key).orderBy("start", *value_cols)
    values = F.struct(*value_cols)
    gap_values = {
        "earliest": F.first(values).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "latest_prior": values,
    }
    windowed_df = _build_intervals(versions_df, key, value_cols).withColumns(
        {
            "taken_until": F.max("end").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "next_start": F.lead("start", default=_MAX_DAY).over(window),
            "in_gap": gap_values[fallback],
        }
    )
    effective_start = F.when(F.col("taken_until").isNull(), _MIN_DAY).otherwise(
        F.greatest("start", "taken_until")
    )
    version_interval = _interval_struct(effective_start, F.col("end"), chosen=values)
    gap_interval = _interval_struct(
        F.greatest("end", "taken_until"), F.col("next_start"), chosen=F.col("in_gap")
    )
    intervals_df = windowed_df.select(
        key, F.inline(F.array(version_interval, gap_interval))
    )
    return intervals_df.filter(F.col("from_day") < F.col("to_day")).select(
        key, "from_day", "to_day", "chosen.*"
    )


def newest_first_timeline(
    versions_df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build a timeline that prefers the most recently started version. Ties go to the greatest values in ``value_cols``.

    ``match_kind`` indicates whether that version is active (``in_force``), has expired (``latest_prior``), or is the
    key's first version and has not started yet (``earliest``). Undated versions are ignored.
    """
    intervals_df = _build_intervals(
        versions_df.filter(F.col("valid_from").isNotNull()), key, value_cols
    )
    per_key_df = intervals_df.groupBy(key).agg(
        F.sort_array(
            F.collect_list(F.struct("start", *value_cols, "end")), asc=False
        ).alias("spans")
    )
    sentinels = F.array(F.lit(_MIN_DAY), F.lit(_MAX_DAY))
    boundaries = F.sort_array(
        F.array_distinct(F.concat("spans.start", "spans.end", sentinels))
    )

    def find_latest_version(condition) -> Column:
        return F.get(F.filter("spans", condition), 0)

    def build_interval(day: Column, index: Column) -> Column:
        return _interval_struct(
            day,
            F.get("turns", index + 1),
            in_force=find_latest_version(
                lambda version: (version.start <= day) & (day < version.end)
            ),
            nearest=find_latest_version(
                lambda version: version.start <= F.greatest(day, F.col("first_start"))
            ),
        )

    exploded_df = (
        per_key_df.withColumns(
            {"turns": boundaries, "first_start": F.array_min("spans.start")}
        )
        .select(key, F.inline(F.transform("turns", build_interval)))
        .filter(F.col("to_day").isNotNull())
    )
    match_kind = (
        F.when(F.col("in_force").isNotNull(), "in_force")
        .when(F.col("from_day") == _MIN_DAY, "earliest")
        .otherwise("latest_prior")
    )
    resolved_df = exploded_df.withColumn("chosen", F.coalesce("in_force", "nearest"))
    return resolved_df.select(
        key,
        "from_day",
        "to_day",
        match_kind.alias("match_kind"),
        *(f"chosen.{c}" for c in value_cols),
    )


def _build_intervals(
    versions_df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one epoch-day interval per key, start and values. Intervals that would end before they start are empty."""
    start, end = (
        F.coalesce(F.unix_date(date_col), F.lit(_MAX_DAY))
        for date_col in ("valid_from", "valid_to")
    )
    grain = dict.fromkeys([key, "valid_from", *value_cols])
    merged_df = (
        versions_df.filter(F.col(key).isNotNull())
        .groupBy(*grain)
        .agg(F.max(end).alias("end"))
    )
    return merged_df.select(
        key,
        *value_cols,
        start.alias("start"),
        F.greatest(start, F.col("end")).alias("end"),
    )


def _interval_struct(from_day: Column, to_day: Column, **fields: Column) -> Column:
    aliased_fields = [value.alias(name) for name, value in fields.items()]
    return F.struct(from_day.alias("from_day"), to_day.alias("to_day"), *aliased_fields)
