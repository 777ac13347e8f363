"""Derive a change data capture (CDC) feed from full monthly snapshots to keep downstream copies in sync."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.dates import monthly_window
from stayledger.models.marts import LISTING_TYPE_KEYS

TRACKED_COLUMNS = (
    "host_id",
    "listing_neighbourhood",
    *LISTING_TYPE_KEYS,
    "price",
    "has_availability",
)


def build_change_feed(latest: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive monthly snapshots, skipping empty months.

    Updates list their ``changed_columns`` using null-safe comparison. Deletes carry the last known values.
    """
    # This array stays small because it has at most one entry per calendar month.
    snapshot_months = latest.select(F.sort_array(F.collect_set("month_start"))).scalar()
    listing_window = monthly_window("listing_id")
    snapshot_number = F.col("number")
    state = F.struct(*TRACKED_COLUMNS)
    listing_snapshots = latest.withColumn("snapshots", snapshot_months).select(
        "listing_id",
        "month_start",
        *TRACKED_COLUMNS,
        F.array_position("snapshots", F.col("month_start")).cast("int").alias("number"),
        F.get("snapshots", snapshot_number).alias("next_month"),
    )
    listing_snapshots = listing_snapshots.withColumns(
        {
            "before": F.when(
                F.lag(snapshot_number).over(listing_window) == snapshot_number - 1,
                F.lag(state).over(listing_window),
            ),
            "stays_on": F.lead(snapshot_number)
            .over(listing_window)
            .eqNullSafe(snapshot_number + 1),
        }
    )
    column_diffs = [
        F.when(~F.col(name).eqNullSafe(F.col("before")[name]), name)
        for name in sorted(TRACKED_COLUMNS)
    ]
    changed_columns = F.when(
        F.col("before").isNotNull(), F.concat_ws(",", *column_diffs)
    )
    upsert_type = F.when(F.col("before").isNull(), "insert").when(
        changed_columns != "", "update"
    )
    delete_type = F.when(~F.col("stays_on"), "delete")
    events = F.array(
        F.struct(
            *alias_columns(
                month_start="month_start",
                change_type=upsert_type,
                changed_columns=changed_columns,
            )
        ),
        F.struct(
            *alias_columns(
                month_start="next_month",
                change_type=delete_type,
                changed_columns=F.lit(None),
            )
        ),
    )
    feed = listing_snapshots.select(
        "listing_id", *TRACKED_COLUMNS, F.inline(events)
    ).dropna(subset=["month_start", "change_type"])
    return feed.select(
        "listing_id", "month_start", "change_type", *TRACKED_COLUMNS, "changed_columns"
    )
