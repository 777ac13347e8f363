"""Tables maintained incrementally from a stream of raw listing rows.

Late data is always accepted, so there are no watermarks. A micro-batch writes only its own rows or keys,
never the full set of listings. Each job starts a query; see ``runner.start_foreach_batch`` for ``interval``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayledger.functions.columns import alias_columns
from stayledger.functions.measures import if_active, is_active
from stayledger.functions.numbers import money_mean
from stayledger.models import silver, star
from stayledger.operators.latest import max_row_per_key
from stayledger.session import materialize, run_concurrently, create_local_dataframe
from stayledger.settings import AS_OF
from stayledger.sources.warehouse import Warehouse
from stayledger.streaming.runner import start_foreach_batch
from stayledger.streaming.upserts import read_upserted, start_upserts

GOLD_FACT = "gold.streamed_fact"
AREA_TOTALS_TABLE = "gold.area_month_totals"
CURRENT_LISTINGS_TABLE = "silver.current_listings"
SUPERHOST_HISTORY_TABLE = "history.superhost_history"

# A listing's current state is the row that sorts highest by these columns.
_STATE_ORDER = (
    "last_seen",
    "loaded_at",
    "price",
    "availability_30",
    "has_availability",
    "host_id",
    "listing_neighbourhood",
)


def append_gold_fact(
    warehouse: Warehouse,
    arrivals: DataFrame,
    as_of: date = AS_OF,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming row to ``GOLD_FACT`` exactly once, joined to the history tables as of query start."""
    spark = warehouse.spark
    table = warehouse.table(GOLD_FACT, "month_start")
    lazy_dfs = star.build_key_timelines(*star.build_dimensions(warehouse).values())
    timelines = dict(
        zip(
            lazy_dfs,
            run_concurrently(
                spark, lambda key: materialize(lazy_dfs[key], key), lazy_dfs
            ),
        )
    )
    fact = silver.build_monthly_fact(silver.clean_listings(arrivals, as_of))
    table.create_if_absent(
        star.build_versioned_fact(
            create_local_dataframe(spark, [], fact.schema), timelines
        ).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id != table.version().progress.get("batch"):
            table.append(star.build_versioned_fact(batch_df, timelines), batch=batch_id)

    return start_foreach_batch(fact, table, write_batch, interval)


def keep_area_totals(
    warehouse: Warehouse,
    arrivals: DataFrame,
    as_of: date = AS_OF,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running totals per area and month in ``AREA_TOTALS_TABLE``. Streaming state is one row per group."""
    price = if_active("price")
    table = warehouse.table(AREA_TOTALS_TABLE)
    totals = (
        silver.build_monthly_fact(silver.clean_listings(arrivals, as_of))
        .groupBy("listing_neighbourhood", "month_start")
        .agg(
            *alias_columns(
                total_listings=F.count("*"),
                active_listings=F.count_if(is_active()),
                min_price=F.min(price),
                max_price=F.max(price),
                total_stays=F.sum(if_active("stays_in_month")),
                avg_est_revenue_active=money_mean(if_active("est_revenue")),
            )
        )
    )
    table.create_if_absent(totals.schema)
    return start_foreach_batch(
        totals,
        table,
        lambda batch_df, _: table.overwrite(batch_df),
        interval,
        "complete",
    )


def keep_current_listings(
    warehouse: Warehouse, arrivals: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each listing's latest state into ``CURRENT_LISTINGS_TABLE``. Older scrapes only affect ``first_seen``."""
    valid_rows = arrivals.dropna(
        subset=["listing_id", "scraped_date"]
    ).withColumnRenamed("scraped_date", "last_seen")
    latest_rows = max_row_per_key(
        valid_rows, ["listing_id"], _STATE_ORDER, first_seen=F.min("last_seen")
    )
    updates = latest_rows.select("listing_id", "first_seen", *_STATE_ORDER)
    return start_upserts(
        warehouse, CURRENT_LISTINGS_TABLE, updates, "listing_id", interval
    )


def current_listings(warehouse: Warehouse) -> DataFrame:
    return read_upserted(warehouse, CURRENT_LISTINGS_TABLE, "listing_id").drop(
        "loaded_at"
    )


def keep_superhost_history(
    warehouse: Warehouse, arrivals: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each host's superhost status intervals (``runs``) into ``SUPERHOST_HISTORY_TABLE``.

    Streaming state holds the dates a host was observed and the dates they were a superhost, so late data can split
    or merge intervals. Both sets are bounded by the number of calendar days.
    """
    day = F.col("scraped_date")
    status = F.col("host_is_superhost")
    date_aggs = alias_columns(
        days=F.sort_array(F.collect_set(day)),
        super_days=F.collect_set(F.when(status, day)),
    )
    hosts = (
        arrivals.select("host_id", day, status)
        .dropna()
        .groupBy("host_id")
        .agg(*date_aggs)
    )
    return start_upserts(
        warehouse,
        SUPERHOST_HISTORY_TABLE,
        _build_status_intervals(hosts),
        "host_id",
        interval,
    )


def superhost_history(warehouse: Warehouse) -> DataFrame:
    return read_upserted(warehouse, SUPERHOST_HISTORY_TABLE, "host_id").select(
        "host_id", F.inline("runs")
    )


def _build_status_intervals(hosts: DataFrame) -> DataFrame:
    def status_at(index: Column) -> Column:
        return F.array_contains("super_days", F.get("days", index))

    def build_interval(start: Column, interval_index: Column) -> Column:
        end = F.coalesce(F.get("turns", interval_index + 1), F.size("days"))
        dates = alias_columns(
            valid_from=F.get("days", start),
            valid_to=F.get("days", end),
            last_seen=F.get("days", end - 1),
        )
        return F.struct(*dates, status_at(start).alias("host_is_superhost"))

    indices = F.sequence(F.lit(0), F.size("days") - 1)
    change_indices = F.filter(
        indices, lambda index: ~status_at(index).eqNullSafe(status_at(index - 1))
    )
    return hosts.withColumn("turns", change_indices).select(
        "host_id", F.transform("turns", build_interval).alias("runs")
    )
