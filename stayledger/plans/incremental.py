"""Incremental refresh of the materialized area mart from the raw table.

The fact and the mart each record the inputs of their monthly partitions in the same commit as the data. A refresh
therefore reads only new loads and the months they affect, and is idempotent: reruns and restarts never double-count.
"""

from contextlib import AbstractContextManager
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.dates import is_loaded_before
from stayledger.models import marts, silver, star
from stayledger.operators.joins import join_group_aggregates, union_all
from stayledger.plans import staleness
from stayledger.session import shuffling_into, estimate_task_count
from stayledger.sources.table import Table
from stayledger.sources.warehouse import Warehouse

FACT_TABLE = "silver.incremental_fact"
HOSTS_TABLE = "gold.incremental_hosts"
MART_TABLE = "gold.incremental_area_mart"

_MONTH_COLUMN = "month_start"


def refresh_area_mart(warehouse: Warehouse, as_of: date) -> None:
    """Update the stored fact and mart for any new loads, new host snapshots or change of as-of month."""
    inventory = staleness.RawInventory(warehouse)
    fact = warehouse.table(FACT_TABLE, _MONTH_COLUMN)
    hosts = warehouse.table(HOSTS_TABLE)

    def build_fact_partitions(months: list[str]) -> DataFrame:
        clean_df = silver.clean_listings(
            inventory.read(inventory.sources_in(months, as_of)),
            as_of,
            keep=["loaded_at"],
        )
        return silver.build_monthly_fact(clean_df, keep=["loaded_at"]).filter(
            staleness.in_months(months)
        )

    staleness.update_partitions(fact, inventory.by_month(as_of), build_fact_partitions)
    host_versions_df = star.dim_host(warehouse.source("host_history")).drop(
        "host_sk", "host_name", "host_since"
    )
    staleness.update_whole(
        hosts, warehouse.source_edition("host_history"), host_versions_df
    )
    _update_mart(warehouse.table(MART_TABLE, _MONTH_COLUMN), fact, hosts)


def read_area_mart(warehouse: Warehouse, new_since: datetime) -> DataFrame:
    """Read the stored mart, adding a ``new_rows`` count of the underlying fact rows loaded since ``new_since``."""
    keys = [*marts.AREA_KEYS, _MONTH_COLUMN]
    new_counts_df = (
        warehouse.read(FACT_TABLE)
        .filter(~is_loaded_before(new_since))
        .groupBy(*keys)
        .agg(F.count("*").alias("new_rows"))
    )
    return join_group_aggregates(
        warehouse.read(MART_TABLE), new_counts_df, keys, "left"
    ).fillna({"new_rows": 0})


def _update_mart(mart: Table, fact: Table, hosts: Table) -> None:
    """Recompute months whose fact rows or host weights changed. Rewrite later months only if a percent change differs."""
    inputs = fact.version().progress["inputs"]
    prev_progress = mart.version().progress
    prev_inputs = prev_progress.get("inputs", {})
    progress = {"inputs": inputs, "hosts": hosts.current_folders()}
    if progress == prev_progress:
        return
    stale_months = [
        month
        for month in inputs | prev_inputs
        if inputs.get(month) != prev_inputs.get(month)
    ]
    if (unchanged_months := prev_inputs.keys() - stale_months) and prev_progress[
        "hosts"
    ] != progress["hosts"]:
        fact_df = fact.read(unchanged_months)
        with _scale_shuffle_partitions(fact_df, hosts):
            stale_months += staleness.months_with_other_versions(
                fact_df, "host_id", hosts, prev_progress["hosts"], marts.host_weights
            )

    fact_df = fact.read(stale_months)
    with _scale_shuffle_partitions(fact_df, hosts):
        recomputed_df = marts.compute_area_measures(fact_df, hosts.read())
        if mart.exists():
            changed_df = _get_changed_month_rows(
                recomputed_df, mart.read(prev_inputs.keys() - stale_months)
            )
            mart.overwrite_partitions(changed_df, dropping=stale_months, **progress)
        else:
            mart.overwrite(
                marts.with_percent_changes(recomputed_df, marts.AREA_KEYS), **progress
            )


def _scale_shuffle_partitions(
    fact_df: DataFrame, hosts: Table
) -> AbstractContextManager[None]:
    """Scale shuffle partitions with the number of fact rows and host versions, since the join sorts both."""
    return shuffling_into(
        hosts.spark,
        estimate_task_count(
            fact_df.select("host_id").union(hosts.read().select("host_id"))
        ),
    )


def _get_changed_month_rows(
    recomputed_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the mart rows for recomputed months and for existing months in which a percent change now differs."""
    pct_changes = F.struct("pct_change_active", "pct_change_inactive")
    baseline_df = existing_df.withColumn("stored_changes", pct_changes)
    month_changed = F.bool_or(~pct_changes.eqNullSafe(F.col("stored_changes"))).over(
        Window.partitionBy(_MONTH_COLUMN)
    )
    mart_df = marts.with_percent_changes(
        union_all([recomputed_df, baseline_df]), marts.AREA_KEYS
    ).withColumn("differs", month_changed)
    return mart_df.filter("differs").drop("differs", "stored_changes")
