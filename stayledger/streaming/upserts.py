"""Merge-on-read upserts whose write cost scales with batch size rather than table size.

Each batch appends the new state of its changed keys, and readers deduplicate to the latest row per key. Tiered
compaction keeps appends from accumulating: every 8th batch is merged with the previous seven into the next tier,
every 64th batch compacts that tier in turn, and so on. A row is rewritten once per tier.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayledger.operators.latest import max_row_per_key
from stayledger.sources.warehouse import Warehouse
from stayledger.streaming.runner import start_foreach_batch

BATCHES_PER_TIER = 8


def start_upserts(
    warehouse: Warehouse,
    name: str,
    updates: DataFrame,
    key: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert ``updates``, a streaming aggregate with one row per ``key``, into the table ``name``."""
    table = warehouse.table(name)
    table.create_if_absent(_with_batch_id(updates, 0).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch and compact lower tiers when due. Replays only add duplicates, which are removed on read."""
        tier = 0
        while (batch_id + 1) % BATCHES_PER_TIER ** (tier + 1) == 0:
            tier += 1
        rows = _with_batch_id(batch_df, batch_id)
        lower_tiers = [str(lower_tier) for lower_tier in range(tier)]
        if lower_tiers:
            rows = _get_latest_per_key(table.read(lower_tiers).unionByName(rows), key)
        warehouse.table(name, F.lit(tier)).append(rows, replacing=lower_tiers)

    return start_foreach_batch(updates, table, write_batch, interval, "update")


def read_upserted(warehouse: Warehouse, name: str, key: str) -> DataFrame:
    return _get_latest_per_key(warehouse.read(name), key).drop("batch")


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch", F.lit(batch_id).cast("bigint"))


def _get_latest_per_key(rows: DataFrame, key: str) -> DataFrame:
    value_columns = [column for column in rows.columns if column not in (key, "batch")]
    return max_row_per_key(rows, [key], ["batch", *value_columns]).select(*rows.columns)
