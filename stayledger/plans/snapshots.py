"""SCD Type 2 snapshot job for all four dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.models.histories import current_state, take_snapshot
from stayledger.operators.joins import union_all
from stayledger.operators.snapshot import DuplicateKeys
from stayledger.schemas import HISTORY_KEYS
from stayledger.session import run_concurrently
from stayledger.sources.warehouse import Warehouse


def snapshot_all(
    warehouse: Warehouse, duplicate_keys: DuplicateKeys = "keep_all"
) -> DataFrame:
    """Merge each dimension's current state into its history table and return change counts per table.

    When an interrupted run is restarted, histories that were already merged stay unchanged and report no changes.
    """

    def snapshot_dimension(history_name: str) -> DataFrame:
        before_df = warehouse.source_or_empty(history_name)
        after_df = take_snapshot(
            warehouse,
            history_name,
            current_state(warehouse, history_name),
            duplicate_keys,
        )
        return _count_version_changes(before_df, after_df).select(
            F.lit(history_name).alias("history_name"), "*"
        )

    return union_all(
        run_concurrently(warehouse.spark, snapshot_dimension, HISTORY_KEYS)
    )


def _count_version_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    versions_df = before_df.withColumn("is_after", F.lit(False)).unionByName(
        after_df.withColumn("is_after", F.lit(True))
    )
    is_after = F.col("is_after")
    is_closed = F.col("valid_to").isNotNull()
    return versions_df.agg(
        *alias_columns(
            stored_rows=F.count_if(~is_after),
            closed_rows=F.count_if(is_after & is_closed)
            - F.count_if(~is_after & is_closed),
            added_rows=F.count_if(is_after) - F.count_if(~is_after),
            open_rows=F.count_if(is_after & ~is_closed),
            total_rows=F.count_if(is_after),
        )
    )
