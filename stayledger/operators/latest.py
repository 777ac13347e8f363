"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.operators.joins import estimate_salt_buckets
from stayledger.session import estimate_task_count


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each key's highest-sorting row, plus any additional ``aggregates``.

    Nulls sort lowest, true sorts above false and strings compare by code point. Using an aggregate instead of
    a window lets each task shuffle only one row per key, so a skewed key's rows never end up in a single task.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    max_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("winner"), *agg_exprs
    )
    return max_df.select(*keys, "winner.*", *aggregates)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first full row for each key, ordered by ``order_by``.

    Full rows are expensive to sort, so they are first range-partitioned by key, with the partition count based on row
    count rather than file size. Skewed keys are salted and deduplicated within each bucket before range partitioning.
    """
    num_partitions = estimate_task_count(df)
    if num_partitions <= 1:
        return _first_in_window(df, keys, order_by)
    num_partitions = max(
        num_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    key_hash = F.xxhash64(*keys)
    if skewed_keys := estimate_salt_buckets(df, key_hash):
        is_skewed = key_hash.isin(list(skewed_keys))
        salted_keys = [*keys, "_lane"]
        salt = F.pmod(
            F.spark_partition_id() + F.hash(*df.columns).cast("bigint"),
            F.lit(num_partitions),
        )
        salted_df = (
            df.filter(is_skewed)
            .withColumn("_lane", salt)
            .repartition(num_partitions, *salted_keys)
        )
        df = df.filter(~is_skewed).unionByName(
            _first_in_window(salted_df, salted_keys, order_by).drop("_lane")
        )
    return _first_in_window(
        df.repartitionByRange(num_partitions, *keys), keys, order_by
    )


def _first_in_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )
