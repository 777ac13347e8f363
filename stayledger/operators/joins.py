"""Joins of a large DataFrame to a lookup table that has few rows per join key."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.session import (
    parse_byte_size,
    materialize,
    create_local_dataframe,
    get_task_bytes,
)
from stayledger.sources.files import HadoopFileSystem

# Rows are several times larger in memory than in Parquet, which the broadcast size check must account for.
_DECOMPRESSION_FACTOR = 4

# Keys with more rows than this are salted across several tasks. Can be overridden in the session config.
ROWS_PER_LANE_SETTING = "spark.stayledger.rowsPerLane"
ROWS_PER_LANE = 50_000

# Approximate number of rows sampled per salt bucket when estimating a key's row count.
_SAMPLES_PER_SALT_BUCKET = 200

# Salt buckets are hash-partitioned, so several are needed per task to balance the load.
_SALT_BUCKETS_PER_TASK = 8

# Skewed keys beyond this limit each hold under 0.1% of the rows and are joined without salting.
MAX_SALTED_KEYS = 1_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Perform a left or inner equi-join on ``keys`` and an optional ``where`` condition, handling skew in ``df``.

    The lookup is broadcast if its input files are well within the session's broadcast threshold. Otherwise
    it is shuffled after checking ``df`` for skew: rows with a skewed key, including null, are salted into
    several buckets, and the matching lookup rows are replicated to each bucket. Pass columns that vary
    within a key as ``spread_by`` to distribute the rows more evenly.
    """
    if fits_broadcast(lookup_df):
        return _join_on_keys(df, F.broadcast(lookup_df), keys, how, where)
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    skewed_keys = (
        {}
        if _is_within_broadcast_threshold(df)
        else estimate_salt_buckets(df, key_hash)
    )
    if not skewed_keys:
        return _join_on_keys(df, lookup_df, keys, how, where)
    buckets_df = F.broadcast(
        create_local_dataframe(
            df.sparkSession, skewed_keys.items(), "_hot_key bigint, _lanes int"
        )
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return side_df.join(buckets_df, key_hash == F.col("_hot_key"), "left").select(
            *side_df.columns, salt.alias("_lane")
        )

    num_buckets = F.coalesce("_lanes", F.lit(1))
    # Salting by input partition ID splits even identical rows and stays deterministic across task retries.
    salted_df = add_salt(
        df,
        F.pmod(
            F.spark_partition_id() + F.hash(*keys, *spread_by).cast("bigint"),
            num_buckets,
        ),
    )
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return _join_on_keys(salted_df, replicated_df, [*keys, "_lane"], how, where).drop(
        "_lane"
    )


def join_group_aggregates(
    df: DataFrame, aggregates_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group's aggregates using null-safe key equality.

    The join strategy is left to adaptive query execution, which knows the size of ``aggregates_df`` by then.
    """
    return _join_on_keys(df, aggregates_df, keys, how, equal=F.equal_null)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def materialize_for_size_estimate(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup if needed, so broadcast checks use its own size rather than that of its much larger input."""
    return lookup_df if fits_broadcast(lookup_df) else materialize(lookup_df, "lookup")


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether the input files of ``lookup_df`` would fit the session's broadcast threshold once decompressed."""
    return _is_within_broadcast_threshold(lookup_df, _DECOMPRESSION_FACTOR)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether ``df`` is read from files whose total size fits in a single task."""
    return _input_files_fit(df, get_task_bytes(df.sparkSession))


def _is_within_broadcast_threshold(df: DataFrame, size_factor: int = 1) -> bool:
    """Return whether ``df`` is read from files whose total size times ``size_factor`` fits the broadcast threshold."""
    return _input_files_fit(
        df,
        parse_byte_size(
            df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
        )
        // size_factor,
    )


def _input_files_fit(df: DataFrame, byte_budget: int) -> bool:
    paths = [unquote(uri) for uri in df.inputFiles()]
    for path in paths:
        byte_budget -= HadoopFileSystem(df.sparkSession, path).size(path)
        if byte_budget < 0:
            return False
    return bool(paths)


def estimate_salt_buckets(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Estimate the salt bucket count for each skewed key hash. Accuracy affects only performance, not results."""
    conf = df.sparkSession.conf
    rows_per_bucket = int(conf.get(ROWS_PER_LANE_SETTING, str(ROWS_PER_LANE)))
    max_buckets = _SALT_BUCKETS_PER_TASK * int(conf.get("spark.sql.shuffle.partitions"))
    samples_per_bucket = min(_SAMPLES_PER_SALT_BUCKET, rows_per_bucket)
    counts_df = (
        df.sample(fraction=samples_per_bucket / rows_per_bucket, seed=0)
        .groupBy(key_hash)
        .count()
    )
    top_key_counts = (
        counts_df.filter(F.col("count") > samples_per_bucket)
        .orderBy(F.desc("count"))
        .take(MAX_SALTED_KEYS)
    )
    return {
        key: min(count // samples_per_bucket + 1, max_buckets)
        for key, count in top_key_counts
    }


def _join_on_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None = None,
    equal=operator.eq,
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [equal(F.col(key), F.col(alias)) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return left_df.join(
        right_df.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    ).drop(*aliases.values())
