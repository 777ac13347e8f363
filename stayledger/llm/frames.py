"""Shared Spark helpers for limiting batch sizes, materializing intermediate results and joining results to inputs."""

import pickle
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stayledger.llm.arrays import slice_by_bytes
from stayledger.session import new_scratch_path

# A task's working memory is a few dozen times the size of the text batch it processes.
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back.

    Downstream stages recover from executor loss by rereading this output, so the upstream shuffle files are released.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def broadcast(model: object) -> Broadcast:
    """Broadcast a model using cloudpickle, so its class definition ships to executors the way task functions do."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return SparkSession.active().sparkContext.broadcast(CloudpickleWrapper())


def get_document_join_keys() -> dict[str, Column]:
    """Return the keys for joining results to documents. ``variant`` distinguishes different texts with the same ID."""
    return {"doc_id": F.col("doc_id").cast("bigint"), "variant": F.hash("text")}


def sanitize_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_ddl: str,
    text: Column | str,
    batch_bytes: int = 2 * BATCH_BYTES,
) -> Column:
    """Apply ``func`` to sanitized text in batches of about ``batch_bytes``, returning a ``result_ddl`` column."""
    limit_arrow_batch_size(SparkSession.active())
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            func(texts[batch_slice]).cast(arrow_type)
            for batch_slice in slice_by_bytes(texts, batch_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return map_batch(sanitize_text(text))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column."""
    temp_col = generate_temp_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_result_fields(
    df: DataFrame,
    results: DataFrame,
    join_keys: dict[str, Column],
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``results`` to ``df`` and add the fields of ``build_fields(match)``, avoiding ambiguous column names.

    ``match`` is the row of ``results`` whose ``join_keys`` equal the given expressions, or null if there is none.
    """
    temp_col = generate_temp_name()
    condition = [F.col(temp_col)[key] == value for key, value in join_keys.items()]
    joined = df.join(results.select(F.struct("*").alias(temp_col)), condition, "left")
    return with_struct_fields(joined, build_fields(F.col(temp_col))).drop(temp_col)


def with_rank(
    df: DataFrame, key: str, bucket: str, *order_by: Column | str
) -> DataFrame:
    """Add ``rank``, a zero-based row number within each ``key``, ordered by ``bucket`` and then ``order_by``.

    Each bucket is ranked separately and offset by the row count of earlier buckets, so no task needs all rows of a key.
    Neither ``key`` nor ``bucket`` may be null.
    """
    bucket_sizes = df.groupBy(key, bucket).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy(key).orderBy(bucket)
    ) - F.col("count")
    local_rank = (
        F.row_number().over(Window.partitionBy(key, bucket).orderBy(*order_by)) - 1
    )
    offsets = bucket_sizes.select(key, bucket, preceding_count.alias("rank"))
    return df.join(offsets, [key, bucket]).withColumn(
        "rank", F.col("rank") + local_rank
    )


def generate_temp_name() -> str:
    return f"_{uuid.uuid4().hex}"


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
