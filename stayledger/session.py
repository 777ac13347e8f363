"""Spark session configuration and shared scratch storage for jobs."""

import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state grows with the number of listings, so clusters keep it on disk and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's defaults assume long tasks over remote files. In local mode, setup overhead dominates short tasks.
SINGLE_MACHINE_DEFAULTS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:InitialRAMPercentage=12 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
    ),
    "spark.driver.memory": "8g",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.HDFSBackedStateStoreProvider",
}

MAX_CONCURRENT_JOBS = 8

# Target input size per task for scans and shuffles. Can be overridden per session.
TASK_BYTES_SETTING = "spark.stayledger.taskBytes"
TASK_BYTES = "16m"

_SMALL_FILES_PER_TASK = 64

# Estimated row size, used when sizing tasks by row count.
_BYTES_PER_ROW = 64


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Resource sizing is left to ``spark-submit`` or ``conf``."""
    builder = SparkSession.builder.appName("stayledger").config(
        map=SESSION_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(cores: int, conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session in local mode."""
    local_conf = SINGLE_MACHINE_DEFAULTS | {"spark.sql.shuffle.partitions": str(cores)}
    return build_session(f"local[{cores}]", local_conf | (conf or {}))


def get_task_bytes(spark: SparkSession) -> int:
    return parse_byte_size(spark.conf.get(TASK_BYTES_SETTING, TASK_BYTES))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed to sort ``df``. Runs a count, because file size is a poor predictor."""
    return math.ceil(df.count() * _BYTES_PER_ROW / get_task_bytes(df.sparkSession))


def limit_task_size(spark: SparkSession) -> None:
    """Cap the session's partition sizes at ``get_task_bytes``.

    The settings are not restored, because Spark only reads them when a job runs.

    Listings are about 20 times larger in a sort than in Parquet. At Spark's default partition size, every
    latest-record query would hold gigabytes per task and spill to disk.
    """
    task_bytes = get_task_bytes(spark)
    limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // _SMALL_FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
    }
    for setting, limit in limits.items():
        if parse_byte_size(spark.conf.get(setting)) > limit:
            spark.conf.set(setting, limit)


@contextmanager
def shuffling_into(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily use at least ``tasks`` shuffle partitions. Adaptive query execution coalesces the small ones."""
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(
        setting,
        max(
            tasks, int(previous_value or spark.conf.get("spark.sql.shuffle.partitions"))
        ),
    )
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``10MB``, to bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path below ``spark.checkpoint.dir``, which every executor can reach and which outlives them.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = Path(_temporary_folder().name).as_uri()
    return f"{root.rstrip('/')}/stayledger/{label}-{uuid.uuid4().hex}"


@cache
def _temporary_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="stayledger-", ignore_cleanup_errors=True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage and giving Spark size statistics."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows. Using Arrow embeds them in the plan, so no Python worker starts."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so small jobs can use the task slots that large ones leave idle.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
