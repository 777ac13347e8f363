"""A versioned Parquet table with atomic commits.

An in-place Parquet overwrite can't be rolled back after a failure and can't read the data it replaces. Instead,
each write is staged in a new folder and committed by publishing a numbered manifest that lists the table's
current folders. The manifest also stores the job's progress, so data and progress are always consistent.

A table supports one writer at a time. Superseded folders are retained so that in-flight reads can finish.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayledger.session import (
    limit_task_size,
    create_local_dataframe,
    get_task_bytes,
    estimate_task_count,
)
from stayledger.sources.files import HadoopFileSystem

# Maps each partition to its folders, relative to the table's data folder.
PartitionFolders = dict[str, list[str]]

# A column name, an expression hidden from readers, or None if unpartitioned. Partition values must not be null.
Partitioning = Column | str | None

# The name of the single partition in an unpartitioned table.
UNPARTITIONED_KEY = ""

_DERIVED_PARTITION_COLUMN = "part"

# Number of partitions a task writes concurrently before it sorts the remaining rows. Can be overridden per session.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 100

# Parquet page size, which determines the buffer size for each open file.
_PAGE_BYTES = 256 * 1024


@dataclass(frozen=True)
class Version:
    """The manifest of one table version. Version 0 means the table doesn't exist yet."""

    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    folders: PartitionFolders = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


class Table:
    """A versioned table stored at ``path``. ``partition_by`` is only needed for writes."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Partitioning = None
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._files = HadoopFileSystem(spark, path)

    def edition(self) -> int:
        """Return the current version number. Versions are consecutive, so exponential search finds it in a few probes."""
        upper_bound = 1
        while not self._lacks_version(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=self._lacks_version,
            )
            - 1
        )

    def exists(self) -> bool:
        return not self._lacks_version(1)

    def version(self) -> Version:
        version_number = self.edition()
        if not version_number:
            return Version()
        with self._files.lines(self._version_file(version_number)) as lines:
            return Version(**json.loads(next(lines)))

    def schema(self) -> StructType:
        return StructType.fromJson(self.version().schema)

    def current_folders(self) -> list[str]:
        return [
            folder for folders in self.version().folders.values() for folder in folders
        ]

    @staticmethod
    def folder_of_row() -> Column:
        """Return each row's source folder, as listed in ``current_folders``. Only valid directly after a read."""
        return F.regexp_extract("_metadata.file_path", r".*/data/(write=.*)/", 1)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the current version, isolated from later commits."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        selected_partitions = version.folders if partitions is None else partitions
        folders = [
            folder
            for partition in selected_partitions
            for folder in version.folders.get(partition, [])
        ]
        return self.read_folders(folders, StructType.fromJson(version.schema))

    def create_if_absent(self, schema: str | StructType, **progress: Any) -> None:
        if not self.exists():
            self.commit(Version(), schema, {}, **progress)

    def overwrite(self, rows: DataFrame, **progress: Any) -> None:
        self.commit(self.version(), rows.schema, self.stage(rows), **progress)

    def append(
        self, rows: DataFrame, replacing: Iterable[str] = (), **progress: Any
    ) -> None:
        """Append ``rows`` and drop the existing rows of the ``replacing`` partitions in a single commit."""
        base, dropped = self.version(), set(replacing)
        folders = {
            partition: existing
            for partition, existing in base.folders.items()
            if partition not in dropped
        }
        for partition, staged in self.stage(rows).items():
            folders[partition] = folders.get(partition, []) + staged
        self.commit(base, rows.schema, folders, **progress)

    def overwrite_partitions(
        self, rows: DataFrame, dropping: Iterable[str] = (), **progress: Any
    ) -> list[str]:
        """Overwrite the partitions present in ``rows``, drop those in ``dropping``, and return the partitions written."""
        base = self.version()
        dropped = set(dropping)
        staged = self.stage(rows)
        retained = {
            partition: folders
            for partition, folders in base.folders.items()
            if partition not in dropped
        }
        self.commit(base, rows.schema, retained | staged, **progress)
        return list(staged)

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions present in ``rows`` with ``merge_fn(existing_rows, rows)``. The table must exist."""
        affected_partitions = self.partitions_of(rows) if self.version().folders else []
        self.append(
            merge_fn(self.read(affected_partitions), rows),
            replacing=affected_partitions,
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the partitions present in ``rows``."""
        if self.partition_by is None:
            return [UNPARTITIONED_KEY]
        return [
            name for (name,) in rows.select(self._partition_name()).distinct().collect()
        ]

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` read directly from files, if needed to avoid a large sort in ``stage``.

        A task that reaches the open file limit sorts all its remaining rows. If any task would, the rows are
        range-partitioned to the target task size by partition value and row ID, so identical rows are split too.
        """
        if self.partition_by is None:
            return rows
        files = rows.select(
            F.spark_partition_id().alias("task"), self._partition_name()
        ).distinct()
        if (
            files.groupBy("task")
            .count()
            .filter(F.col("count") >= _enable_concurrent_writers(rows.sparkSession))
            .isEmpty()
        ):
            return rows
        indexed = rows.withColumn("_place", F.monotonically_increasing_id())
        return indexed.repartitionByRange(
            estimate_task_count(rows), self._partition_name(), "_place"
        ).drop("_place")

    def stage(self, rows: DataFrame) -> PartitionFolders:
        """Write ``rows`` to new folders, which stay invisible to readers until they are committed.

        Concurrent writers keep one file open per partition. By default Spark would sort by partition first, making
        each task buffer its entire input, which is at least one source row group, however large.
        """
        write_dir = f"write={uuid.uuid4()}"
        target = f"{self.path}/data/{write_dir}"
        partition_col = self.partition_by
        if partition_col is None:
            self._writer(rows).parquet(target)
            return {UNPARTITIONED_KEY: [write_dir]}
        if isinstance(partition_col, Column):
            rows = rows.withColumn(_DERIVED_PARTITION_COLUMN, partition_col)
            partition_col = _DERIVED_PARTITION_COLUMN
        _enable_concurrent_writers(rows.sparkSession)
        self._writer(rows).option("parquet.page.size", _PAGE_BYTES).partitionBy(
            partition_col
        ).parquet(target)
        partition_dirs = [
            entry.name for entry in self._files.entries(target) if entry.is_folder
        ]
        return {
            name.partition("=")[2]: [f"{write_dir}/{name}"] for name in partition_dirs
        }

    def read_folders(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], schema.toNullable())
        limit_task_size(self.spark)
        data_dir = f"{self.path}/data"
        reader = self.spark.read.schema(schema).option("basePath", data_dir)
        return reader.parquet(*(f"{data_dir}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def commit(
        self,
        base: Version,
        schema: str | StructType,
        folders: PartitionFolders,
        **progress: Any,
    ) -> None:
        """Commit ``folders`` as the next version. Fails if the table has changed since ``base`` was read."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        new_version = Version(
            base.number + 1, struct.jsonValue(), folders, base.progress | progress
        )
        self._files.publish_text(
            self._version_file(new_version.number), json.dumps(asdict(new_version))
        )

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, which a retention job can delete while no other job is running."""
        data_dir = f"{self.path}/data"
        used = set(self.current_folders())
        partly_used = {folder.partition("/")[0] for folder in used} - used
        stored = {entry.name for entry in self._files.entries(data_dir)} - partly_used
        for parent in partly_used:
            stored |= {
                f"{parent}/{entry.name}"
                for entry in self._files.entries(f"{data_dir}/{parent}")
                if entry.is_folder
            }
        return sorted(f"{data_dir}/{folder}" for folder in stored - used)

    def _partition_name(self) -> Column:
        partition_col = (
            F.col(self.partition_by)
            if isinstance(self.partition_by, str)
            else self.partition_by
        )
        return partition_col.cast("string")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer with row groups capped at the task size, since tasks read whole row groups.

        Uses Zstandard because it halves the size of hashed keys, which Snappy can't.
        """
        return rows.write.option(
            "parquet.block.size", get_task_bytes(self.spark)
        ).option("compression", "zstd")

    def _lacks_version(self, version_number: int) -> bool:
        return not self._files.exists(self._version_file(version_number))

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:010d}.json"


def _enable_concurrent_writers(spark: SparkSession) -> int:
    """Enable concurrent output file writers unless already configured, and return the limit per task."""
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    return int(spark.conf.get(_OPEN_FILES_SETTING))
