"""The warehouse: a folder of tables, each named ``layer.table``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stayledger.schemas import HISTORY_KEYS, table_schema
from stayledger.session import (
    limit_task_size,
    run_concurrently,
    new_scratch_path,
    create_local_dataframe,
)
from stayledger.sources.files import HadoopFileSystem
from stayledger.sources.table import Partitioning, Table

LAYERS = (
    "bronze",
    "silver",
    "history",
    "snapshots",
    "gold",
    "quality",
    "quarantine",
    "report",
)

# These tables are partitioned by month because queries read only a few months at a time.
_PARTITIONED_BY_MONTH = (
    "silver.fact_listings_monthly",
    "silver.latest_by_month",
    "silver.listing_change_feed",
    "gold.fact_listings_monthly_scd",
)


@dataclass(frozen=True)
class ParquetExtract:
    """A source table that another system exported as plain Parquet."""

    spark: SparkSession
    path: str
    schema: str

    def exists(self) -> bool:
        return HadoopFileSystem(self.spark, self.path).exists(self.path)

    def edition(self) -> int:
        return HadoopFileSystem(self.spark, self.path).modified_at(self.path)

    def read(self) -> DataFrame:
        limit_task_size(self.spark)
        return self.spark.read.schema(self.schema).parquet(self.path)


class Warehouse:
    """A collection of tables stored under ``root``.

    All tables derive from the *source* tables: the raw loads and the four history tables. A source table that doesn't
    exist in this warehouse is read from the extract ``<root>/<name>.parquet``, falling back to the ``base``
    warehouse. Both are read-only; the first write copies the table into this warehouse (copy-on-write).
    """

    def __init__(self, spark: SparkSession, root: str, base: "Warehouse | None" = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.base = base

    @classmethod
    def sandbox(cls, spark: SparkSession, source_dir: str | None = None) -> "Warehouse":
        """Create a warehouse in scratch storage, optionally backed by the source tables in ``source_dir``."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            cls(spark, source_dir) if source_dir else None,
        )

    def table(self, name: str, partition_by: Partitioning = None) -> Table:
        if name in _PARTITIONED_BY_MONTH:
            partition_by = "month_start"
        return Table(self.spark, f"{self.root}/{name.replace('.', '/')}", partition_by)

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of a layer or table, for use as a catalog location."""
        return HadoopFileSystem(self.spark, self.root).qualified(self.table(name).path)

    def table_names(self) -> list[str]:
        fs = HadoopFileSystem(self.spark, self.root)
        names = [
            f"{layer}.{entry.name}"
            for layer in LAYERS
            for entry in fs.entries(f"{self.root}/{layer}")
        ]
        return [name for name in names if self.table(name).exists()]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        self.table(name).overwrite(df)
        return self.read(name)

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently and read them back."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, lambda item: self.write(*item), tables.items()
                ),
            )
        )

    def source(self, name: str) -> DataFrame:
        return self.stored_source(name).read()

    def sources(self, *names: str) -> list[DataFrame]:
        return [self.source(name) for name in names]

    def source_or_empty(self, name: str) -> DataFrame:
        source = self._find_source(name)
        return (
            source.read()
            if source
            else create_local_dataframe(self.spark, [], table_schema(name))
        )

    def source_edition(self, name: str) -> int:
        """Return a version identifier that changes whenever the source table changes."""
        return self.stored_source(name).edition()

    def source_table(self, name: str, partition_by: Partitioning = None) -> Table:
        """Return the write target for a source table in this warehouse."""
        return self.table(
            f"{'history' if name in HISTORY_KEYS else 'bronze'}.{name}", partition_by
        )

    def own_source(self, name: str, partition_by: Partitioning = None) -> Table:
        """Return ``source_table``. If it is missing, copy it from the fallback source, or create it empty if none exists."""
        table = self.source_table(name, partition_by)
        if not table.exists() and (fallback := self._find_source(name)):
            table.overwrite(table.spread(fallback.read()))
        table.create_if_absent(table_schema(name))
        return table

    def stored_source(self, name: str) -> Table | ParquetExtract:
        """Resolve a source name to the table or extract it is read from."""
        source = self._find_source(name)
        if not source:
            raise FileNotFoundError(
                f"there is no table {name} in {(self.base or self).root}"
            )
        return source

    def _find_source(self, name: str) -> Table | ParquetExtract | None:
        for source in (
            self.source_table(name),
            ParquetExtract(
                self.spark, f"{self.root}/{name}.parquet", table_schema(name)
            ),
        ):
            if source.exists():
                return source
        return self.base._find_source(name) if self.base else None


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a temporary view in this session. The view for ``gold.x`` is named ``gold_x``."""
    df.createOrReplaceTempView(name.replace(".", "_"))
    return df
