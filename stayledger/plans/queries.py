"""Entry points that run each job once on the source tables in ``source_dir``, writing to a new sandbox warehouse."""

from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.dates import is_loaded_before
from stayledger.plans import incremental, publish, report, snapshots
from stayledger.session import create_local_dataframe
from stayledger.settings import AS_OF, REPORT_PERIOD, Period
from stayledger.sources.warehouse import Warehouse


def snapshot_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot all four dimensions and count the versions closed and added."""
    return snapshots.snapshot_all(Warehouse.sandbox(spark, source_dir))


def analysis_report(
    spark: SparkSession,
    source_dir: str,
    period: Period = REPORT_PERIOD,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the eight business report tables and return their row counts."""
    return report.write_report(Warehouse.sandbox(spark, source_dir), period, as_of)


def incremental_mart_refresh(
    spark: SparkSession,
    source_dir: str,
    split_at: datetime = datetime(2021, 6, 1),
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the area mart from loads before ``split_at``, refresh it incrementally with the rest, and return it."""
    warehouse = Warehouse.sandbox(spark, source_dir)
    for _ in _replay_loads(warehouse, split_at):
        incremental.refresh_area_mart(warehouse, as_of)
    return incremental.read_area_mart(warehouse, new_since=split_at)


def _replay_loads(sandbox: Warehouse, split_at: datetime) -> Iterator[None]:
    """Rebuild the raw table in two batches, loads before ``split_at`` and then the rest, yielding after each."""
    raw_df = sandbox.source("listings_raw")
    table = sandbox.source_table("listings_raw", F.md5("source_file"))
    for batch_filter in (is_loaded_before(split_at), ~is_loaded_before(split_at)):
        table.append(table.spread(raw_df.filter(batch_filter)))
        yield
