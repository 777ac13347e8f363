"""Shared helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from stayledger.schemas import table_schema
from stayledger.sources.table import Table


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that accepts new files of any age. By default Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_listing_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream raw listing rows from the Parquet files that arrive in ``folder``."""
    reader = file_stream_reader(spark).schema(table_schema("listings_raw"))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``write_batch``, which must be idempotent because the last batch may be replayed.

    With an ``interval`` such as ``"5 minutes"`` the query keeps running; otherwise it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{table.path}/checkpoint"
    )
    return writer.foreachBatch(write_batch).trigger(**trigger).start()
