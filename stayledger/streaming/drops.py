"""Streaming ingestion of monthly files from a drop folder."""

import time
from dataclasses import replace

from pyspark.sql import DataFrame

from stayledger.ingest.listings import (
    MONTHLY_LOAD,
    ListingLoad,
    prepare_raw_table,
    store_lines,
)
from stayledger.sources.drops import delivered_lines
from stayledger.sources.warehouse import Warehouse
from stayledger.streaming.runner import file_stream_reader, start_foreach_batch

STREAMED_LOAD = replace(MONTHLY_LOAD, name="streamed-load")


def ingest_arrivals(
    warehouse: Warehouse, drop_root: str, load: ListingLoad = STREAMED_LOAD
) -> DataFrame:
    """Stream the files that have arrived since the last call into the raw table, archive them, and return the table.

    Spark's file source skips paths it has already processed, so the stream reads the inbox, where each delivery has
    a unique name, rather than the drop folder. No files are claimed while the stream runs, so a batch contains only
    complete deliveries. Replays are idempotent: the batch's files are either already stored or already archived.
    """
    table = prepare_raw_table(warehouse)
    drops = load.drop_folder(warehouse.spark, drop_root)
    drops.archive(
        [
            delivery
            for delivery in load.claim(drops)
            if not drops.has_records(delivery.location)
        ]
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        drops.archive(store_lines(warehouse, batch_df, drops, load))

    if drops.claimed():
        start_foreach_batch(
            delivered_lines(file_stream_reader(warehouse.spark), drops.inbox),
            table,
            write_batch,
        ).awaitTermination()
    return table.read()


def watch_drop_folder(
    warehouse: Warehouse, drop_root: str, poll_seconds: float = 60
) -> None:
    """Poll the drop folder and ingest new files until interrupted."""
    while True:
        ingest_arrivals(warehouse, drop_root)
        time.sleep(poll_seconds)
