"""Tests that streaming queries match batch results on edge-case data despite out-of-order input and one restart."""

import itertools
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stayledger.settings import AS_OF
from stayledger.sources.table import Table
from stayledger.sources.warehouse import Warehouse
from stayledger.streaming import listings, upserts
from stayledger.streaming.runner import read_listing_stream
from tests.comparison import assert_same_rows
from tests.markets import month, make_listing_row, write_tables
from tests.support import Stopped, collect_column


@pytest.fixture
def rows(odd_market):
    return pq.read_table(f"{odd_market}/listings_raw.parquet")


@pytest.fixture
def stream(spark, odd_market, rows, tmp_path):
    """Return a runner that streams three batches. The second fails after the table commit but before Spark checkpoints it."""
    warehouse = Warehouse.sandbox(spark, odd_market)
    row_order = random.Random(7).sample(range(len(rows)), len(rows))
    original_commit = Table.commit

    def commit_then_fail(*args, **progress):
        original_commit(*args, **progress)
        raise Stopped

    def run_stream(start_query):
        def ingest_batch(batch_index):
            pq.write_table(
                rows.take(row_order[batch_index::3]),
                tmp_path / f"{batch_index}.parquet",
            )
            start_query(
                warehouse, read_listing_stream(spark, str(tmp_path))
            ).awaitTermination()

        ingest_batch(0)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(Table, "commit", commit_then_fail)
            ingest_batch(1)
        ingest_batch(2)
        return warehouse

    return run_stream


def group_rows(rows, key_fn, required_columns=()):
    groups = defaultdict(list)
    for row in rows.to_pylist():
        if all(row[column] is not None for column in required_columns):
            groups[key_fn(row)].append(row)
    return groups


def test_area_totals_count_each_row_exactly_once(stream, rows):
    expected = []
    rows_by_area_month = group_rows(
        rows,
        lambda row: (
            row["listing_neighbourhood"],
            (row["scraped_date"] or AS_OF).replace(day=1),
        ),
    )
    for key, group in rows_by_area_month.items():
        active = [
            (row["price"], 30 - (row["availability_30"] or 0))
            for row in group
            if row["has_availability"]
        ]
        prices = [price for price, _ in active if price is not None]
        avg_revenue = (
            float(sum(price * stays for price, stays in active if price) / len(prices))
            if prices
            else None
        )
        total_stays = sum(stays for _, stays in active) if active else None
        price_range = min(prices, default=None), max(prices, default=None)
        expected.append(
            (*key, len(group), len(active), *price_range, total_stays, avg_revenue)
        )
    assert_same_rows(
        stream(listings.keep_area_totals).read(listings.AREA_TOTALS_TABLE).collect(),
        expected,
    )


def test_late_scrape_does_not_overwrite_newer_state(stream, rows):
    value_columns = (
        "price",
        "availability_30",
        "has_availability",
        "host_id",
        "listing_neighbourhood",
    )

    def get_recency_key(row):
        return [
            (row[column] is not None, row[column])
            for column in ("scraped_date", "loaded_at", *value_columns)
        ]

    expected = []
    for listing_id, group in group_rows(
        rows, lambda row: row["listing_id"], ["listing_id", "scraped_date"]
    ).items():
        earliest, latest = min(group, key=get_recency_key), max(
            group, key=get_recency_key
        )
        expected.append(
            (
                listing_id,
                earliest["scraped_date"],
                latest["scraped_date"],
                *(latest[column] for column in value_columns),
            )
        )
    assert_same_rows(
        listings.current_listings(stream(listings.keep_current_listings)).collect(),
        expected,
    )


def test_late_rows_split_and_merge_superhost_intervals(stream, rows):
    expected = []
    rows_by_host = group_rows(
        rows,
        lambda row: row["host_id"],
        ["host_id", "scraped_date", "host_is_superhost"],
    )
    for host_id, group in rows_by_host.items():
        status_by_date = dict(
            sorted((row["scraped_date"], row["host_is_superhost"]) for row in group)
        )
        status_runs = [
            list(dates)
            for _, dates in itertools.groupby(status_by_date, status_by_date.get)
        ]
        for dates, next_dates in zip(status_runs, [*status_runs[1:], [None]]):
            expected.append(
                (host_id, dates[0], next_dates[0], dates[-1], status_by_date[dates[0]])
            )
    assert_same_rows(
        listings.superhost_history(stream(listings.keep_superhost_history)).collect(),
        expected,
    )


@pytest.mark.parametrize(
    ("start", "name", "read"),
    [
        (
            listings.keep_current_listings,
            listings.CURRENT_LISTINGS_TABLE,
            listings.current_listings,
        ),
        (
            listings.keep_superhost_history,
            listings.SUPERHOST_HISTORY_TABLE,
            listings.superhost_history,
        ),
    ],
)
def test_small_batch_writes_only_upserted_keys(
    spark, warehouse, tmp_path, monkeypatch, start, name, read
):
    monkeypatch.setattr(upserts, "BATCHES_PER_TIER", 3)
    table = warehouse.table(name)
    feed_dir = tmp_path / "feed"
    written_counts = []
    for batch_index, batch_size in enumerate([1000, 50, 20, 10]):
        rows = [
            make_listing_row(listing_id, month(batch_index), host_is_superhost=True)
            for listing_id in range(batch_size)
        ]
        write_tables(feed_dir / str(batch_index), listings_raw=rows)
        folders_before = table.current_folders()
        start(warehouse, read_listing_stream(spark, str(feed_dir))).awaitTermination()
        written_counts.append(
            table.read_folders(
                list(set(table.current_folders()) - set(folders_before)), table.schema()
            ).count()
        )

    assert written_counts == [1000, 50, 1000, 10] and len(table.current_folders()) == 2
    assert Counter(
        last_seen.month for last_seen in collect_column(read(warehouse), "last_seen")
    ) == {1: 950, 2: 30, 3: 10, 4: 10}
