"""End-to-end job tests, including restarts after a failure. All test data is synthetic."""

from datetime import datetime

import pytest

from stayledger.cli import main
from stayledger.models import queries
from stayledger.plans import incremental
from stayledger.plans.snapshots import snapshot_all
from stayledger.settings import AS_OF
from stayledger.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.markets import month, make_listing_row, write_tables
from tests.support import collect_column, day, stopping


class TestIncrementalMart:
    FIRST = [
        make_listing_row(listing_id, month(month_index))
        for month_index in range(4)
        for listing_id in (1, 2)
    ]
    LATER = datetime(2020, 9, 1)

    @pytest.fixture
    def load(self, spark, warehouse, tmp_path_factory):
        """Build the initial mart and return a function that overwrites the raw table with the given rows."""
        warehouse.own_source("host_history")

        def overwrite_raw_listings(rows):
            extracts = Warehouse(
                spark, write_tables(tmp_path_factory.mktemp("load"), listings_raw=rows)
            )
            warehouse.source_table("listings_raw").overwrite(
                extracts.source("listings_raw")
            )

        overwrite_raw_listings(self.FIRST)
        incremental.refresh_area_mart(warehouse, AS_OF)
        return overwrite_raw_listings

    def refreshed_months(self, warehouse, as_of=AS_OF):
        """Refresh the mart, assert that it matches a full rebuild, and return the rewritten months."""
        mart = warehouse.table(incremental.MART_TABLE)
        before = mart.version().folders
        incremental.refresh_area_mart(warehouse, as_of)
        rebuilt_df = queries.mart_listing_neighbourhood(
            warehouse.spark, warehouse.root, as_of
        )
        assert_same_rows(mart.read().collect(), rebuilt_df.collect())
        after = mart.version().folders
        return sorted(
            day(partition).month
            for partition in after
            if after[partition] != before.get(partition)
        )

    def test_late_row_rewrites_its_month_and_next_after_interrupted_refresh(
        self, warehouse, load
    ):
        load([*self.FIRST, make_listing_row(3, month(1), loaded_at=self.LATER)])
        with stopping(lambda target: "area_mart" in target):
            incremental.refresh_area_mart(warehouse, AS_OF)
        assert self.refreshed_months(warehouse) == [2, 3]
        assert self.refreshed_months(warehouse) == []
        mart_df = incremental.read_area_mart(warehouse, new_since=self.LATER)
        assert collect_column(mart_df.orderBy("month_start"), "new_rows") == [
            0,
            1,
            0,
            0,
        ]

    def test_refresh_excludes_rows_from_replaced_file(self, warehouse, load):
        load(
            [
                *self.FIRST[:4],
                self.FIRST[6],
                make_listing_row(3, month(4), loaded_at=self.LATER),
            ]
        )
        assert self.refreshed_months(warehouse) == [4, 5]

    def test_undated_rows_default_to_as_of_date(self, warehouse, load):
        load([*self.FIRST, make_listing_row(3, None)])
        assert self.refreshed_months(warehouse, day("2021-09-30")) == [9]
        assert self.refreshed_months(warehouse, day("2021-10-01")) == [10]

    def test_snapshot_rewrites_only_months_with_changed_weights(
        self, spark, warehouse, load, tmp_path
    ):
        march = day(month(2, 1))
        versions = [
            {
                "host_id": 1,
                "host_is_superhost": False,
                "valid_from": day(month(0, 1)),
                "valid_to": march,
            },
            {"host_id": 1, "host_is_superhost": True, "valid_from": march},
            {"host_id": 9, "host_is_superhost": True, "valid_from": march},
        ]
        history_df = Warehouse(
            spark, write_tables(tmp_path / "snapshot", host_history=versions)
        ).source("host_history")
        warehouse.source_table("host_history").overwrite(history_df)
        assert self.refreshed_months(warehouse) == [3, 4]


def test_cli_runs_streaming_and_maintenance_commands(spark, tmp_path, capsys):
    feed_dir = write_tables(tmp_path / "feed", listings_raw=[make_listing_row(1, None)])
    root = write_tables(
        tmp_path / "warehouse", listings_raw=[make_listing_row(1, "2020-05-10")]
    )
    main(["stream", root, feed_dir, "area-totals", "--as-of", "2022-02-02"])
    assert collect_column(
        Warehouse(spark, root).read("gold.area_month_totals"), "month_start"
    ) == [day("2022-02-01")]

    for _ in range(2):
        main(["backfill-hosts", root])
    main(["unused", root])
    (superseded_path,) = capsys.readouterr().out.splitlines()
    assert superseded_path.startswith(f"{root}/history/host_history/")


def test_cli_lists_every_query_with_description(capsys):
    main(["list"])
    assert all(line.endswith(".") for line in capsys.readouterr().out.splitlines())
