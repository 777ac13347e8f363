"""Tests that the monthly refresh writes only changed data and publishes only current rows. All test data is synthetic."""

import pytest

from stayledger.models import queries
from stayledger.plans import publish
from stayledger.session import run_concurrently
from stayledger.sources.warehouse import Warehouse
from tests.comparison import connect
from tests.markets import month
from tests.support import day

MARTS = ("mart_listing_neighbourhood", "mart_property_type", "mart_host_neighbourhood")


def test_publish_refuses_to_overwrite_table_it_does_not_own(
    spark, odd_market, tmp_path
):
    warehouse = Warehouse.sandbox(spark, odd_market)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS snapshots LOCATION '{tmp_path}'")
    spark.sql("DROP TABLE IF EXISTS snapshots.host_history")
    spark.range(3).write.saveAsTable("snapshots.host_history")
    try:
        with pytest.raises(FileExistsError, match="snapshots.host_history"):
            publish.publish_warehouse(warehouse)
        assert spark.table("snapshots.host_history").count() == 3
    finally:
        spark.sql("DROP TABLE snapshots.host_history")
