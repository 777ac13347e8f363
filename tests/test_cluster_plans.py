"""Test queries end to end with large-table plans: no broadcast joins, salted hot keys and many tasks."""

import re

import pytest

from stayledger.catalog import QUERIES
from stayledger.operators.joins import ROWS_PER_LANE_SETTING
from stayledger.session import run_concurrently
from tests.support import configured, physical_plan


@pytest.fixture(autouse=True)
def large_tables(spark):
    with configured(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_LANE_SETTING: "20"},
    ):
        yield


def test_gold_fact_writes_one_file_per_small_month_regardless_of_task_count(
    spark, odd_market
):
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, shuffle_settings):
        fact_df = QUERIES["fact_listings_monthly_scd"](spark, odd_market)
    assert len(fact_df.inputFiles()) == fact_df.select("month_start").distinct().count()


def test_revenue_flows_push_down_period_filter(spark, odd_market, capsys):
    plan = physical_plan(QUERIES["host_revenue_flows"](spark, odd_market), capsys)
    assert "GreaterThanOrEqual(scraped_date,2020-05-01)" in plan


def test_rolling_coverage_does_not_rescan_listings_to_build_calendar(
    spark, odd_market, capsys
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            QUERIES["rolling_mortgage_coverage"](spark, odd_market), capsys
        )
    assert re.search("Location.*host-months", plan) and "listings_raw" not in plan
