"""Example-based tests for the models and checks on their physical plans."""

import math
import re

import pytest

from stayledger.models import queries
from stayledger.models.derived import load_models
from stayledger.quality.dimensions import count_version_matches
from stayledger.session import create_local_dataframe
from tests.markets import make_listing_row, write_tables
from tests.support import day, physical_plan

MAY = day("2020-05-10")
JUNE = day("2020-06-10")
JULY = day("2020-07-10")


@pytest.fixture(scope="module")
def small_market(tmp_path_factory):
    listings = [
        make_listing_row(1, "2020-05-10", 100, host_id=1, review_scores_rating=90.0),
        make_listing_row(
            2, "2020-05-10", 201, host_id=1, review_scores_rating=math.nan
        ),
        make_listing_row(
            3,
            "2020-05-10",
            900,
            host_id=2,
            review_scores_rating=20.0,
            has_availability=False,
        ),
        make_listing_row(1, "2020-07-10", 100, host_id=1),
    ]
    hosts = [
        {"host_id": host_id, "host_is_superhost": host_id == 1, "valid_from": MAY}
        for host_id in (1, 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("market"), listings_raw=listings, host_history=hosts
    )


def test_area_mart_is_sorted_view_with_integer_rates(spark, small_market):
    queries.mart_listing_neighbourhood(spark, small_market)
    may, july = spark.table("gold_mart_listing_neighbourhood").collect()
    assert may[2:] == (
        3,
        2,
        0,
        100,
        201,
        150.5,
        150.5,
        2,
        100,
        90,
        40,
        3010,
        None,
        None,
    )
    assert (
        july.active_listings_rate,
        july.pct_change_active,
        july.pct_change_inactive,
    ) == (100, -50, -100)


def test_true_rates_are_fractional_and_pct_change_is_null_after_missing_month(
    spark, small_market
):
    may, july = sorted(queries.neighbourhood_true_rates(spark, small_market).collect())
    assert (may.active_listings_rate, may.superhost_rate, july.pct_change_active) == (
        pytest.approx(200 / 3),
        50,
        None,
    )


def test_area_mart_prunes_columns_and_avoids_cross_joins_and_python_udfs(
    spark, small_market, capsys
):
    plan = physical_plan(
        queries.mart_listing_neighbourhood(spark, small_market), capsys
    )
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)
    assert not re.search("ReadSchema: .*(host_name|property_type|source_file)", plan)


def make_room_type_snapshots(spark, **snapshots):
    rows = [
        (room_type, None, snapshot_date)
        for room_type, snapshot_date in snapshots.items()
    ]
    return create_local_dataframe(
        spark, rows, "room_type string, first_seen_ts date, snapshot_ts date"
    )


def test_host_with_only_undated_version_counts_as_fallback_not_unknown(spark, tmp_path):
    listings = [make_listing_row(1, "2020-05-10"), make_listing_row(2, "2020-05-10")]
    models = load_models(
        spark,
        write_tables(tmp_path, listings_raw=listings, host_history=[{"host_id": 1}]),
    )
    (may,) = count_version_matches(models.fact(), [models.dim_host()]).collect()
    assert (may.in_force_rows, may.fallback_rows, may.unknown_key_rows) == (0, 1, 1)


def test_change_feed_compares_consecutive_scrapes(spark, tmp_path):
    listings = [
        make_listing_row(1, "2020-01-10"),
        make_listing_row(1, "2020-02-10"),
        make_listing_row(1, "2020-05-10", None, host_id=7),
    ]
    listings += [
        make_listing_row(2, "2020-01-10", 80),
        make_listing_row(2, "2020-05-10", 90),
    ]
    feed_df = queries.listing_change_feed(
        spark, write_tables(tmp_path, listings_raw=listings)
    )
    changes = feed_df.selectExpr(
        "listing_id", "month(month_start)", "change_type", "price", "changed_columns"
    ).collect()
    assert sorted(changes) == [
        (1, 1, "insert", 100, None),
        (1, 5, "update", None, "host_id,price"),
        (2, 1, "insert", 80, None),
        (2, 2, "delete", 80, None),
        (2, 5, "insert", 90, None),
    ]
