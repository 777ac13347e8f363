"""Test behaviour the reference SQL does not cover: report sort order, parameters and edge cases."""

import math
import random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from stayledger.analysis import areas, demographics, queries
from stayledger.models import marts
from stayledger.models.derived import load_models
from stayledger.plans.report import write_report
from stayledger.session import create_local_dataframe
from stayledger.settings import AS_OF, REPORT_PERIOD, Period
from stayledger.sources.warehouse import Warehouse
from tests.comparison import assert_matches_reference
from tests.markets import month, make_listing_row, write_tables
from tests.support import collect_column, configured, day, physical_plan

REPORT_ORDER = {
    "top_bottom_lga_demographics": ["performance_group", "avg_revenue_per_active"],
    "age_revenue_points": ["avg_rev_active"],
    "best_listing_type": ["avg_revenue_active"],
    "multi_listing_hosts": ["n_lgas", "n_listings"],
    "mortgage_coverage": ["pct_hosts_covering"],
}


def test_report_is_written_in_descending_order_with_nulls_first(spark, odd_market):
    warehouse = Warehouse.sandbox(spark, odd_market)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_report(warehouse, REPORT_PERIOD, AS_OF)
    for name, sort_columns in REPORT_ORDER.items():
        part_files = sorted(
            urlparse(uri).path for uri in warehouse.read(f"report.{name}").inputFiles()
        )
        rows = [
            row
            for path in part_files
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        sort_keys = [
            [
                math.inf if row[column] is None else row[column]
                for column in sort_columns
            ]
            for row in rows
        ]
        assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys, reverse=True), name


def test_period_filter_is_pushed_down_and_includes_undated_rows_in_period(
    spark, tmp_path, capsys
):
    dates = ["2021-08-31", "2021-09-01", "2021-10-31", None, "2021-11-01"]
    source_dir = write_tables(
        tmp_path,
        listings_raw=[
            make_listing_row(listing_id, scraped_on)
            for listing_id, scraped_on in enumerate(dates)
        ],
    )
    hosts_df = queries.single_listing_hosts(
        spark, source_dir, Period(day("2021-09-01"), day("2021-10-01"))
    )
    assert "GreaterThanOrEqual(scraped_date,2021-09-01)" in physical_plan(
        hosts_df, capsys
    )
    assert hosts_df.collect() == [(3,)]


def test_area_with_null_revenue_ranks_first_unless_nulls_are_ignored(spark, tmp_path):
    inactive_listing = make_listing_row(
        2, "2020-06-10", listing_neighbourhood="Elm", has_availability=False
    )
    models = load_models(
        spark,
        write_tables(
            tmp_path,
            listings_raw=[make_listing_row(1, "2020-06-10"), inactive_listing],
            host_history=[],
        ),
    )
    mart_df = marts.area_revenue(models.fact(), models.dim_host())
    for nulls, expected_area in (("highest", "ELM"), ("ignore", "ALDER")):
        top_df = areas.get_top_listing_types_in_top_areas(
            mart_df, models.fact(), REPORT_PERIOD, areas=1, nulls=nulls
        )
        assert collect_column(top_df, "listing_neighbourhood") == [expected_area]


@pytest.mark.parametrize(
    ("points", "line"),
    [
        ([], (0, None, None, None)),
        ([(30.1, 1.0), (30.1, 2.0), (30.1, 4.0)], (3, None, None, None)),
        ([(30.0, 0.1), (35.0, 0.1), (41.0, 0.1)], (3, None, 0, 0.1)),
        ([(30.0, 100.0), (40.0, 50.0)], (2, -1, -5, 250)),
    ],
)
def test_age_revenue_regression_is_null_only_when_undefined(spark, points, line):
    points_df = create_local_dataframe(
        spark, points, "median_age double, avg_rev_active double"
    )
    assert demographics.fit_age_revenue_regression(points_df).collect() == [line]


def test_price_at_threshold_is_not_an_outlier(spark, tmp_path):
    prices = [69.99, 70, 100, 100, 105, 110, 110, 140, 140.01]
    listings = [
        make_listing_row(listing_id, "2020-06-10", price)
        for listing_id, price in enumerate(prices)
    ]
    outliers_df = queries.price_outliers(
        spark, write_tables(tmp_path, listings_raw=listings)
    )
    assert sorted(outliers_df.select("listing_id", "side").collect()) == [
        (0, "low"),
        (8, "high"),
    ]


def test_revenue_bridge_effects_sum_to_revenue_change(spark, odd_market):
    for row in queries.area_revenue_bridge(spark, odd_market).collect():
        total_effect = row.exited + row.entered + row.price_effect + row.stays_effect
        assert row.previous_revenue + total_effect == pytest.approx(
            row.revenue, abs=1e-4
        )


def test_revenue_flows_split_suburb_revenue_across_lgas(spark, tmp_path):
    host_suburbs = {1: " quay", 2: "Pine", 3: "Far Away"}
    listings = [
        make_listing_row(
            listing_id,
            "2020-06-10",
            10 * listing_id,
            host_neighbourhood=host_suburbs[listing_id],
        )
        for listing_id in host_suburbs
    ]
    suburbs = [("QUAY", "Alder"), ("PINE", "Alder"), ("PINE", "Elm"), ("Pine", "Elm")]
    suburbs = [{"suburb_name": suburb, "lga_name": lga} for suburb, lga in suburbs]
    source_dir = write_tables(
        tmp_path,
        listings_raw=[*listings, make_listing_row(1, "2021-06-10")],
        lga_suburb_raw=suburbs,
    )
    assert queries.host_revenue_flows(spark, source_dir).orderBy(
        "host_lga"
    ).collect() == [
        ("ALDER", None, 600, 1 / 2, None),
        ("ALDER", "ALDER", 400, 1 / 3, True),
        ("ALDER", "ELM", 200, 1 / 6, False),
    ]


def test_cohort_retention_fills_gaps_through_last_month(spark, tmp_path):
    listings = [
        make_listing_row(1, month(0)),
        make_listing_row(2, month(0)),
        make_listing_row(3, month(1)),
    ]
    source_dir = write_tables(
        tmp_path,
        listings_raw=[*listings, make_listing_row(1, month(2), has_availability=False)],
    )
    cohorts = (
        queries.listing_cohort_retention(spark, source_dir)
        .orderBy("cohort_month", "months_since")
        .collect()
    )
    assert [(row.cohort_month.month, *row[1:]) for row in cohorts] == [
        (1, 0, 2, 2, 2, 1, 1),
        (1, 1, 2, 0, 0, 0, 0),
        (1, 2, 2, 1, 0, 0.5, 0),
        (2, 0, 1, 1, 1, 1, 1),
        (2, 1, 1, 0, 0, 0, 0),
    ]


def test_comparables_skip_any_number_of_same_host_listings(spark, tmp_path):
    rng = random.Random(1)
    agency_listings = [
        make_listing_row(listing_id, month(5), 100 + listing_id % 200, host_id=0)
        for listing_id in range(0, 1_600, 2)
    ]
    other_listings = [
        make_listing_row(
            listing_id,
            month(5),
            rng.choice([90, 150, 150, rng.randrange(400)]),
            host_id=rng.randrange(9),
        )
        for listing_id in range(1, 160, 2)
    ]
    attributes = {"room_type": "Room", "accommodates": 2}
    source_dir = write_tables(
        tmp_path,
        listings_raw=[
            listing | attributes for listing in agency_listings + other_listings
        ],
    )
    assert_matches_reference(
        queries.comparable_listings(spark, source_dir),
        "comparable_listings",
        source_dir,
    )


def test_comparables_break_ties_by_id_and_allow_fewer_than_five(spark, tmp_path):
    host_and_price_by_listing = {
        1: (1, 100),
        2: (1, 100),
        3: (2, 110),
        4: (3, 90),
        5: (None, 100),
    }
    listings = [
        make_listing_row(
            listing_id,
            month(5),
            price,
            host_id=host_id,
            room_type="Room",
            accommodates=2,
        )
        for listing_id, (host_id, price) in host_and_price_by_listing.items()
    ]
    comparables_df = queries.comparable_listings(
        spark, write_tables(tmp_path, listings_raw=listings)
    ).orderBy("listing_id")
    first_row, *_, null_host_row = comparables_df.collect()
    assert (first_row[5:], null_host_row[5:]) == (
        (2, 3, 100, 20, 2000),
        (0, None, None, None, None),
    )
