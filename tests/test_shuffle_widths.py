"""Tests that large jobs sort and shuffle only the columns they need. All test data is synthetic."""

import random
import re

import pytest

from stayledger.catalog import QUERIES
from stayledger.models import star
from stayledger.models.derived import load_models
from stayledger.sources.warehouse import Warehouse
from tests.comparison import assert_matches_reference
from tests.markets import month, make_listing_row, write_tables
from tests.support import configured, physical_plan


def get_operator_input_columns(operator: str, plan: str) -> list[str]:
    """Return the input columns of each ``operator`` node in a physical plan."""
    matches = re.findall(
        rf"^\(\d+\) {operator}\b.*\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    assert matches
    return matches


def test_comparables_skip_long_same_host_runs_without_sorting_candidate_arrays(
    spark, tmp_path, capsys
):
    rng, rows = random.Random(6), []
    for month_index, same_host_fraction in enumerate((0.3, 0.6, 0.9, 0.98, 1)):
        for listing_id in rng.sample(range(400), 400):
            host_id = 0 if rng.random() < same_host_fraction else rng.randrange(1, 5)
            price = rng.choice([100, 101, rng.randrange(1, 200), rng.randrange(1, 200)])
            rows.append(
                make_listing_row(
                    listing_id,
                    month(month_index),
                    price,
                    host_id=host_id,
                    room_type="room",
                    accommodates=2,
                )
            )
    source_dir = write_tables(tmp_path, listings_raw=rows)
    comparables_df = QUERIES["comparable_listings"](spark, source_dir)
    assert not any(
        re.search("dearer|cheaper", columns)
        for columns in get_operator_input_columns(
            "Sort", physical_plan(comparables_df, capsys)
        )
    )
    assert_matches_reference(comparables_df, "comparable_listings", source_dir)


def test_rollup_does_not_shuffle_hosts_per_grouping_level(spark, odd_market, capsys):
    rollup_df = QUERIES["market_rollup"](spark, odd_market)
    host_shuffles = [
        columns
        for columns in get_operator_input_columns(
            "Exchange", physical_plan(rollup_df, capsys)
        )
        if "host_id" in columns
    ]
    assert not any(
        re.search("grouping_id|level_name", columns) for columns in host_shuffles
    )
    assert_matches_reference(rollup_df, "market_rollup", odd_market)


@pytest.fixture
def gold_shuffles(spark, odd_market, capsys) -> list[str]:
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        timelines = star.build_key_timelines(
            *star.build_dimensions(Warehouse(spark, odd_market)).values()
        )
        fact_df = star.build_versioned_fact(
            load_models(spark, odd_market).fact(), timelines
        )
        return get_operator_input_columns("Exchange", physical_plan(fact_df, capsys))


def test_host_surrogate_keys_are_hashed_after_last_shuffle(gold_shuffles):
    assert not any("host_sk" in columns for columns in gold_shuffles)


def test_gold_fact_shuffles_exclude_stays_and_revenue(gold_shuffles):
    assert not any(
        re.search("stays_in_month|est_revenue", columns) for columns in gold_shuffles
    )
