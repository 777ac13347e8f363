"""Test fitted models and approximate results against exact solutions and held-out months."""

import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from stayledger.catalog import QUERIES
from stayledger.learning import forecast
from stayledger.learning.revenue import fit_least_squares
from stayledger.session import create_local_dataframe
from tests.comparison import assert_same_rows, run_reference_query
from tests.markets import month, make_listing_row, write_tables
from tests.support import collect_column, day

AREA_MONTH_SCHEMA = "listing_neighbourhood string, month_start date, active_listings long, avg_est_revenue_active double"


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture
def run_on(spark, tmp_path):
    """Return a function that runs a named query on synthetic listing rows."""

    def run_query(name, listings):
        empty_tables = dict.fromkeys(
            ["host_history", "lga_code_raw", "census_g02_raw"], []
        )
        return QUERIES[name](
            spark, write_tables(tmp_path / name, listings_raw=listings, **empty_tables)
        )

    return run_query


def test_price_model_outperforms_median_baseline(spark, sample):
    predictions = (
        QUERIES["nightly_price_model"](spark, sample)
        .toPandas()
        .astype({"price": float})
    )
    latest = run_reference_query("listing_month_latest", sample).df()
    train_mask = latest.month_start < "2021-03-01"
    assert (
        len(predictions) == (~train_mask).sum()
        and np.isfinite(np.log(predictions.predicted_price)).all()
    )
    priced = predictions[predictions.price > 0]
    median_price = latest.price[train_mask & (latest.price > 0)].median()
    model_error, baseline_error = (
        np.log(estimate / priced.price).abs().mean()
        for estimate in (priced.predicted_price, median_price)
    )
    assert model_error < 0.55 * baseline_error


def test_price_model_fits_area_and_capacity_effects_at_high_cardinality(run_on):
    rng = random.Random(3)
    base_prices = {f"Area {i}": math.exp(rng.gauss(4, 0.6)) for i in range(5_000)}
    listings = [
        make_listing_row(
            listing_id,
            month(offset),
            base_price * guests**0.5,
            listing_neighbourhood=area,
            accommodates=guests,
        )
        for listing_id, (area, base_price) in enumerate(base_prices.items())
        for offset, guests in (
            (12, 1),
            (13, rng.randrange(2, 20)),
            (14, rng.randrange(1, 60)),
        )
    ]
    predictions = (
        run_on("nightly_price_model", listings).toPandas().astype({"price": float})
    )
    estimates = predictions.predicted_price, predictions.price.median()
    model_error, baseline_error = (
        np.log(estimate / predictions.price).abs() for estimate in estimates
    )
    assert model_error.mean() < 0.05 * baseline_error.mean() and model_error.max() < 0.1


def test_delisted_listings_have_higher_risk_scores(spark, sample):
    predictions = QUERIES["delisting_risk_model"](spark, sample).toPandas()
    assert predictions.risk.between(0, 1).all()
    assert (
        predictions.left_next_month.isna()
        == (predictions.month_start == predictions.month_start.max())
    ).all()
    delisted_risk, retained_risk = (
        predictions.risk[predictions.left_next_month == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(delisted_risk[:, None] - retained_risk).mean() + 1) / 2 > 0.68


def test_models_predict_null_without_training_data(run_on):
    assert collect_column(
        run_on("nightly_price_model", [make_listing_row(1, month(15))]),
        "predicted_price",
    ) == [None]
    assert collect_column(
        run_on("delisting_risk_model", [make_listing_row(1, month(15))]), "risk"
    ) == [None]


def test_models_trained_on_one_constant_listing_handle_unseen_values(run_on):
    unseen_listing = make_listing_row(
        2,
        month(14),
        None,
        listing_neighbourhood=None,
        room_type="Tent",
        availability_30=None,
    )
    listings = [
        *(make_listing_row(1, month(offset), 80) for offset in range(12, 15)),
        unseen_listing,
    ]
    assert collect_column(
        run_on("nightly_price_model", listings), "predicted_price"
    ) == pytest.approx([80, 80])
    assert collect_column(
        run_on("delisting_risk_model", listings), "risk"
    ) == pytest.approx([0, 0], abs=0.01)


def test_segments_have_low_within_cluster_variance(spark, sample):
    listings = QUERIES["listing_segments"](spark, sample).toPandas()
    features = listings.filter(like="avg_").apply(
        lambda values: (values - values.mean()) / values.std(ddof=0)
    )
    centroids = features.groupby(listings.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == listings.segment).mean() > 0.97
    assert (
        squared_distances[listings.index, listings.segment].sum() < 0.4 * features.size
    )


def test_identical_listings_share_a_segment(run_on):
    listings = [
        make_listing_row(listing_id, month(1), accommodates=2)
        for listing_id in range(3)
    ]
    assert collect_column(run_on("listing_segments", listings), "segment") == [0, 0, 0]


def test_revenue_regression_matches_numpy_least_squares(spark, sample):
    terms = ["accommodates", "median_age", "household_size", "mortgage"]
    active_listings = (
        run_reference_query("listing_month_latest", sample)
        .filter("has_availability")
        .df()
    )
    areas = run_reference_query("area_demographics", sample).df().dropna(subset="area")
    train_df = active_listings.merge(
        areas, left_on="listing_neighbourhood", right_on="area"
    )[[*terms, "est_revenue"]].dropna()
    design_matrix = np.c_[np.ones(len(train_df)), train_df[terms].astype(float)]
    revenue = train_df.est_revenue.to_numpy(float)
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(design_matrix, revenue)
    r_squared = 1 - residual_sum_squares / len(train_df) / revenue.var()
    expected = [
        (term, value, len(train_df), r_squared)
        for term, value in zip(["intercept", *terms], coefficients)
    ]
    assert_same_rows(QUERIES["revenue_regression"](spark, sample).collect(), expected)


def test_rank_deficient_regression_returns_null_coefficients(spark, run_on):
    collinear_df = spark.range(9).selectExpr(
        "id / 7 AS a", "2000 - id / 3 AS b", "id * id AS y"
    )
    assert (
        collect_column(fit_least_squares(collinear_df, "y", ["a", "b"]), "coefficient")
        == [None] * 3
    )
    assert [row[1:] for row in run_on("revenue_regression", []).collect()] == [
        (None, 0, None)
    ] * 5


def test_price_index_matches_listing_fixed_effects_regression(spark, odd_market):
    active_listings = (
        run_reference_query("listing_month_latest", odd_market)
        .filter("has_availability AND price > 0")
        .df()
    )
    month_dummies = pd.get_dummies(active_listings.month_start.dt.date, dtype=float)
    design_matrix = np.c_[
        month_dummies.iloc[:, 1:],
        pd.get_dummies(active_listings.listing_id, dtype=float),
    ]
    effects = [0, *np.linalg.lstsq(design_matrix, np.log(active_listings.price))[0]]
    expected = [
        (start, int(month_dummies[start].sum()), 100 * math.exp(effect))
        for start, effect in zip(month_dummies, effects)
    ]
    assert_same_rows(
        QUERIES["repeat_listing_price_index"](spark, odd_market).collect(), expected
    )


def test_price_index_is_null_for_months_disconnected_from_base_month(run_on):
    prices = {
        (1, 0): 100,
        (1, 2): 110,
        (2, 2): 50,
        (2, 4): 100,
        (3, 1): 70,
        (3, 3): 80,
        (4, 4): 999,
    }
    listings = [
        make_listing_row(listing_id, month(offset), price)
        for (listing_id, offset), price in prices.items()
    ]
    price_index = collect_column(
        run_on("repeat_listing_price_index", listings), "price_index"
    )
    assert price_index == [100, None, pytest.approx(110), None, pytest.approx(220)]


def forecast_error_ratios(spark, source_dir):
    """Return the ratio of forecast error to naive (no-change) baseline error on held-out months, per measure."""
    errors = (
        QUERIES["area_forecast_backtest"](spark, str(source_dir))
        .toPandas()
        .groupby("measure")
        .sum()
    )
    assert len(errors) == 2
    return errors.forecast_error / errors.no_change_error


def test_forecast_outperforms_naive_baseline_in_large_market(spark, data_dir):
    assert (forecast_error_ratios(spark, data_dir / "sf0.1") < 1).all()


def test_forecast_error_stays_near_naive_baseline_on_noisy_data(spark, sample):
    assert (forecast_error_ratios(spark, sample) < 1.2).all()


def test_prediction_intervals_have_80_percent_coverage_on_random_walks(spark):
    random_walks = np.exp(
        5 + np.random.default_rng(7).normal(0, 0.05, (200, 40)).cumsum(axis=1)
    )
    rows = [
        (f"Area {area}", day(month(offset, 1)), round(value), value)
        for area, walk in enumerate(random_walks.tolist())
        for offset, value in enumerate(walk)
    ]
    coverage = collect_column(
        forecast.backtest(create_local_dataframe(spark, rows, AREA_MONTH_SCHEMA)),
        "within_range",
    )
    assert coverage == pytest.approx([0.8] * 6, abs=0.1)


def test_forecast_captures_seasonality_within_prediction_intervals(spark, data_dir):
    errors = QUERIES["regional_forecast_backtest"](
        spark, str(data_dir / "sf0.1")
    ).toPandas()
    assert (
        errors.season_weight > 0
    ).all() and errors.forecast_error.sum() < 0.7 * errors.no_change_error.sum()
    assert errors.within_range.min() >= 0.8
    forecasts = QUERIES["regional_revenue_forecast"](
        spark, str(data_dir / "sf0.001")
    ).toPandas()
    assert sorted(set(forecasts.month_start)) == [
        day(month(offset, 1)) for offset in range(18, 24)
    ]
    assert forecasts.active_listings.between(
        forecasts.active_listings_low - 1e-9, forecasts.active_listings_high + 1e-9
    ).all()


def test_backtest_model_selection_excludes_held_out_months(spark):
    def run_backtest(values):
        rows = [
            ("Alder", day(month(offset, 1)), 10, value)
            for offset, value in enumerate(values)
        ]
        errors_df = forecast.backtest(
            create_local_dataframe(spark, rows, AREA_MONTH_SCHEMA)
        ).where("measure = 'avg_est_revenue_active'")
        return {(row.damping, row.within_range) for row in errors_df.collect()}

    smooth_series = [1000 * math.exp(math.sin(offset / 3)) for offset in range(12)]
    alternating_series = [1000.0, 1200.0] * 6
    assert (
        run_backtest([*smooth_series, 9e3, 1.0, 9e3])
        == run_backtest([*smooth_series, 1e4, 1e5, 1e6])
        == {(0.8, 0)}
    )
    assert run_backtest([*alternating_series, 1e4, 1e5, 1e6]) == {(0, 0)}
    assert run_backtest([*alternating_series[:-1], 1100.0, 1100.0, 1100.0, 1100.0]) == {
        (0, 1)
    }


def test_forecast_extrapolates_steady_growth(run_on):
    growth_rows = [
        make_listing_row(listing_id, month(offset), 100 * 1.05**offset)
        for offset in range(14)
        for listing_id in range(9)
    ]
    edge_case_rows = [
        make_listing_row(
            99, month(0), listing_neighbourhood=None, has_availability=False
        ),
        make_listing_row(98, None),
    ]
    forecasts = (
        run_on("area_revenue_forecast", growth_rows + edge_case_rows)
        .orderBy("listing_neighbourhood", "month_start")
        .collect()
    )
    assert [row.month_start for row in forecasts] == [
        day(month(offset, 1)) for offset in (14, 15, 16)
    ] * 2
    assert [row.active_listings for row in forecasts] == pytest.approx(
        [0] * 3 + [9] * 3
    )
    for offset, row in enumerate(forecasts[3:], 14):
        assert row.avg_est_revenue_active == pytest.approx(
            2000 * 1.05**offset, rel=0.01
        )
        assert (
            row.avg_est_revenue_active_low
            <= row.avg_est_revenue_active
            <= row.avg_est_revenue_active_high
        )


def make_listing_history(listing_id, host_id, months, price=100, **attributes):
    return [
        make_listing_row(
            listing_id, month(offset), price, host_id=host_id, **attributes
        )
        for offset in months
    ]


def test_matching_falls_back_to_second_candidate_when_best_is_taken(run_on):
    prices_by_host = {
        1: [100, 100, 101, 102],
        2: [100, 104, 101, 101],
        3: [100, 130, 129, 131],
    }
    listings = [
        make_listing_row(10 * host_id + i, month(i // 2), price, host_id=host_id)
        for host_id in prices_by_host
        for i, price in enumerate(prices_by_host[host_id])
    ]
    assert collect_column(run_on("host_property_counts", listings), "properties") == [
        2,
        2,
        2,
    ]
    assert (
        collect_column(run_on("relisted_property_matching", listings), "lookalikes")
        == [2] * 6
    )


def test_relisting_links_form_a_maximal_matching(run_on):
    rng = random.Random(4)
    listing_specs = [
        (rng.choice([1, 1, 2, 3]), rng.randrange(8), rng.randrange(50, 400, 7))
        for _ in range(400)
    ]
    listings = [
        make_listing_row(listing_id, month(offset), price, host_id=host_id)
        for listing_id, (host_id, offset, price) in enumerate(listing_specs)
    ]
    links = [
        tuple(link[:2])
        for link in run_on("relisted_property_matching", listings).collect()
    ]
    candidate_pairs = {
        (old_id, new_id)
        for old_id, (old_host, old_month, old_price) in enumerate(listing_specs)
        for new_id, (new_host, new_month, new_price) in enumerate(listing_specs)
        if old_host == new_host
        and 1 <= new_month - old_month <= 3
        and abs(math.log(new_price / old_price)) <= 0.3
    }
    matched_old_ids, matched_new_ids = map(set, zip(*links))
    assert set(links) <= candidate_pairs and len(matched_old_ids) == len(
        matched_new_ids
    ) == len(links)
    assert all(
        old_id in matched_old_ids or new_id in matched_new_ids
        for old_id, new_id in candidate_pairs
    )


def test_matches_repriced_relistings_for_agency_and_individual_hosts(run_on):
    rng = random.Random(5)
    listings = []
    true_relistings = set()
    for listing_id in range(1, 900):
        host_id, price, delisted_month = (
            0 if listing_id % 3 == 0 else listing_id,
            math.exp(rng.uniform(3.5, 6.5)),
            rng.randrange(1, 30),
        )
        attributes = {
            "listing_neighbourhood": rng.choice("ABCDEF"),
            "accommodates": rng.randrange(1, 6),
        }
        listings += make_listing_history(
            listing_id, host_id, range(min(delisted_month, 18)), price, **attributes
        )
        if delisted_month < 15 and rng.random() < 0.7:
            true_relistings.add((listing_id, host_id))
            price *= rng.uniform(0.9, 1.1)
            listings += make_listing_history(
                -listing_id,
                host_id,
                range(delisted_month + rng.randrange(3), 18),
                price,
                **attributes,
            )

    links = run_on("relisted_property_matching", listings).collect()
    for is_agency in (True, False):
        is_correct = [
            link.new_listing_id == -link.old_listing_id
            for link in links
            if (link.host_id == 0) == is_agency
        ]
        assert sum(is_correct) > 0.9 * max(
            len(is_correct),
            sum((host_id == 0) == is_agency for _, host_id in true_relistings),
        )


def test_regional_relistings_far_exceed_permutation_baseline(spark, run_on, sample):
    """Randomly permute capacities across listings to estimate how many links occur by chance."""
    rows = pq.read_table(f"{sample}/listings_regional.parquet").to_pylist()
    capacities = {row["listing_id"]: row["accommodates"] for row in rows}
    permuted_capacities = dict(
        zip(
            capacities,
            random.Random(6).sample(list(capacities.values()), len(capacities)),
        )
    )
    permuted_rows = [
        row | {"accommodates": permuted_capacities[row["listing_id"]]} for row in rows
    ]
    baseline_df = run_on("relisted_property_matching", permuted_rows)
    assert (
        QUERIES["regional_relistings"](spark, sample).count() > 3 * baseline_df.count()
    )


def test_relistings_require_same_host_and_attributes_short_gap_and_similar_price(
    run_on,
):
    relisted_twice = (
        make_listing_history(1, 1, [0, 1])
        + make_listing_history(2, 1, [3, 4], 105)
        + make_listing_history(3, 1, [5], 105)
    )
    tied_pairs = (
        make_listing_history(4, 2, [0])
        + make_listing_history(5, 2, [0])
        + make_listing_history(6, 2, [1])
        + make_listing_history(7, 2, [1])
    )
    two_candidates = (
        make_listing_history(8, 3, [0])
        + make_listing_history(9, 3, [1], 110)
        + make_listing_history(10, 3, [2], 99)
    )
    overlapping = make_listing_history(11, 4, [0, 1]) + make_listing_history(
        12, 4, [1, 2]
    )
    gap_too_long = make_listing_history(13, 5, [0]) + make_listing_history(14, 5, [4])
    price_mismatch = make_listing_history(15, 6, [0]) + make_listing_history(
        16, 6, [1], 200
    )
    room_type_mismatch = make_listing_history(17, 7, [0]) + make_listing_history(
        18, 7, [1], room_type="Tent"
    )
    null_host = make_listing_history(19, None, [0]) + make_listing_history(
        20, None, [1]
    )
    listings = (
        relisted_twice
        + tied_pairs
        + two_candidates
        + overlapping
        + gap_too_long
        + price_mismatch
        + room_type_mismatch
        + null_host
    )

    links = (
        run_on("relisted_property_matching", listings)
        .select("old_listing_id", "new_listing_id")
        .collect()
    )
    assert sorted(links) == [(1, 2), (2, 3), (4, 6), (5, 7), (8, 10)]
    assert collect_column(
        run_on("host_property_counts", listings).orderBy("host_id"), "properties"
    ) == [1, 2, 2, 2, 2, 2, 2]


def test_matches_listings_whose_id_changes_mid_history(run_on, sample):
    listings = pq.read_table(f"{sample}/listings_raw.parquet").to_pylist()
    months_by_listing = defaultdict(set)
    rng = random.Random(8)
    valid_rows = [row for row in listings if row["listing_id"] and row["scraped_date"]]
    for row in valid_rows:
        months_by_listing[row["listing_id"]].add(row["scraped_date"].replace(day=1))
    sampled_ids = rng.sample(
        sorted(
            listing_id
            for listing_id, months in months_by_listing.items()
            if len(months) > 1
        ),
        300,
    )
    id_change_months = {
        listing_id: rng.choice(sorted(months_by_listing[listing_id])[1:])
        for listing_id in sampled_ids
    }
    for row in valid_rows:
        if row["scraped_date"] >= id_change_months.get(
            row["listing_id"], day("9999-01-01")
        ):
            row["listing_id"] *= -1

    links = run_on("relisted_property_matching", listings).collect()
    true_positives = sum(link.new_listing_id == -link.old_listing_id for link in links)
    assert true_positives > 0.85 * len(sampled_ids) and true_positives > 0.95 * len(
        links
    )
