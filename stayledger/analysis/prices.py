"""Asking price analysis: outlier detection and price trends adjusted for listing mix."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.dates import lag_calendar_month, monthly_window
from stayledger.functions.measures import is_active
from stayledger.operators.distribution import (
    LOWER_QUARTILE,
    UPPER_QUARTILE,
    quantile,
    with_positions,
)
from stayledger.operators.joins import join_group_aggregates
from stayledger.session import create_local_dataframe

_MARKET_KEYS = ("listing_neighbourhood", "room_type", "month_start")

BASE_INDEX = 100


def find_outliers(latest: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find active listings priced over ``iqr_multiplier`` IQRs outside the quartiles for their area, room type and month."""
    priced_listings = latest.filter(is_active() & F.col("price").isNotNull())
    quartiles = (
        with_positions(
            priced_listings.groupBy(*_MARKET_KEYS, "price").count(),
            _MARKET_KEYS,
            "price",
            "count",
        )
        .groupBy(*_MARKET_KEYS)
        .agg(
            *alias_columns(
                lower=quantile("price", LOWER_QUARTILE),
                upper=quantile("price", UPPER_QUARTILE),
            )
        )
    )
    price = F.col("price")
    lower = F.col("lower")
    upper = F.col("upper")
    margin = (upper - lower) * iqr_multiplier
    side = F.when(price < lower - margin, "low").when(price > upper + margin, "high")
    outlier_cols = alias_columns(
        lower_quartile=lower.cast("double"),
        upper_quartile=upper.cast("double"),
        side=side,
    )
    outliers = join_group_aggregates(priced_listings, quartiles, _MARKET_KEYS).filter(
        side.isNotNull()
    )
    return outliers.select(
        "listing_id",
        "month_start",
        "listing_neighbourhood",
        "room_type",
        price,
        *outlier_cols
    )


def compute_like_for_like_change(latest: DataFrame) -> DataFrame:
    """Compute each area's month-over-month price change for listings that were active and priced in both months."""
    price = F.col("price")
    previous_price = F.col("price_before")
    return (
        _filter_active_priced(latest)
        .withColumn(
            "price_before", lag_calendar_month("price", monthly_window("listing_id"))
        )
        .filter(previous_price.isNotNull())
        .groupBy("listing_neighbourhood", "month_start")
        .agg(
            *alias_columns(
                pair_count=F.count("*"),
                raised_count=F.count_if(price > previous_price),
                cut_count=F.count_if(price < previous_price),
                price_ratio=F.exp(F.avg(F.log(price) - F.log(previous_price))),
            )
        )
    )


def compute_repeat_listing_index(latest: DataFrame) -> DataFrame:
    """Compute a monthly price index from a least-squares fit of log price on listing and month fixed effects.

    Demeaning log prices and month indicators within each listing removes the listing effects. This leaves one
    normal equation per month, aggregated in Spark; only those equations are collected and solved on the driver.
    """
    priced_listings = _filter_active_priced(latest)
    all_months = (
        latest.select("month_start")
        .distinct()
        .select(F.sort_array(F.collect_list("month_start")))
        .first()[0]
    )
    listing_window = Window.partitionBy("listing_id")
    demeaned = priced_listings.select(
        "month_start",
        F.sort_array(F.collect_list("month_start").over(listing_window)).alias(
            "seen_in"
        ),
        (F.log("price") - F.avg(F.log("price")).over(listing_window)).alias(
            "deviation"
        ),
    )
    # Listings observed in the same months contribute identical coefficients, so they can be aggregated together.
    patterns = demeaned.groupBy("month_start", "seen_in").agg(
        *alias_columns(rows=F.count("*"), deviation=F.sum("deviation"))
    )
    month_indicators = F.transform(
        F.lit(all_months).cast("array<date>"),
        lambda m: F.array_contains("seen_in", m).cast("double"),
    )
    overlap = Summarizer.sum(
        array_to_vector(month_indicators), F.col("rows") / F.size("seen_in")
    )
    equations = sorted(
        patterns.groupBy("month_start")
        .agg(F.sum("rows"), F.sum("deviation"), overlap)
        .collect()
    )

    index_rows = []
    if equations:
        months, counts, deviations, overlaps = zip(*equations)
        overlap_matrix = np.array([vector.toArray() for vector in overlaps])[
            :, [all_months.index(month) for month in months]
        ]
        effects = _solve_with_fixed_baseline(
            np.diag(counts) - overlap_matrix, np.array(deviations)
        )
        index_values = [
            None if np.isnan(effect) else BASE_INDEX * float(np.exp(effect))
            for effect in effects
        ]
        index_rows = list(zip(months, counts, index_values))
    return create_local_dataframe(
        latest.sparkSession,
        index_rows,
        "month_start date, listing_count bigint, price_index double",
    )


def _solve_with_fixed_baseline(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve the linear system with the first effect fixed at 0. Effects not connected to this baseline are NaN."""
    is_connected = np.arange(len(rhs)) == 0
    for _ in rhs:
        is_connected |= (matrix[is_connected] != 0).any(axis=0)
    free_indices = np.flatnonzero(is_connected)[1:]
    effects = np.where(is_connected, 0.0, np.nan)
    effects[free_indices] = np.linalg.solve(
        matrix[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    return effects


def _filter_active_priced(latest: DataFrame) -> DataFrame:
    return latest.filter(is_active() & (F.col("price") > 0))
