import csv
import hashlib
import itertools
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from stayledger.functions.keys import (
    NULL_KEY_PLACEHOLDER,
    strip_lga_prefix,
    surrogate_key,
)
from stayledger.functions.measures import stay_measures
from stayledger.functions.numbers import parse_number, correlation, rounded_ratio
from stayledger.session import create_local_dataframe
from stayledger.settings import Period
from tests.support import day


def evaluate(spark, expression, texts):
    return [
        value
        for (value,) in create_local_dataframe(spark, zip(texts), "text string")
        .select(expression)
        .collect()
    ]


def test_parse_number_accepts_only_finite_numbers(spark):
    texts = ["2", " 2.5 ", "1e3", "NaN", "Infinity", "1e999", "true", ""]
    assert evaluate(spark, parse_number(F.col("text")), texts) == [
        2,
        2.5,
        1000,
        None,
        None,
        None,
        None,
        None,
    ]


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    expected = [
        hashlib.md5(f"{part}-{part}".encode()).hexdigest()
        for part in ("é", "", NULL_KEY_PLACEHOLDER)
    ]
    assert evaluate(spark, surrogate_key("text", "text"), ["é", "", None]) == expected


def test_strip_lga_prefix_removes_all_leading_prefix_letters(spark):
    assert evaluate(
        spark, strip_lga_prefix("text"), ["LGA10050", "ALGA7", "10050A"]
    ) == ["10050", "7", "10050A"]


def test_only_active_listings_have_revenue(spark):
    price = Decimal(100)
    rows = [
        (price, 10, True),
        (price, 10, None),
        (None, 10, True),
        (price, None, True),
        (None, 10, False),
    ]
    listings_df = create_local_dataframe(
        spark,
        rows,
        "price decimal(18,2), availability_30 int, has_availability boolean",
    )
    measures = listings_df.select(*stay_measures().values()).collect()
    assert measures == [(20, 2000), (20, 0), (20, None), (30, 3000), (20, 0)]


def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    amounts = [
        Decimal(text)
        for text in (
            "0.01",
            "-0.01",
            "2.01",
            "49999999.99",
            "-7.77",
            "299999999999999999.70",
        )
    ]
    cases = list(itertools.product(amounts, [1, 2, 3, 10_000_000_000]))
    df = create_local_dataframe(
        spark, [*cases, (Decimal(1), 0)], "amount decimal(38,2), count bigint"
    )
    expected = [
        float((amount / count).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for amount, count in cases
    ]
    actual = [
        value
        for (value,) in df.select(
            rounded_ratio(F.col("amount"), F.col("count"))
        ).collect()
    ]
    assert actual == [*expected, None]


def test_correlation_is_null_for_constant_column(spark):
    points_df = create_local_dataframe(
        spark, [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)], "x double, y double"
    )
    assert points_df.select(correlation("y", "x"), correlation("y", "y")).first() == (
        None,
        pytest.approx(1),
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError):
        Period(day("2021-01-01"), day("2020-01-01"))
