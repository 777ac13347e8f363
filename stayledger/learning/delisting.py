"""Predict the probability that a listing is delisted next month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.dates import get_last_month, monthly_window, has_next_month
from stayledger.functions.measures import AVAILABILITY_WINDOW_NIGHTS, if_active
from stayledger.learning.scorecard import Scorecard

_NON_FEATURE_COLUMNS = ("listing_id", "month_start", "left_next_month")


def build_examples(latest_df: DataFrame) -> DataFrame:
    """Build features and the ``left_next_month`` label per listing and month. The label is null in the last month.

    Features aggregate the listing's history to date, which makes them robust to a single outlier or missing value.
    """
    history_window = monthly_window("listing_id")
    label = F.when(
        F.col("month_start") < get_last_month(latest_df),
        ~has_next_month(history_window),
    )
    avg_availability = F.avg(if_active("availability_30")).over(history_window)
    features = alias_columns(
        active="has_availability",
        free_nights=F.width_bucket(
            avg_availability, F.lit(0), F.lit(AVAILABILITY_WINDOW_NIGHTS + 1), 4
        ),
        reviewed=F.max("number_of_reviews").over(history_window) > 0,
        superhost=F.last("host_is_superhost", ignorenulls=True).over(history_window),
    )
    return latest_df.select(
        "listing_id", "month_start", label.alias("left_next_month"), *features
    )


def train_risk_model(
    examples_df: DataFrame, cutoff_date: date, model_path: str
) -> str | None:
    """Train and save a logistic regression model on the labelled examples from months before ``cutoff_date``."""
    train_df = examples_df.filter(
        (F.col("month_start") < cutoff_date) & F.col("left_next_month").isNotNull()
    )
    label = F.col("left_next_month").cast("double")
    return _build_scorecard(examples_df).train(train_df, label, F.lit(1.0), model_path)


def score_risk(
    examples_df: DataFrame, start_date: date, model_path: str | None
) -> DataFrame:
    """Return the predicted ``risk`` and actual label for the examples from ``start_date`` onwards."""
    scored_df = _build_scorecard(examples_df).score(
        examples_df.filter(F.col("month_start") >= start_date), model_path
    )
    return scored_df.select(*_NON_FEATURE_COLUMNS, F.col("score").alias("risk"))


def _build_scorecard(examples_df: DataFrame) -> Scorecard:
    features = {
        name: F.col(name)
        for name in examples_df.columns
        if name not in _NON_FEATURE_COLUMNS
    }
    return Scorecard(features, is_logistic=True)
