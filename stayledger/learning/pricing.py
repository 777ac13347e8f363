"""Predict a listing's nightly price from its area, type and capacity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.learning.scorecard import Scorecard

# Sample weights decay exponentially with this half-life, so predictions reflect recent price levels.
HALF_LIFE_MONTHS = 3
_MIN_SAMPLE_WEIGHT = 1e-3


def train_price_model(listings: DataFrame, before: date, path: str) -> str | None:
    """Train a log-price model on the months earlier than ``before`` and save it to ``path``."""
    training_data = listings.filter(
        (F.col("month_start") < before) & (F.col("price") > 0)
    )
    decay = F.pow(
        0.5, F.months_between(F.lit(before), "month_start") / HALF_LIFE_MONTHS
    )
    weight = F.greatest(decay, F.lit(_MIN_SAMPLE_WEIGHT))
    return _build_scorecard().train(training_data, F.log("price"), weight, path)


def predict_prices(
    listings: DataFrame, since: date, model_path: str | None
) -> DataFrame:
    """Return each listing's asking ``price`` and ``predicted_price`` for the months from ``since`` onwards."""
    scored = _build_scorecard().score(
        listings.filter(F.col("month_start") >= since), model_path
    )
    return scored.select(
        "listing_id", "month_start", "price", F.exp("score").alias("predicted_price")
    )


def _build_scorecard() -> Scorecard:
    """Define the model's features. Price follows a power law in capacity, which generalises to unseen capacities."""
    categorical_features = {
        "area": F.col("listing_neighbourhood"),
        "property": F.col("property_type"),
        "room": F.col("room_type"),
        "has_capacity": F.col("accommodates") > 0,
        "superhost": F.col("host_is_superhost"),
    }
    return Scorecard(categorical_features, {"log_capacity": F.log("accommodates")})
