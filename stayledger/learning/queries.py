"""Queries that train and apply each model using the source tables in ``source_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.measures import if_active, is_active
from stayledger.functions.numbers import money_mean
from stayledger.learning import (
    delisting,
    forecast,
    pricing,
    relisting,
    revenue,
    segments,
)
from stayledger.models import marts, silver
from stayledger.models.derived import DerivedModels, load_models
from stayledger.session import materialize, new_scratch_path
from stayledger.settings import AS_OF, FIRST_SCORED_MONTH


def nightly_price_model(
    spark: SparkSession, source_dir: str, since: date = FIRST_SCORED_MONTH
) -> DataFrame:
    """Predict each listing's nightly price from ``since`` onwards, training on earlier months."""
    listings = load_models(spark, source_dir).latest(up_to="accommodates")
    model_path = pricing.train_price_model(
        listings, since, new_scratch_path(spark, "price-model")
    )
    return pricing.predict_prices(listings, since, model_path)


def delisting_risk_model(
    spark: SparkSession, source_dir: str, since: date = FIRST_SCORED_MONTH
) -> DataFrame:
    """Score each listing's next-month delisting risk from ``since`` onwards, training on earlier months."""
    examples = materialize(
        delisting.build_examples(
            load_models(spark, source_dir).latest(up_to="number_of_reviews")
        ),
        "examples",
    )
    model_path = delisting.train_risk_model(
        examples, since, new_scratch_path(spark, "risk-model")
    )
    return delisting.score_risk(examples, since, model_path)


def listing_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster active listings into six segments by price, occupancy and capacity."""
    return segments.segment_listings(
        load_models(spark, source_dir).latest(up_to="accommodates")
    )


def revenue_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress monthly listing revenue on capacity, median age, household size and mortgage."""
    models = load_models(spark, source_dir)
    return revenue.revenue_regression(
        models.latest(up_to="accommodates"), models.codes(), models.g02()
    )


def area_revenue_forecast(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast three months of active listings and revenue per active listing by area, with intervals."""
    return forecast.forecast_areas(
        _build_observed_area_mart(load_models(spark, source_dir, as_of))
    )


def area_forecast_backtest(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest the area forecast on the last three months against a no-change baseline."""
    return forecast.backtest(
        _build_observed_area_mart(load_models(spark, source_dir, as_of))
    )


def relisted_property_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match delisted listings to their likely relistings under new ids."""
    return relisting.match_relistings(
        load_models(spark, source_dir).latest(up_to="accommodates")
    )


def host_property_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count properties per host, deduplicating relistings."""
    listings = load_models(spark, source_dir).latest(up_to="accommodates")
    return relisting.count_host_properties(
        listings, relisting.match_relistings(listings)
    )


def regional_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast six months of active listings and revenue per active listing by holiday area, with intervals."""
    return forecast.forecast_areas(
        _aggregate_by_area_month(_load_latest_regional_listings(spark, source_dir)),
        months=6,
    )


def regional_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest the holiday area forecast on the last six months against a no-change baseline."""
    return forecast.backtest(
        _aggregate_by_area_month(_load_latest_regional_listings(spark, source_dir)),
        months=6,
    )


def regional_relistings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match delisted listings in the holiday areas to their likely relistings under new ids."""
    return relisting.match_relistings(_load_latest_regional_listings(spark, source_dir))


def _load_latest_regional_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.listing_month_latest(
        load_models(spark, source_dir).source("listings_regional"), up_to="accommodates"
    )


def _aggregate_by_area_month(listings: DataFrame) -> DataFrame:
    return listings.groupBy(*marts.AREA_KEYS, "month_start").agg(
        *alias_columns(
            active_listings=F.count_if(is_active()),
            avg_est_revenue_active=money_mean(if_active("est_revenue")),
        )
    )


def _build_observed_area_mart(models: DerivedModels) -> DataFrame:
    """Build the area mart without undated records, which would look like a market collapse in the as-of month."""
    observed = models.raw().filter(F.col("scraped_date") <= models.as_of)
    return marts.area_revenue(silver.build_monthly_fact(observed), models.dim_host())
