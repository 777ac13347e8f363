"""Forecast active listings and revenue per active listing for each area.

Area-level monthly changes are mostly noise, so each area's last value is extrapolated using the market-wide trend.
Growth sustained in every month of the trailing year is treated as persistent; the rest of the latest month's growth
is damped. Given several years of history, the area's median change for that time of year is blended in.

The damping factor and seasonal weight are selected to minimize forecast error on the historical data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.dates import (
    MONTHS_PER_YEAR,
    get_last_month,
    monthly_window,
    trailing_year_window,
)
from stayledger.functions.numbers import safe_divide
from stayledger.operators.joins import join_group_aggregates
from stayledger.operators.series import forward_fill_months
from stayledger.session import materialize

MEASURES = ("active_listings", "avg_est_revenue_active")

_AREA = "listing_neighbourhood"
_FORECAST_KEYS = ("measure", "months_ahead")

# Prediction intervals are sized to cover this fraction of the area's historical actuals.
_INTERVAL_COVERAGE = 0.8

# Search grid for the damping factor (fraction of transient growth retained each month) and the seasonal weight.
_DAMPING_FACTORS = [0.0, 0.2, 0.4, 0.6, 0.8]
_SEASON_WEIGHTS = [0.0, 0.25, 0.5, 0.75, 1.0]
_HYPERPARAMETER_COLUMNS = ("damping", "season_weight")

# Minimum history required to treat growth as persistent (months) and a change as seasonal (years).
_MONTHS_TO_LAST, _YEARS_TO_RECUR = 6, 2


def forecast_areas(mart_df: DataFrame, months: int = 3) -> DataFrame:
    """Forecast both area mart measures up to ``months`` past its last month, with ``_low`` and ``_high`` bounds.

    The bounds are derived from the area's historical forecast errors, and are null if it has no error history.
    """
    pivot_cols = [
        F.max(F.when(F.col("measure") == measure, F.col(column))).alias(
            measure + suffix
        )
        for measure in MEASURES
        for column, suffix in (("forecast", ""), ("low", "_low"), ("high", "_high"))
    ]
    return (
        _forecast_series(_build_time_series(mart_df), months)
        .groupBy(_AREA, "month_start", "months_ahead")
        .agg(*pivot_cols)
    )


def backtest(mart_df: DataFrame, months: int = 3) -> DataFrame:
    """Hold out the mart's last ``months``, forecast them and compare against a naive no-change baseline.

    Errors are absolute errors as a fraction of the actuals, weighted by each area's active listings.
    ``within_range`` is the prediction interval coverage. Hyperparameters are selected on the training months only.
    """
    series_df = _build_time_series(mart_df)
    train_df = series_df.filter(
        F.col("month_start") <= F.add_months(get_last_month(series_df), -months)
    )
    evaluation_df = join_group_aggregates(
        _forecast_series(train_df, months), series_df, [_AREA, "measure", "month_start"]
    )

    def compute_wape(prediction_col: str) -> Column:
        weight = F.when(F.col("measure") == "active_listings", 1).otherwise(
            F.col("size")
        )
        return safe_divide(
            F.sum(F.abs(F.col(prediction_col) - F.col("value")) * weight),
            F.sum(F.col("value") * weight),
        )

    metrics = alias_columns(
        areas=F.count("*"),
        forecast_error=compute_wape("forecast"),
        no_change_error=compute_wape("last_value"),
    )
    coverage = F.avg(
        F.col("value").between(F.col("low"), F.col("high")).cast("int")
    ).alias("within_range")
    return evaluation_df.groupBy(*_FORECAST_KEYS, *_HYPERPARAMETER_COLUMNS).agg(
        *metrics, coverage
    )


def _build_time_series(mart_df: DataFrame) -> DataFrame:
    """Return one row per area, measure and month through the mart's last month.

    Missing months get zero listings and forward-filled revenue.
    """
    mart_df = materialize(mart_df.select(_AREA, "month_start", *MEASURES), "mart")
    filled_df = forward_fill_months(mart_df, [_AREA], until=get_last_month(mart_df))
    active_count = (
        F.when(F.col("was_seen"), F.col("active_listings")).otherwise(0).cast("double")
    )
    revenue = F.last("avg_est_revenue_active", ignorenulls=True).over(
        monthly_window(_AREA)
    )
    wide_df = filled_df.withColumns(
        {
            "size": active_count,
            "active_listings": active_count,
            "avg_est_revenue_active": revenue,
        }
    )
    long_df = wide_df.unpivot(
        [_AREA, "month_start", "size"], list(MEASURES), "measure", "value"
    ).dropna(subset="value")
    return long_df.withColumn("value", F.greatest("value", F.lit(0.0)))


def _forecast_series(series_df: DataFrame, months: int) -> DataFrame:
    """Forecast from the last month of ``series_df``, deriving prediction intervals from earlier forecast errors."""
    forecasts_df = materialize(_build_rolling_forecasts(series_df, months), "forecasts")
    error = F.col("change") - F.col("expected")
    losses_df = forecasts_df.groupBy("measure", *_HYPERPARAMETER_COLUMNS).agg(
        F.round(F.sum(F.abs(error) * F.col("size")), 6).alias("loss")
    )
    best_params_df = (
        losses_df.groupBy("measure")
        .agg(F.min(F.struct("loss", *_HYPERPARAMETER_COLUMNS)).alias("best"))
        .select("measure", "best.*")
    )
    forecast_window = Window.partitionBy(_AREA, *_FORECAST_KEYS)
    latest_df = (
        forecasts_df.join(
            F.broadcast(best_params_df), ["measure", *_HYPERPARAMETER_COLUMNS]
        )
        .withColumns(
            {
                "reach": F.percentile(F.abs(error), _INTERVAL_COVERAGE).over(
                    forecast_window
                ),
                "is_last": F.col("month_start")
                == F.max("month_start").over(forecast_window),
            }
        )
        .filter("is_last")
    )

    point_forecast = F.col("value") * F.exp("expected")
    low, high = (
        (point_forecast + 1) * F.exp(sign * F.col("reach")) - 1 for sign in (-1, 1)
    )
    return latest_df.select(
        _AREA,
        *_FORECAST_KEYS,
        *_HYPERPARAMETER_COLUMNS,
        *alias_columns(
            month_start=F.add_months("month_start", "months_ahead"), last_value="value"
        ),
        *alias_columns(
            forecast=point_forecast, low=F.when(low < 0, 0.0).otherwise(low), high=high
        ),
    )


def _build_rolling_forecasts(series_df: DataFrame, months: int) -> DataFrame:
    """Compute actual (``change``) and predicted (``expected``) log changes by month, horizon and hyperparameters."""
    series_window = monthly_window(_AREA, "measure")
    log_value = F.log1p("value")
    log_changes = [
        F.struct(
            *alias_columns(
                months_ahead=F.lit(horizon),
                change=F.lead(log_value, horizon).over(series_window) - log_value,
            )
        )
        for horizon in range(1, months + 1)
    ]
    seasonal_window = Window.partitionBy(
        _AREA, *_FORECAST_KEYS, F.month("month_start")
    ).orderBy("month_start")
    prior_years_window = seasonal_window.rowsBetween(
        Window.unboundedPreceding, -months // MONTHS_PER_YEAR
    )
    has_enough_history = F.count("change").over(prior_years_window) >= _YEARS_TO_RECUR
    seasonal_median = F.when(
        has_enough_history, F.percentile("change", 0.5).over(prior_years_window)
    )
    seasonal_component = F.coalesce(
        F.col("usual") - F.col("trend"), F.lit(0.0)
    ) * F.col("season_weight")
    return (
        series_df.withColumn("changes", F.array(*log_changes))
        .select(*series_df.columns, F.inline("changes"))
        .withColumn("usual", seasonal_median)
        # Safe to broadcast: the trend has only one row per measure, month, horizon and damping factor.
        .join(
            F.broadcast(_compute_damped_trend(series_df, months)),
            [*_FORECAST_KEYS, "month_start"],
        )
        .withColumn("season_weight", F.explode(F.lit(_SEASON_WEIGHTS)))
        .withColumn("expected", F.col("trend") + seasonal_component)
    )


def _compute_damped_trend(series_df: DataFrame, months: int) -> DataFrame:
    """Project the market-wide log change (``trend``) from each month, by horizon and damping factor."""
    series_window = monthly_window(_AREA, "measure")
    log_value = F.log1p("value")
    weight = F.least("size", F.lag("size", default=0.0).over(series_window))
    market_growth_df = (
        series_df.withColumns(
            {
                "growth": log_value - F.lag(log_value).over(series_window),
                "weight": weight,
            }
        )
        .groupBy("measure", "month_start")
        .agg(
            safe_divide(
                F.sum(F.col("growth") * F.col("weight")), F.sum("weight")
            ).alias("growth")
        )
    )
    year_window = trailing_year_window("measure")
    zero = F.lit(0.0)
    common_growth = F.greatest(F.min("growth").over(year_window), zero) + F.least(
        F.max("growth").over(year_window), zero
    )
    persistent_growth = F.when(
        F.count("growth").over(year_window) >= _MONTHS_TO_LAST, common_growth
    ).otherwise(zero)
    horizon = F.col("months_ahead")
    transient_growth = F.coalesce(F.col("growth") - F.col("lasting"), zero)
    damping = F.col("damping")
    trend = F.col("lasting") * horizon + transient_growth * damping * (
        1 - damping**horizon
    ) / (1 - damping)
    return (
        market_growth_df.withColumn("lasting", persistent_growth)
        .withColumn("months_ahead", F.explode(F.lit(list(range(1, months + 1)))))
        .withColumn("damping", F.explode(F.lit(_DAMPING_FACTORS)))
        .select(*_FORECAST_KEYS, "month_start", "damping", trend.alias("trend"))
    )
