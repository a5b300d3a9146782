"""Forecast each symbol's volatility for its next trading day.

Daily log volatility is decomposed into a symbol baseline, a market-wide excess and an idiosyncratic
residual. The market component is persistent and precisely estimated as the median across symbols,
so it is carried forward. The residual is mostly noise, and the model estimates its persistence.
Medians are also robust to bad prints, which can inflate a day's volatility a thousandfold.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.risk import compute_daily_volatility
from tickloom.functions.clock import as_utc
from tickloom.functions.numbers import array_median
from tickloom.learning.linear import fit_regression, with_prediction
from tickloom.learning.reports import save_evaluation
from tickloom.operators.keyed import skew_safe_lookup
from tickloom.operators.quantiles import count_values, exact_medians
from tickloom.storage import materialize

_BASELINE_DAYS = 20
# Each feature is the mean residual over one of these lookback windows.
_LOOKBACK_DAYS = (1, 5)
# Larger residuals come from bad prints or stale prices and have no predictive value.
_MAX_RESIDUAL = 1.0
# Keeps the logarithm finite on days with zero volatility.
_EPSILON = 1e-9


def describe_days(bars: DataFrame) -> DataFrame:
    """Build ``anchor`` and ``features`` from prior days only, requiring five days of history."""
    symbol_window = Window.partitionBy("symbol").orderBy("trade_day")
    actual_volatility = (F.col("realized_volatility") / F.sqrt("return_count")).alias(
        "actual_volatility"
    )
    log_volatility = F.log(F.col("actual_volatility") + _EPSILON)
    daily_volatility = materialize(
        compute_daily_volatility(bars)
        .select("symbol", "trade_day", actual_volatility)
        .withColumn(
            "recent",
            F.collect_list(log_volatility).over(
                symbol_window.rowsBetween(1 - _BASELINE_DAYS, 0)
            ),
        )
        .withColumn("excess", log_volatility - array_median("recent"))
        .drop("recent"),
        "daily-volatility",
    )
    market_medians = exact_medians(
        count_values(daily_volatility, ["trade_day"], F.col("excess")), ["trade_day"]
    )
    raw_residual = F.col("excess") - F.col("median")
    residual = F.coalesce("residual", F.lit(0.0))
    trailing_means = (
        F.avg(residual).over(symbol_window.rowsBetween(-lookback, -1))
        for lookback in _LOOKBACK_DAYS
    )
    return (
        skew_safe_lookup(
            daily_volatility, market_medians, ["trade_day"], spread_by="symbol"
        )
        .withColumn(
            "residual", F.when(F.abs(raw_residual) < _MAX_RESIDUAL, raw_residual)
        )
        .withColumns(
            {
                "anchor": F.lag(log_volatility - raw_residual).over(symbol_window),
                "features": F.array(*trailing_means),
                "previous_volatility": F.lag("actual_volatility").over(symbol_window),
                "day_no": F.row_number().over(symbol_window),
            }
        )
        .filter(F.col("day_no") > max(_LOOKBACK_DAYS))
        .drop("excess", "size", "median", "day_no")
    )


def forecast_days(described: DataFrame, root: str) -> DataFrame:
    """Add ``forecast_volatility`` using the model saved under ``root``."""
    predicted = with_prediction(described, f"{root}/model")
    return predicted.withColumn(
        "forecast_volatility", F.exp(F.col("anchor") + F.col("prediction"))
    )


def train_and_forecast(
    bars: DataFrame, holdout_start: datetime, root: str
) -> DataFrame:
    """Train on the days before the holdout period and forecast the remaining days.

    The saved evaluation compares the median absolute error with a naive previous-day baseline.
    """
    daily_features = materialize(describe_days(bars), "volatility-days")
    is_holdout = F.col("trade_day") >= F.lit(as_utc(holdout_start).date())
    training = daily_features.filter(~is_holdout & F.col("residual").isNotNull())
    fit_regression(training, F.col("residual"), len(_LOOKBACK_DAYS), f"{root}/model")
    forecasts = forecast_days(daily_features.filter(is_holdout), root)

    prediction_cols = {
        "model_error": "forecast_volatility",
        "baseline_error": "previous_volatility",
    }
    errors = (
        F.percentile_approx(
            F.abs(F.col(prediction_col) - F.col("actual_volatility")), 0.5
        ).alias(name)
        for name, prediction_col in prediction_cols.items()
    )
    save_evaluation(forecasts.agg(F.count("*").alias("days"), *errors), root)
    return forecasts.select(
        "symbol", "trade_day", "actual_volatility", "forecast_volatility"
    )
