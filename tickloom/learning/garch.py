"""Fit a GARCH(1,1) model per symbol with a single-pass grid search.

The variance is ``v + alpha * decayed_excess``, where v is the mean squared return and
``decayed_excess`` sums each squared return's excess over v with decay factor beta. The loss is
additive, so each series is split into segments that are scored in parallel, each after a warm-up
on the preceding returns.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.returns import bar_series, compute_minute_returns
from tickloom.operators.keyed import skew_safe_lookup
from tickloom.operators.series import with_running_aggregates
from tickloom.schemas import field_types
from tickloom.storage import materialize

# After this many returns, an observation's weight has decayed to 1e-23 even at the largest beta.
_WARM_UP_ROWS = 1024

# Built in hundredths: steps of 0.05, plus a small alpha and the most persistent pair for each beta.
_PARAM_GRID = {
    beta / 100: np.array(sorted({*range(0, 99 - beta, 5), 2, 98 - beta})) / 100
    for beta in range(0, 100, 5)
}
_SCORES_SCHEMA = "symbol STRING, segment BIGINT, alpha DOUBLE, beta DOUBLE, loss DOUBLE, variance DOUBLE"


def _score_segment(key: tuple, returns: pd.DataFrame) -> pd.DataFrame:
    """Return the segment's total loss and one-step-ahead variance for each (alpha, beta) pair."""
    squared_returns = returns.sort_values("position")["square"].to_numpy()
    mean_square = returns["mean_square"].iloc[0]
    warm_up_rows = int(returns["warms_up"].sum())
    excess = pd.Series(np.concatenate([[0.0], squared_returns - mean_square]))
    scores = []
    for beta, alphas in _PARAM_GRID.items():
        decayed_excess = excess.ewm(alpha=1 - beta, adjust=False).mean().to_numpy() / (
            1 - beta
        )
        variances = mean_square + np.outer(alphas, decayed_excess[warm_up_rows:])
        fitted_variances = variances[:, :-1]
        next_variances = variances[:, -1]
        losses = (
            np.log(fitted_variances).sum(axis=1)
            + (1 / fitted_variances) @ squared_returns[warm_up_rows:]
        )
        scores.append([alphas, np.full_like(alphas, beta), losses, next_variances])
    return pd.DataFrame(
        dict(zip(field_types(_SCORES_SCHEMA), [*key, *np.hstack(scores)]))
    )


def fit_garch(
    bars: DataFrame, min_returns: int = 30, segment_rows: int = 16_384
) -> DataFrame:
    """Return each symbol's best ``alpha`` and ``beta``, their loss and next-minute volatility."""
    if segment_rows < _WARM_UP_ROWS:
        raise ValueError(f"A segment needs at least {_WARM_UP_ROWS} rows.")
    squared_return = (F.col("log_return") ** 2).alias("square")
    returns = materialize(
        compute_minute_returns(bars).select("symbol", "event_time", squared_return),
        "returns",
    )
    symbol_stats = (
        returns.groupBy("symbol")
        .agg(F.count("*").alias("return_count"), F.avg("square").alias("mean_square"))
        .where((F.col("return_count") >= min_returns) & (F.col("mean_square") > 0))
    )
    numbered = with_running_aggregates(
        returns, bar_series(), sums={"position": F.lit(1)}
    )
    # Clamp to the end of the series to avoid creating a segment that contains only warm-up rows.
    lookahead_position = F.least(F.col("position") + _WARM_UP_ROWS, "return_count")
    primary_segment, lookahead_segment = (
        F.floor(position / segment_rows)
        for position in (F.col("position"), lookahead_position)
    )
    segments = (
        skew_safe_lookup(numbered, symbol_stats, ["symbol"], spread_by="event_time")
        .withColumn(
            "segment", F.explode(F.sequence(primary_segment, lookahead_segment))
        )
        .withColumn("warms_up", F.col("segment") != primary_segment)
        .select("symbol", "segment", "position", "square", "mean_square", "warms_up")
    )
    best_fits = (
        segments.groupBy("symbol", "segment")
        .applyInPandas(_score_segment, _SCORES_SCHEMA)
        .groupBy("symbol", "alpha", "beta")
        .agg(
            F.sum("loss").alias("loss"),
            F.max_by("variance", "segment").alias("variance"),
        )
        .groupBy("symbol")
        .agg(F.min(F.struct("loss", "alpha", "beta", "variance")).alias("fit"))
    )
    return best_fits.join(symbol_stats, "symbol").select(
        "symbol",
        "return_count",
        "fit.alpha",
        "fit.beta",
        (F.col("fit.loss") / F.col("return_count")).alias("fit_loss"),
        F.sqrt("fit.variance").alias("next_volatility"),
    )
