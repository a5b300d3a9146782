"""Detect calm and turbulent market regimes with a two-state hidden Markov model.

The observation for each minute is the mean squared return across symbols, normalised by each
symbol's baseline. Days are independent sequences, so the Baum-Welch forward-backward passes run in
parallel, and only nine summary statistics are aggregated per iteration.
"""

import logging
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.analytics.returns import MAX_PLAUSIBLE_RETURN, compute_minute_returns
from tickloom.functions.clock import DAY, MINUTE, period_index, utc_date
from tickloom.schemas import field_types
from tickloom.sinks.files import write_document
from tickloom.storage import materialize

logger = logging.getLogger(__name__)

# Cap returns at this multiple of their typical size, so that no single symbol determines the state.
_MAX_MOVES = 6.0
_MIN_DAYS = 5
_MIN_VARIANCE = 1e-3
_NUM_STATISTICS = 9
_MODEL_SCHEMA = (
    "calm_variance DOUBLE, turbulent_variance DOUBLE, onset DOUBLE, relief DOUBLE, "
    "converged BOOLEAN"
)
_LABELS_SCHEMA = (
    "minute BIGINT, return_count BIGINT, power DOUBLE, turbulent_probability DOUBLE"
)


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters: each state's variance relative to baseline and per-minute exit probability."""

    calm_variance: float = 0.5
    turbulent_variance: float = 2.0
    onset: float = 0.05
    relief: float = 0.2
    converged: bool = False

    def save(self, spark: SparkSession, root: str) -> None:
        """Save the parameters as a JSON document under ``root``."""
        parameters = (F.lit(value).alias(name) for name, value in asdict(self).items())
        write_document(spark.range(1).select(*parameters), f"{root}/model")

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "RegimeModel":
        """Load the model saved under ``root``."""
        return cls(*spark.read.json(f"{root}/model", _MODEL_SCHEMA).first())

    def smooth(self, day: tuple) -> tuple[np.ndarray, np.ndarray, float]:
        """Return a day's state posteriors, expected one-minute transitions and log-likelihood."""
        variances = np.array([self.calm_variance, self.turbulent_variance])
        weights = day.evidence[:, None]
        mean_squares = day.power[:, None]
        log_emissions = -0.5 * weights * (np.log(variances) + mean_squares / variances)
        emissions = np.exp(log_emissions - log_emissions.max(axis=1, keepdims=True))

        # Over a multi-minute gap, the chain converges towards its stationary distribution.
        stationary = np.array([self.relief, self.onset]) / (self.relief + self.onset)
        gaps = np.diff(day.minute)
        decay = (1 - self.onset - self.relief) ** gaps
        transitions = stationary + decay[:, None, None] * (np.eye(2) - stationary)

        forward = np.empty_like(emissions)
        backward = np.ones_like(emissions)
        scales = np.empty(len(emissions))
        for t in range(len(emissions)):
            joint = (
                forward[t - 1] @ transitions[t - 1] if t else stationary
            ) * emissions[t]
            scales[t] = joint[0] + joint[1]
            forward[t] = joint / scales[t]
        emissions /= scales[:, None]
        for t in reversed(range(len(gaps))):
            backward[t] = transitions[t] @ (emissions[t + 1] * backward[t + 1])

        pair_posteriors = (
            forward[:-1, :, None] * transitions * (emissions * backward)[1:, None, :]
        )
        log_likelihood = np.log(scales).sum() + log_emissions.max(axis=1).sum()
        return (
            forward * backward,
            pair_posteriors[gaps == 1].sum(axis=0),
            log_likelihood,
        )


def _with_intraday_baseline(squared_returns: DataFrame, value: Column) -> DataFrame:
    """Add ``usual``, the mean of ``value`` for the row's symbol and half-hour bucket.

    A bucket observed on only a few days reflects those days rather than intraday seasonality, so
    it falls back to the symbol's overall mean.
    """
    group_keys = ["symbol", "half_hour"]
    symbol_window = Window.partitionBy("symbol")
    bucket_stats = squared_returns.groupBy(*group_keys).agg(
        F.sum(value).alias("total"),
        F.count(value).alias("count"),
        F.count_distinct(utc_date("event_time")).alias("days"),
    )
    symbol_mean = F.try_divide(
        F.sum("total").over(symbol_window), F.sum("count").over(symbol_window)
    )
    bucket_mean = F.when(F.col("days") >= _MIN_DAYS, F.try_divide("total", "count"))
    baselines = bucket_stats.select(
        *group_keys, F.coalesce(bucket_mean, symbol_mean).alias("usual")
    )
    return squared_returns.join(baselines, group_keys)


def market_days(bars: DataFrame) -> DataFrame:
    """Return one row per day, with arrays of at most 1,440 per-minute observations.

    Squared returns are capped relative to their geometric mean, which is robust to outliers, and
    normalised to a mean of 1 per symbol and time of day. Otherwise the states would only separate
    trading hours from overnight. Symbols are correlated, so a minute's weight (``evidence``) is the
    square root of the symbol count. Bad prints and constant-price symbols have no weight; a minute
    with only such returns stays in the sequence, and its state is inferred from adjacent minutes.
    """
    is_plausible = F.abs("log_return") <= MAX_PLAUSIBLE_RETURN
    squared_returns = compute_minute_returns(bars).select(
        "symbol",
        "event_time",
        F.pmod(period_index("event_time", 30 * MINUTE), F.lit(48)).alias("half_hour"),
        F.when(is_plausible, F.col("log_return") ** 2).alias("power"),
    )
    cap = F.exp("usual") * _MAX_MOVES**2
    capped = (
        _with_intraday_baseline(materialize(squared_returns, "squares"), F.log("power"))
        .withColumn(
            "power", F.when(F.col("power") > cap, cap).otherwise(F.col("power"))
        )
        .drop("usual")
    )
    normalised_square = F.try_divide("power", "usual")
    minute_stats = (
        _with_intraday_baseline(capped, F.col("power"))
        .groupBy(period_index("event_time", MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("returns"),
            F.sqrt(F.count(normalised_square)).alias("evidence"),
            F.coalesce(F.avg(normalised_square), F.lit(0.0)).alias("power"),
        )
    )
    sorted_minutes = F.sort_array(F.collect_list(F.struct(*minute_stats.columns)))
    days = minute_stats.groupBy(F.floor(F.col("minute") / (DAY // MINUTE))).agg(
        sorted_minutes.alias("day")
    )
    return days.select(*(f"day.{name}" for name in minute_stats.columns))


def _baum_welch_step(days: DataFrame, model: RegimeModel) -> tuple[RegimeModel, float]:
    """Return the re-estimated model and the input model's log-likelihood per unit of weight."""

    def run_e_step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(_NUM_STATISTICS)
        for batch in batches:
            for day in batch.itertuples():
                posteriors, transition_counts, log_likelihood = model.smooth(day)
                weights = day.evidence @ posteriors
                weighted_squares = (day.evidence * day.power) @ posteriors
                totals += [
                    *weights,
                    *weighted_squares,
                    *transition_counts.ravel(),
                    log_likelihood,
                ]
        yield pd.DataFrame({"totals": [totals]})

    sums = (
        F.coalesce(F.sum(F.col("totals")[index]), F.lit(0.0))
        for index in range(_NUM_STATISTICS)
    )
    totals = np.array(
        days.mapInPandas(run_e_step, "totals ARRAY<DOUBLE>").agg(*sums).first()
    )
    weights, weighted_squares, transition_counts, log_likelihood = np.split(
        totals, [2, 4, 8]
    )

    # Add a pseudocount of 1 so that the estimates for an unobserved state remain well defined.
    prior_variances = np.array([model.calm_variance, model.turbulent_variance])
    variances = np.maximum(
        (weighted_squares + prior_variances) / (weights + 1), _MIN_VARIANCE
    )
    transition_counts = transition_counts.reshape(2, 2) + 1
    exit_probs = 1 - np.diag(transition_counts) / transition_counts.sum(axis=1)
    state_order = np.argsort(variances)
    updated_model = RegimeModel(
        *variances[state_order].tolist(), *exit_probs[state_order].tolist()
    )
    return updated_model, log_likelihood.item() / max(weights.sum(), 1)


def fit_regime_model(
    days: DataFrame, tolerance: float = 1e-4, max_passes: int = 50
) -> RegimeModel:
    """Run Baum-Welch until the log-likelihood gain per unit of weight falls below ``tolerance``."""
    model = RegimeModel()
    best_log_likelihood = -np.inf
    for _ in range(max_passes):
        model, log_likelihood = _baum_welch_step(days, model)
        if log_likelihood - best_log_likelihood < tolerance:
            return replace(model, converged=True)
        best_log_likelihood = log_likelihood
    logger.warning("The regime model was still improving after %d passes.", max_passes)
    return model


def label_minutes(days: DataFrame, model: RegimeModel) -> DataFrame:
    """Label each minute with its most probable ``regime`` given the full day's observations."""

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for day in batch.itertuples():
                turbulent_probs = np.clip(model.smooth(day)[0][:, 1], 0, 1)
                mean_squares = np.where(day.evidence > 0, day.power, np.nan)
                columns = (day.minute, day.returns, mean_squares, turbulent_probs)
                yield pd.DataFrame(dict(zip(field_types(_LABELS_SCHEMA), columns)))

    regime = F.when(F.col("turbulent_probability") > 0.5, "turbulent").otherwise("calm")
    return days.mapInPandas(score_batches, _LABELS_SCHEMA).select(
        F.timestamp_seconds(F.col("minute") * MINUTE).alias("event_time"),
        "return_count",
        F.sqrt("power").alias("relative_volatility"),
        "turbulent_probability",
        regime.alias("regime"),
    )


def label_by_saved_model(days: DataFrame, root: str) -> DataFrame:
    """Run ``label_minutes`` with the model saved under ``root``."""
    return label_minutes(days, RegimeModel.load(days.sparkSession, root))


def find_regimes(bars: DataFrame, root: str) -> DataFrame:
    """Fit the model, save it under ``root``, and label every minute that has a return."""
    days = materialize(market_days(bars), "market-days")
    fit_regime_model(days).save(bars.sparkSession, root)
    return label_by_saved_model(days, root)
