"""Registry of models that can be trained, saved to a directory and later used to score new rows."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tickloom import schemas
from tickloom.feed.messages import decode_messages
from tickloom.learning import (
    anomalies,
    fallback_ticks,
    next_move,
    regimes,
    segments,
    volatility,
)
from tickloom.marts.revisions import get_final_bars


@dataclass(frozen=True)
class ModelSpec:
    """A model's source ``schema`` and entry points; ``prepare`` converts the source to model input.

    ``train`` and ``score`` both take the model directory; ``train`` also takes the holdout start.
    """

    schema: str
    prepare: Callable[[DataFrame], DataFrame]
    train: Callable[[DataFrame, datetime, str], DataFrame]
    score: Callable[[DataFrame, str], DataFrame]


def _make_bar_model(
    train: Callable, build_features: Callable, score: Callable, *columns: str
) -> ModelSpec:
    return ModelSpec(
        schemas.METRIC_SCHEMA,
        lambda metrics: get_final_bars(metrics, *columns),
        train,
        lambda bars, root: score(build_features(bars), root),
    )


def _make_unsupervised_trainer(fit: Callable[[DataFrame, str], DataFrame]) -> Callable:
    """Adapt ``fit`` to the ``train`` signature; unsupervised models need no holdout."""
    return lambda bars, _holdout_start, root: fit(bars, root)


MODELS = {
    "next-move": _make_bar_model(
        next_move.train_and_score, next_move.describe_bars, next_move.score_bars
    ),
    "volatility": _make_bar_model(
        volatility.train_and_forecast,
        volatility.describe_days,
        volatility.forecast_days,
    ),
    "segments": _make_bar_model(
        _make_unsupervised_trainer(segments.segment_symbols),
        segments.describe_symbols,
        segments.assign_segments,
        "change_pct",
        "volume",
    ),
    "anomalies": _make_bar_model(
        _make_unsupervised_trainer(anomalies.find_anomalies),
        anomalies.bar_residuals,
        anomalies.score_residuals,
        *schemas.MEASURE_COLUMNS[1:],
    ),
    "regimes": _make_bar_model(
        _make_unsupervised_trainer(regimes.find_regimes),
        regimes.market_days,
        regimes.label_by_saved_model,
    ),
    "fallback-ticks": ModelSpec(
        schemas.MESSAGE_SCHEMA,
        decode_messages,
        fallback_ticks.train_and_score,
        lambda ticks, root: fallback_ticks.score_ticks(
            fallback_ticks.build_tick_features(ticks), root
        ),
    ),
}
