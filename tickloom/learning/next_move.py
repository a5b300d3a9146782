"""Predict whether a symbol's price will be higher one minute ahead."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.returns import with_offset_bars
from tickloom.functions.clock import MINUTE, add_seconds, timestamp_literal
from tickloom.learning.linear import fit_classifier, soft_clip, with_probability
from tickloom.learning.reports import save_evaluation
from tickloom.storage import materialize

# Magnitudes of a typical one-minute return and of a jump that is likely to revert.
_RETURN_SCALE = 0.001
_JUMP_THRESHOLD = 0.02


def _last_return() -> Column:
    return F.log(F.col("price") / F.col("previous_price"))


def _build_features() -> list[Column]:
    """Build the momentum, jump reversal, market drift and relative tick size features."""
    return [
        soft_clip(_last_return(), _RETURN_SCALE),
        soft_clip(_last_return(), _JUMP_THRESHOLD),
        soft_clip(
            F.log(F.col("previous_price") / F.col("earlier_price")), _RETURN_SCALE
        ),
        F.col("market_drift"),
        soft_clip(0.01 / F.col("price"), _RETURN_SCALE),
    ]


def describe_bars(bars: DataFrame) -> DataFrame:
    """Build ``features`` without look-ahead and the ``went_up`` label (null if no next minute)."""
    offset_bars = materialize(
        with_offset_bars(bars, {"earlier": -2, "previous": -1, "next": 1}), "moves"
    )
    drift = F.avg(soft_clip(_last_return(), _RETURN_SCALE)).alias("market_drift")
    return offset_bars.join(
        offset_bars.groupBy("event_time").agg(drift), "event_time"
    ).select(
        "symbol",
        "event_time",
        (F.col("next_price") > F.col("price")).alias("went_up"),
        F.array(*_build_features()).alias("features"),
    )


def score_bars(described: DataFrame, root: str) -> DataFrame:
    """Replace ``features`` with the ``up_probability`` from the model saved under ``root``."""
    return with_probability(described, f"{root}/model", "up_probability").drop(
        "features"
    )


def train_and_score(bars: DataFrame, holdout_start: datetime, root: str) -> DataFrame:
    """Train on price moves that end before the holdout period, and score those that start in it.

    The saved evaluation compares the model's mean squared error with a baseline that always
    predicts the positive rate of the training set.
    """
    examples = describe_bars(bars).filter(F.col("went_up").isNotNull())
    training = examples.filter(
        add_seconds("event_time", MINUTE) < timestamp_literal(holdout_start)
    )
    fit_classifier(training, F.col("went_up"), len(_build_features()), f"{root}/model")
    scored = score_bars(
        examples.filter(F.col("event_time") >= timestamp_literal(holdout_start)), root
    )

    label = F.col("went_up").cast("double")
    positive_rate = F.lit(training.agg(F.avg(label)).first()[0])
    errors = scored.agg(
        F.count("*").alias("examples"),
        F.avg((F.col("up_probability") - label) ** 2).alias("model_error"),
        F.avg((positive_rate - label) ** 2).alias("baseline_error"),
    )
    save_evaluation(errors, root)
    return scored
