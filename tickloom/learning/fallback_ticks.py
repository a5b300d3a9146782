"""Detect a poller's synthetic fallback ticks from their values, for feeds that lose the source tag.

Within a day, a symbol's live ticks have the same previous close, average volume and share count.
Fallback ticks do not, so the features are distances from the daily modes. A vendor may also revise
its values intraday, so distances apply only to ticks whose exact values occur at no other event
time. Duplicates do not count as recurrences, because fallback ticks are also redelivered.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.feed.messages import MESSAGE_ID_COLUMNS, filter_priced_ticks
from tickloom.feed.quotes import FALLBACK_SOURCE, LIVE_SOURCE
from tickloom.functions.clock import timestamp_literal, utc_date
from tickloom.functions.numbers import truncate_to_bigint
from tickloom.learning.linear import fit_classifier, soft_clip, with_probability
from tickloom.learning.reports import save_evaluation
from tickloom.operators.keyed import skew_safe_lookup
from tickloom.storage import materialize

# A value this many bins away from the daily mode counts as clearly different.
_LEVEL_DIFF_THRESHOLD = 3


def _log_scale_bins() -> dict[str, Column]:
    """Bin the measures that are stable intraday on coarse log scales to bound their cardinality."""
    return {
        "close_level": truncate_to_bigint(F.log("previous_close") * 1000),
        "volume_level": truncate_to_bigint(F.log("volume") * 100),
        "shares_level": truncate_to_bigint(
            F.log(F.col("market_cap") / F.col("price")) * 30
        ),
    }


def _with_day_context(binned_ticks: DataFrame) -> DataFrame:
    """Add the daily modes as ``usual``, and ``recurs``, null for values seen at only one time."""
    day_keys = ["symbol", "day"]
    value_keys = ["symbol", "day", "figures"]
    modes = F.struct(
        *(F.mode(name, deterministic=True).alias(name) for name in _log_scale_bins())
    )
    daily_modes = materialize(
        binned_ticks.groupBy(*day_keys).agg(modes.alias("usual")), "usual-levels"
    )
    is_recurring = (F.min("event_time") < F.max("event_time")).alias("recurs")
    recurring_values = materialize(
        binned_ticks.groupBy(*value_keys).agg(is_recurring).filter("recurs"), "figures"
    )
    with_modes = skew_safe_lookup(
        binned_ticks, daily_modes, day_keys, spread_by="msg_offset"
    )
    return skew_safe_lookup(
        with_modes, recurring_values, value_keys, spread_by="msg_offset", how="left"
    )


def build_tick_features(ticks: DataFrame) -> DataFrame:
    """Build source-independent ``features`` and the ``is_fallback`` label per distinct priced tick."""
    bins = _log_scale_bins()
    is_fallback = F.when(
        F.col("source").isin(LIVE_SOURCE, FALLBACK_SOURCE),
        F.col("source") == FALLBACK_SOURCE,
    )
    binned_ticks = filter_priced_ticks(ticks).select(
        *MESSAGE_ID_COLUMNS,
        "broker_ts",
        "symbol",
        "event_time",
        utc_date("event_time").alias("day"),
        is_fallback.alias("is_fallback"),
        F.xxhash64("previous_close", "volume").alias("figures"),
        *(bin_expr.alias(name) for name, bin_expr in bins.items()),
    )
    binned_ticks = materialize(binned_ticks.distinct(), "tick-levels")
    non_recurring = F.col("recurs").isNull().cast("double")
    distances = (F.abs(F.col(name) - F.col("usual")[name]) for name in bins)
    features = F.array(
        non_recurring,
        *(
            non_recurring * soft_clip(distance, _LEVEL_DIFF_THRESHOLD)
            for distance in distances
        ),
    )
    return _with_day_context(binned_ticks).select(
        *MESSAGE_ID_COLUMNS, "broker_ts", "is_fallback", features.alias("features")
    )


def score_ticks(tick_features: DataFrame, root: str) -> DataFrame:
    """Predict each tick's ``fallback_score`` and label using the model saved under ``root``."""
    scored = with_probability(tick_features, f"{root}/model", "fallback_score")
    prediction = (F.col("fallback_score") >= 0.5).alias("predicted_fallback")
    return scored.select(
        *MESSAGE_ID_COLUMNS, "is_fallback", "fallback_score", prediction
    )


def train_and_score(ticks: DataFrame, holdout_start: datetime, root: str) -> DataFrame:
    """Train on labelled ticks that arrived before the holdout period, and score all later ticks.

    Fallback ticks are rare, so they are upweighted to balance the classes. The saved evaluation
    reports per-class recall.
    """
    tick_features = materialize(build_tick_features(ticks), "tick-features")
    label = F.col("is_fallback")
    is_holdout = F.col("broker_ts") >= timestamp_literal(holdout_start)
    # The features have low cardinality, so train on aggregated counts instead of individual ticks.
    labelled = tick_features.filter(~is_holdout & label.isNotNull())
    training = materialize(labelled.groupBy("features", label).count(), "training")
    class_counts = dict(training.groupBy(label).sum("count").collect())
    class_weight = F.when(
        label, class_counts.get(False, 1) / class_counts.get(True, 1)
    ).otherwise(1.0)
    fit_classifier(
        training,
        label,
        len(_log_scale_bins()) + 1,
        f"{root}/model",
        class_weight * F.col("count"),
    )

    scored = score_ticks(tick_features.filter(is_holdout), root)
    correct = (F.col("predicted_fallback") == label).cast("double")
    recalls = scored.agg(
        F.avg(F.when(label, correct)).alias("fallback_recall"),
        F.avg(F.when(~label, correct)).alias("live_recall"),
    )
    save_evaluation(recalls, root)
    return scored
