"""One-minute log returns and the per-symbol time series of bars."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE, WEEK, add_seconds
from tickloom.operators.series import Series

# When aggregating returns, an absolute one-minute log return above this is treated as a bad print.
MAX_PLAUSIBLE_RETURN = 0.1


def bar_series(block_seconds: int = WEEK) -> Series:
    """Return a ``Series`` that orders each symbol's bars by time, across gaps and day boundaries."""
    return Series.by_time(["symbol"], ["event_time"], block_seconds)


def with_offset_bars(bars: DataFrame, minute_offsets: Mapping[str, int]) -> DataFrame:
    """Add values from the same symbol's bars at exact minute offsets; null where no bar exists.

    ``{"previous": -1}`` adds ``previous_price``, and likewise for any other value column. Each bar
    is exploded to its target timestamps, which takes one pass and one shuffle on unique keys.
    """
    value_columns = [
        name for name in bars.columns if name not in ("symbol", "event_time")
    ]
    offsets_by_prefix = {"": 0} | {
        f"{label}_": offset for label, offset in minute_offsets.items()
    }
    agg_exprs = [
        F.max(F.when(F.col("away") == offset, F.col(name))).alias(prefix + name)
        for prefix, offset in offsets_by_prefix.items()
        for name in value_columns
    ]
    return (
        bars.withColumn("away", F.explode(F.lit(list(offsets_by_prefix.values()))))
        .groupBy(
            "symbol",
            add_seconds("event_time", F.col("away") * -MINUTE).alias("event_time"),
        )
        .agg(*agg_exprs)
        .filter(F.col("price").isNotNull())
    )


def compute_minute_returns(bars: DataFrame) -> DataFrame:
    """Add the one-minute ``log_return``, dropping bars with no bar exactly one minute earlier."""
    bars_with_previous = with_offset_bars(bars, {"previous": -1}).filter(
        F.col("previous_price").isNotNull()
    )
    return bars_with_previous.withColumn(
        "log_return", F.log(F.col("price") / F.col("previous_price"))
    )


def compute_plausible_returns(bars: DataFrame) -> DataFrame:
    """Compute minute returns, dropping outliers whose magnitude exceeds ``MAX_PLAUSIBLE_RETURN``."""
    return compute_minute_returns(bars).filter(
        F.abs("log_return") <= MAX_PLAUSIBLE_RETURN
    )
