"""Price series for charts, from minute to monthly granularity."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.feed.messages import TICK_ORDER_COLUMNS, filter_priced_ticks
from tickloom.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    calendar_periods,
    floor_time,
    period_index,
    trade_date,
    utc_date,
)
from tickloom.functions.market import is_valid_price
from tickloom.functions.numbers import clamp
from tickloom.marts.daily import price_range
from tickloom.marts.revisions import get_final_bars
from tickloom.operators.series import BURST_SECONDS, Series, with_sliding_windows

# Bucket each symbol's ticks by offset range to bound group size, even for hot symbols.
_OFFSETS_PER_BUCKET = 8192


def _candle_rollup_aggs(
    open_sort_key: Column | str, close_sort_key: Column | str
) -> list[Column]:
    """Return the OHLC aggregate expressions that roll up shorter candles into one."""
    return [
        F.min_by("open_price", open_sort_key).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", close_sort_key).alias("close_price"),
    ]


def _build_partial_candles(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks and build a candle per symbol, minute, message partition and offset bucket.

    ``distinct`` would scatter a minute's ticks across all tasks. ``collect_set`` per bucket keeps
    them co-located and still deduplicates heavily redelivered messages before the shuffle.
    """
    bucket_keys = ["run", "msg_partition", "symbol"]
    return (
        ticks.withColumn("run", F.floor(F.col("msg_offset") / _OFFSETS_PER_BUCKET))
        .groupBy(*bucket_keys)
        .agg(
            F.collect_set(F.struct("event_time", "msg_offset", "price")).alias(
                "distinct_ticks"
            )
        )
        .select(*bucket_keys, F.inline("distinct_ticks"))
        .groupBy(floor_time("event_time", MINUTE).alias("minute"), *bucket_keys)
        .agg(
            *price_range(F.struct(*TICK_ORDER_COLUMNS)),
            F.count("*").alias("ticks"),
            F.min("event_time").alias("opened"),
            F.max("event_time").alias("closed"),
        )
    )


def build_candles(
    ticks: DataFrame, interval_minutes: Sequence[int] = (1, 5, 60)
) -> DataFrame:
    """Build OHLC candles from deduplicated ticks, rolling up minutes into longer intervals."""
    # No candle crosses a span boundary, so one shuffle of the minute candles serves all intervals.
    span = period_index("opened", math.lcm(*interval_minutes) * MINUTE)
    # Rows are exploded after that shuffle, so Spark must not coalesce its partitions by size.
    num_partitions = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candle_start = floor_time("opened", F.col("interval_minutes") * MINUTE)
    open_sort_key, close_sort_key = (
        F.struct(time_column, "msg_partition", "run")
        for time_column in ("opened", "closed")
    )
    return (
        _build_partial_candles(filter_priced_ticks(ticks))
        .withColumn("span", span)
        .repartition(num_partitions, "symbol", "span")
        .withColumn("interval_minutes", F.explode(F.lit(list(interval_minutes))))
        .groupBy(
            "span", "symbol", "interval_minutes", candle_start.alias("candle_start")
        )
        .agg(
            *_candle_rollup_aggs(open_sort_key, close_sort_key),
            F.sum("ticks").alias("ticks"),
        )
        .drop("span")
    )


def build_period_candles(metrics: DataFrame) -> DataFrame:
    """Build weekly and monthly candles, with growth relative to the previous calendar period."""
    daily_candles = (
        get_final_bars(metrics)
        .groupBy("symbol", utc_date("event_time").alias("day"))
        .agg(*price_range("event_time"))
    )
    period_candles = (
        daily_candles.select(
            "*", F.inline(calendar_periods(F.col("day"), "week", "month"))
        )
        .groupBy("symbol", "period_type", "period_start")
        .agg(*_candle_rollup_aggs("day", "day"), F.count("*").alias("trading_days"))
    )
    period_window = Window.partitionBy("symbol", "period_type").orderBy("period_start")
    prev_week_start = F.date_sub("period_start", 7)
    prev_month_start = F.add_months("period_start", -1)
    prev_period_start = F.when(
        F.col("period_type") == "week", prev_week_start
    ).otherwise(prev_month_start)
    is_consecutive = F.lag("period_start").over(period_window) == prev_period_start
    growth = F.col("close_price") / F.lag("close_price").over(period_window)
    return period_candles.withColumn("growth", F.when(is_consecutive, growth))


def forward_fill_minutes(metrics: DataFrame) -> DataFrame:
    """Forward-fill the price for every minute between a symbol's first and last bar of each day.

    Each bar is exploded into the minutes up to the next bar, which avoids a calendar table join.
    """
    bars = get_final_bars(metrics).withColumn(
        "minute", period_index("event_time", MINUTE)
    )
    day_window = Window.partitionBy("symbol", utc_date("event_time")).orderBy(
        "event_time"
    )
    covered_minutes = F.coalesce(
        F.lead("minute").over(day_window) - F.col("minute"), F.lit(1)
    )
    minute_start = F.timestamp_seconds(
        (F.col("minute") + F.col("filled_minutes")) * MINUTE
    )
    return (
        bars.withColumn("covered", covered_minutes)
        .filter(F.col("covered") > 0)
        .withColumn(
            "filled_minutes", F.explode(F.sequence(F.lit(0), F.col("covered") - 1))
        )
        .select("symbol", minute_start.alias("minute_start"), "price", "filled_minutes")
    )


def compute_daily_twap(
    quotes: DataFrame,
    max_hold_seconds: int = MINUTE,
    block_seconds: int = BURST_SECONDS,
) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP), which polling bursts do not bias.

    Each price is weighted by the time to the next poll, capped at ``max_hold_seconds`` or midnight.
    """
    observations = (
        quotes.filter(is_valid_price("last_price"))
        .groupBy("symbol", "observed_at")
        .agg(
            (F.sum_distinct("last_price") / F.count_distinct("last_price")).alias(
                "price"
            )
        )
    )
    with_next_poll = with_sliding_windows(
        observations.withColumn("trade_day", utc_date("observed_at")),
        Series.by_time(["symbol", "trade_day"], ["observed_at"], block_seconds),
        lambda w: {"next_poll": F.lead("observed_at").over(w)},
        after=1,
    )
    next_midnight = add_seconds(trade_date("observed_at"), DAY)
    valid_until = F.least(
        "next_poll", add_seconds("observed_at", max_hold_seconds), next_midnight
    )
    duration_micros = F.unix_micros(valid_until) - F.unix_micros("observed_at")
    twap = F.sum(F.col("price") * duration_micros) / F.sum(duration_micros)
    return with_next_poll.groupBy("symbol", "trade_day").agg(
        F.count("*").alias("observations"),
        (F.sum(duration_micros) / MICROS_PER_SECOND).alias("covered_seconds"),
        # Clamp so rounding error cannot push the TWAP of a constant price outside the day's range.
        clamp(twap, F.min("price"), F.max("price")).alias("twap"),
    )
