"""Price quality audits: simulated fallback ticks, stale quotes and price spikes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.feed.messages import filter_priced_ticks
from tickloom.feed.quotes import FALLBACK_SOURCE
from tickloom.functions.clock import MINUTE, floor_time, seconds_between, utc_date
from tickloom.functions.numbers import array_median, is_finite
from tickloom.operators.series import (
    BURST_SECONDS,
    Series,
    find_runs,
    with_sliding_windows,
)


def compute_fallback_impact(ticks: DataFrame) -> DataFrame:
    """Measure how a poller's simulated fallback ticks affect each symbol's daily mean price."""
    is_fallback = F.col("source").eqNullSafe(FALLBACK_SOURCE)
    minute_stats = (
        filter_priced_ticks(ticks)
        .groupBy("symbol", floor_time("event_time", MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("all_ticks"),
            F.count_if(is_fallback).alias("fallbacks"),
            F.sum("price").alias("all_prices"),
            F.sum(F.when(~is_fallback, F.col("price"))).alias("genuine_prices"),
        )
    )
    tick_count = F.sum("all_ticks")
    fallback_count = F.sum("fallbacks")
    daily_stats = minute_stats.groupBy(
        "symbol", utc_date("minute").alias("trade_day")
    ).agg(
        tick_count.alias("ticks"),
        fallback_count.alias("fallback_ticks"),
        F.count("*").alias("bars"),
        F.count_if(F.col("fallbacks") > 0).alias("tainted_bars"),
        (F.sum("all_prices") / tick_count).alias("avg_price_all"),
        F.try_divide(F.sum("genuine_prices"), tick_count - fallback_count).alias(
            "avg_price_genuine"
        ),
    )
    return daily_stats.filter(F.col("fallback_ticks") > 0)


def find_stale_quote_runs(
    quotes: DataFrame,
    min_quotes: int = 3,
    min_seconds: int = 120,
    block_seconds: int = BURST_SECONDS,
) -> DataFrame:
    """Find runs of consecutive vendor quotes with an identical price, per symbol and day."""
    distinct_quotes = (
        quotes.filter(is_finite("last_price"))
        .select("symbol", "observed_at", "last_price")
        .distinct()
        .withColumn("day", utc_date("observed_at"))
    )
    series = Series.by_time(
        ["symbol", "day"], ["observed_at", "last_price"], block_seconds
    )
    runs = find_runs(
        distinct_quotes, series, "last_price", min_members=min_quotes
    ).select(
        "symbol",
        F.col("first.observed_at").alias("run_start"),
        F.col("last.observed_at").alias("run_end"),
        "last_price",
        F.col("members").alias("quotes"),
    )
    return runs.filter(seconds_between("run_start", "run_end") >= min_seconds)


def detect_price_spikes(
    ticks: DataFrame,
    half_window: int = 3,
    max_deviation: float = 0.1,
    block_seconds: int = BURST_SECONDS,
) -> DataFrame:
    """Find outlier ticks by absolute log deviation from a centered intraday rolling median."""
    distinct_ticks = (
        filter_priced_ticks(ticks)
        .select("symbol", "event_time", "price")
        .distinct()
        .withColumn("day", utc_date("event_time"))
    )
    windowed_ticks = with_sliding_windows(
        distinct_ticks,
        Series.by_time(["symbol", "day"], ["event_time", "price"], block_seconds),
        lambda w: {
            "nearby": F.collect_list("price").over(
                w.rowsBetween(-half_window, half_window)
            )
        },
        before=half_window,
        after=half_window,
    )
    return (
        windowed_ticks.filter(F.size("nearby") >= 3)
        .select(
            "symbol",
            "event_time",
            "price",
            array_median("nearby").alias("local_median"),
        )
        .withColumn("log_deviation", F.log(F.col("price") / F.col("local_median")))
        .filter(F.abs("log_deviation") > max_deviation)
    )
