"""Completeness and freshness audits of the metric table by minute, symbol and period."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    DAY,
    MINUTE,
    age_hours,
    calendar_periods,
    period_index,
    utc_date,
)
from tickloom.marts.metric_table import BAR_KEY
from tickloom.marts.revisions import has_bar_key
from tickloom.operators import bitsets
from tickloom.operators.series import earlier
from tickloom.quality.rules import MAX_AGE_HOURS
from tickloom.storage import materialize

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% in at most 16 kB.
_SKETCH_BITS = 14


def find_minute_gaps(metrics: DataFrame) -> DataFrame:
    """Find each symbol's intraday gaps and count how many of their minutes were feed-wide outages.

    Active minutes (those with data for any symbol) are ranked within each day. The ranks at the
    two ends of a gap give its number of active minutes without enumerating them.
    """
    day = utc_date("event_time").alias("day")
    minute = period_index("event_time", MINUTE)
    symbol_bitsets = bitsets.pack_bitsets(
        metrics.filter(has_bar_key()), ["symbol", day], minute
    )
    symbol_bitsets = materialize(symbol_bitsets, "present-minutes")
    preceding_words = earlier(Window.partitionBy("day").orderBy("word"))
    feed_bitsets = (
        symbol_bitsets.groupBy("day", "word")
        .agg(F.bit_or("bits").alias("live_bits"))
        .withColumn(
            "live_before", F.sum(F.bit_count("live_bits")).over(preceding_words)
        )
    )

    def active_rank(column: str) -> Column:
        return F.coalesce("live_before", F.lit(0)) + bitsets.count_below(
            "live_bits", F.col(column)
        )

    window = Window.partitionBy("symbol", "day").orderBy("first")
    gap_start = F.lag("last").over(window) + 1
    active_minutes = active_rank("first") - F.lag(active_rank("last")).over(window) - 1
    runs = symbol_bitsets.join(feed_bitsets, ["day", "word"]).select(
        "*", F.inline(bitsets.runs())
    )
    gaps = runs.select(
        "symbol",
        F.timestamp_seconds(gap_start * MINUTE).alias("gap_start"),
        F.timestamp_seconds(F.col("first") * MINUTE).alias("gap_end"),
        (F.col("first") - gap_start).alias("missing_minutes"),
        (F.col("first") - gap_start - active_minutes).alias("feed_down_minutes"),
    )
    return gaps.filter(F.col("missing_minutes") > 0)


def build_daily_sketches(
    metrics: DataFrame,
    symbol_list: DataFrame,
    as_of: datetime,
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Classify each symbol in the symbol list or metric table as fresh, stale or missing."""
    symbol_rows = metrics.select("symbol", "processed_at").unionByName(
        symbol_list.select("symbol", "list_position"), allowMissingColumns=True
    )
    symbols = (
        symbol_rows.filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            (F.count("list_position") > 0).alias("listed"),
            F.count("processed_at").alias("metric_rows"),
            F.max("processed_at").alias("last_processed"),
        )
    )
    age = age_hours("last_processed", as_of)
    status = (
        F.when(age.isNull(), "missing")
        .when(age < max_age_hours, "fresh")
        .otherwise("stale")
    )
    return symbols.withColumns({"age_hours": age, "status": status})


def daily_sketches(metrics: DataFrame) -> DataFrame:
    """Compute each day's row count and bounded-size HyperLogLog sketches of symbols and bars."""
    return (
        metrics.filter(has_bar_key())
        .groupBy(utc_date("event_time").alias("day"))
        .agg(
            F.count("*").alias("metric_rows"),
            # Hashing first also counts the empty symbol, which a string sketch would ignore.
            F.hll_sketch_agg(F.xxhash64("symbol"), _SKETCH_BITS).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64(*BAR_KEY), _SKETCH_BITS).alias("bars"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct symbols and bars per day, week and month."""
    return (
        sketches.select(
            "*", F.inline(calendar_periods(F.col("day"), "day", "week", "month"))
        )
        .groupBy("period_type", "period_start")
        .agg(
            F.sum("metric_rows").alias("metric_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("approx_symbols"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("approx_bars"),
        )
    )


def _build_date_filter(bars: DataFrame) -> Column:
    """Build a filter for the days in ``bars``, with a literal time range for predicate pushdown."""
    day = period_index("event_time", DAY)
    days = [row[0] for row in bars.select(day).distinct().collect()]
    if not days:
        return F.lit(False)
    start, end = (
        F.timestamp_seconds(F.lit(index * DAY)) for index in (min(days), max(days) + 1)
    )
    return F.col("event_time").between(start, end) & day.isin(days)


def compare_sinks(archived_bars: DataFrame, metrics: DataFrame) -> DataFrame:
    """Count the bars in the archive, the metric table or both, per symbol and archived day."""
    archive_keys = archived_bars.select(
        "symbol", F.col("window_start").alias("event_time")
    )
    archive_keys = materialize(archive_keys.filter(has_bar_key()), "archived-bars")
    trade_day = utc_date("event_time").alias("trade_day")
    table_keys = metrics.filter(
        has_bar_key() & _build_date_filter(archive_keys)
    ).select(trade_day, *BAR_KEY, F.lit(False).alias("archived"))
    bars = (
        archive_keys.select(trade_day, *BAR_KEY, F.lit(True).alias("archived"))
        .unionByName(table_keys)
        .groupBy("trade_day", *BAR_KEY)
        .agg(
            F.bool_or("archived").alias("in_archive"),
            (~F.bool_and("archived")).alias("in_table"),
        )
    )
    in_archive = F.col("in_archive")
    in_table = F.col("in_table")
    return bars.groupBy("trade_day", "symbol").agg(
        F.count_if(in_archive & in_table).alias("in_both"),
        F.count_if(~in_table).alias("archive_only"),
        F.count_if(~in_archive).alias("table_only"),
        F.bool_and(in_archive & in_table).alias("in_sync"),
    )
