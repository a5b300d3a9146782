"""Broker traffic metrics: throughput, offset gaps, hot keys, latency and late-arriving data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.feed.bars import TRIGGER_SECONDS
from tickloom.feed.messages import MESSAGE_ID_COLUMNS
from tickloom.functions.clock import (
    DAY,
    MINUTE,
    as_utc,
    floor_time,
    seconds_between,
    utc_date,
)
from tickloom.functions.numbers import round_to, rounded_quotient
from tickloom.operators import bitsets
from tickloom.operators.crowds import lookup_salted_by_partition
from tickloom.operators.keyed import skew_safe_lookup
from tickloom.operators.series import (
    Series,
    with_running_aggregates,
    with_sliding_windows,
)
from tickloom.storage import materialize

CANDIDATE_DELAYS = (0, 30, 60, 300, 3600)


def compute_overall_rate(
    ticks: DataFrame, started_at: datetime, as_of: datetime
) -> DataFrame:
    """Return a single row with a run's event count, elapsed seconds and events per minute."""
    elapsed = F.lit((as_utc(as_of) - as_utc(started_at)).total_seconds())
    rate = round_to(F.try_divide(F.count("*") * MINUTE, elapsed), 0)
    return ticks.agg(
        F.count("*").alias("total_events"),
        elapsed.alias("elapsed_seconds"),
        rate.cast("bigint").alias("events_per_minute"),
    )


def compute_rate_by_minute(messages: DataFrame) -> DataFrame:
    """Count distinct messages per arrival minute, with the cumulative total and average rate."""
    minute_start = floor_time("broker_ts", MINUTE).alias("minute_start")
    offsets = bitsets.pack_bitsets(
        messages, [minute_start, "msg_partition"], F.col("msg_offset")
    )
    minute_counts = offsets.groupBy("minute_start").agg(
        F.sum(F.bit_count("bits")).alias("events")
    )
    start_seconds = F.unix_seconds("minute_start")
    cumulative = with_running_aggregates(
        minute_counts,
        Series.by_time([], ["minute_start"], DAY),
        sums={"total_events": "events"},
        maxima={"minus_first_start": -start_seconds},
    )
    elapsed = start_seconds + MINUTE + F.col("minus_first_start")
    return cumulative.select(
        "minute_start",
        "events",
        "total_events",
        elapsed.alias("elapsed_seconds"),
        rounded_quotient(F.col("total_events") * MINUTE, elapsed).alias(
            "events_per_minute"
        ),
    )


def _find_gap_bounds(messages: DataFrame) -> DataFrame:
    """Return the ``lower`` and ``upper`` received offsets that bound each gap in a partition."""
    offsets = bitsets.pack_bitsets(messages, ["msg_partition"], F.col("msg_offset"))
    runs = with_sliding_windows(
        offsets.select("msg_partition", F.inline(bitsets.runs())),
        Series(["msg_partition"], ["first"], F.shiftright("first", 22)),
        lambda w: {"lower": F.lag("last").over(w), "upper": F.col("first")},
        before=1,
    )
    return runs.filter(F.col("lower") + 1 < F.col("upper")).drop("first", "last")


def find_missing_offsets(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges, with the broker timestamps before and after each gap."""
    gaps = materialize(_find_gap_bounds(messages), "offset-gaps")
    lower = F.col("lower")
    upper = F.col("upper")
    offset = F.col("msg_offset")
    boundaries = gaps.withColumn("msg_offset", F.explode(F.array(lower, upper)))
    return (
        lookup_salted_by_partition(
            messages.select(*MESSAGE_ID_COLUMNS, "broker_ts"),
            boundaries,
            MESSAGE_ID_COLUMNS,
        )
        .groupBy(
            "msg_partition",
            (lower + 1).alias("first_missing"),
            (upper - 1).alias("last_missing"),
            (upper - lower - 1).alias("missing_count"),
        )
        .agg(
            F.min_by("broker_ts", offset).alias("before_ts"),
            F.max_by("broker_ts", offset).alias("after_ts"),
        )
    )


def find_hot_keys(messages: DataFrame, min_percent: int = 5) -> DataFrame:
    """Find keys that account for at least ``min_percent`` of a broker partition's keyed messages.

    Keys are symbols, and each task shuffles only one partial count per key, so no sketch is needed:
    ``approx_rows`` is exact despite its name.
    """
    counts = (
        messages.filter(F.col("msg_key").isNotNull())
        .groupBy("msg_partition", "msg_key")
        .agg(F.count("*").alias("approx_rows"))
    )
    totals = counts.groupBy("msg_partition").agg(
        F.sum("approx_rows").alias("partition_rows")
    )
    return (
        skew_safe_lookup(counts, totals, ["msg_partition"], spread_by="msg_key")
        .filter(F.col("approx_rows") * 100 >= F.col("partition_rows") * min_percent)
        .select(
            "msg_partition",
            F.hex("msg_key").alias("key_hex"),
            "approx_rows",
            "partition_rows",
        )
    )


def compute_daily_latencies(
    ticks: DataFrame, metrics: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute daily broker and storage latency percentiles, with a rank error of 1 / accuracy."""

    def get_latencies(df: DataFrame, stage: str, arrival_col: str) -> DataFrame:
        return df.filter(F.col("event_time").isNotNull()).select(
            F.lit(stage).alias("stage"),
            utc_date(arrival_col).alias("arrival_day"),
            seconds_between("event_time", arrival_col).alias("seconds"),
        )

    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        "seconds", [pct / 100 for pct in percentiles], accuracy
    )
    latencies = get_latencies(ticks, "broker", "broker_ts").union(
        get_latencies(metrics, "store", "processed_at")
    )
    return latencies.groupBy("stage", "arrival_day").agg(
        F.count("*").alias("samples"),
        *(
            estimates[index].alias(f"p{pct}_seconds")
            for index, pct in enumerate(percentiles)
        ),
        F.max("seconds").alias("max_seconds"),
    )


def _high_water_marks(arrivals: DataFrame) -> DataFrame:
    """For each micro-batch, return the max event time (epoch seconds) of all earlier batches."""
    batches = arrivals.groupBy("slot").agg(F.max("newest").alias("newest"))
    series = Series.by_time([], ["slot"], DAY)
    return with_running_aggregates(
        batches, series, maxima={"mark": "newest"}, inclusive=False
    ).drop("newest")


def compute_watermark_drops(
    ticks: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    trigger_seconds: int = TRIGGER_SECONDS,
) -> DataFrame:
    """Count dropped ticks and affected bars per arrival day and watermark delay (in seconds)."""
    arrivals = (
        ticks.filter(F.col("event_time").isNotNull())
        .groupBy(
            floor_time("broker_ts", trigger_seconds).alias("slot"),
            floor_time("event_time", MINUTE).alias("minute"),
            "symbol",
        )
        .agg(
            F.count("*").alias("ticks"),
            F.max(F.unix_seconds("event_time")).alias("newest"),
        )
    )
    arrivals = materialize(arrivals, "arrivals")
    lateness = F.col("mark") - (F.unix_seconds("minute") + MINUTE)
    is_late = lateness >= min(delays)

    # Ticks that are on time for every delay get a null bar key and aggregate to one row per day.
    bars = (
        arrivals.join(_high_water_marks(arrivals), "slot")
        .groupBy(
            utc_date("slot").alias("arrival_day"),
            F.when(is_late, F.struct("minute", "symbol")).alias("late_bar"),
        )
        .agg(
            F.sum("ticks").alias("ticks"),
            F.array(
                *(F.sum(F.when(lateness >= d, F.col("ticks"))) for d in delays)
            ).alias("dropped"),
        )
    )
    delay_stats = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.sum("ticks").alias("ticks"),
            F.coalesce(F.sum(F.col("dropped")[index]), F.lit(0)).alias("dropped_ticks"),
            F.count(F.col("dropped")[index]).alias("bars_affected"),
        )
        for index, delay in enumerate(delays)
    ]
    daily_stats = bars.groupBy("arrival_day").agg(
        F.array(*delay_stats).alias("outcomes")
    )
    return daily_stats.select("arrival_day", F.inline("outcomes"))
