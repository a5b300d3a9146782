"""An as-of join without range conditions."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR, WEEK, period_index
from tickloom.operators.crowds import lookup_salted_by_partition, number_hot_key_rows
from tickloom.operators.series import (
    BURST_SECONDS,
    Series,
    with_running_aggregates,
    so_far,
)
from tickloom.storage import materialize


def asof_join(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    row_time: str,
    known_at: str,
    fact: Column,
    name: str,
    block_seconds: int = BURST_SECONDS,
    lane_rows: int = 100_000,
) -> DataFrame:
    """Join each row to the maximum ``fact`` for its key known at or before its timestamp.

    ``fact`` is usually a struct whose leading fields define its ordering. Lookback is unbounded,
    and unmatched rows get null. Rows and facts are unioned into one timeline, where each key and
    hour is seeded with the maximum fact from all earlier hours. A running maximum within the hour
    then matches its rows in a single shuffle. An hour with more than ``lane_rows`` entries is too
    large for one task and is split into blocks of ``block_seconds``.
    """
    hour_keys = [*keys, "_hour"]
    has_keys_and_time = reduce(and_, map(F.isnotnull, [*keys, row_time]))
    fact_marker = F.lit(False).alias("_asked")
    fact_rows = facts.select(
        *keys, F.col(known_at).alias(row_time), fact_marker, fact.alias(name)
    )
    timeline = (
        df.withColumn("_asked", F.lit(True))
        .unionByName(fact_rows.filter(has_keys_and_time), allowMissingColumns=True)
        .withColumn("_hour", period_index(row_time, HOUR))
    )
    hourly_stats = materialize(
        timeline.filter(has_keys_and_time)
        .groupBy(*hour_keys)
        .agg(
            F.count("*").alias("_size"),
            F.min(row_time).alias(row_time),
            F.max(name).alias(name),
        ),
        "hours",
    )
    hourly_series = Series.by_time(keys, [row_time], WEEK)
    seed_rows = with_running_aggregates(
        hourly_stats, hourly_series, maxima={name: name}, inclusive=False
    )
    seed_rows = seed_rows.select(*hour_keys, row_time, fact_marker, name)
    timeline = timeline.unionByName(seed_rows, allowMissingColumns=True)

    skewed, unskewed = _split_by_hours(
        timeline, hourly_stats.filter(F.col("_size") > lane_rows).select(*hour_keys)
    )
    running_max = F.max(name).over(
        so_far(Window.partitionBy(*hour_keys).orderBy(row_time, "_asked"))
    )
    return (
        _match_in_blocks(skewed, hour_keys, row_time, name, block_seconds, lane_rows)
        .unionByName(unskewed.withColumn(name, running_max).filter("_asked"))
        .drop("_hour", "_asked")
    )


def _split_by_hours(
    timeline: DataFrame, hours: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the timeline into entries inside and outside the given hours."""
    hours = materialize(hours, "busy-hours")
    if hours.isEmpty():
        return timeline.limit(0), timeline
    return (
        lookup_salted_by_partition(timeline, hours, hours.columns, "left_semi"),
        lookup_salted_by_partition(timeline, hours, hours.columns, "left_anti"),
    )


def _match_in_blocks(
    timeline: DataFrame,
    keys: Sequence[str],
    row_time: str,
    name: str,
    block_seconds: int,
    lane_rows: int,
) -> DataFrame:
    """Match the timeline's left-side rows to their facts, even under heavy timestamp skew.

    Each side is aggregated to one entry per key and timestamp, a running maximum resolves each
    timestamp once, and an equi-join attaches the matches to the rows. A timestamp with more than
    ``lane_rows`` rows is salted into buckets of that size so that the join can distribute it.
    """
    join_keys = [*keys, row_time]
    left_rows = number_hot_key_rows(
        timeline.filter("_asked").drop(name), join_keys, "_lane", F.lit(1), lane_rows
    )
    left_rows = left_rows.withColumn("_lane", F.ceil(F.col("_lane") / lane_rows))
    per_timestamp = (
        left_rows.unionByName(
            timeline.filter(~F.col("_asked")), allowMissingColumns=True
        )
        .groupBy(row_time, *keys, "_asked", "_lane")
        .agg(F.max(name).alias(name))
    )
    series = Series.by_time(keys, [row_time, "_asked", "_lane"], block_seconds)
    matches = (
        with_running_aggregates(per_timestamp, series, maxima={name: name})
        .filter("_asked")
        .drop("_asked")
    )
    return left_rows.join(matches, [*join_keys, "_lane"], "left").drop("_lane")
