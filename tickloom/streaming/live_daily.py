"""Daily summaries maintained incrementally from the stream of bar revisions.

A new revision retracts the previous one, even if that was the day's high, which a streaming
aggregation cannot handle. The latest revisions are therefore stored in a table partitioned by
hour. Each micro-batch rewrites and aggregates only the affected hours, and the daily summaries
are rolled up from the hourly ones.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import DAY, HOUR, period_index, utc_date
from tickloom.functions.market import is_valid_price
from tickloom.marts.metric_table import BAR_KEY
from tickloom.marts.revisions import REVISION_ORDER, has_bar_key
from tickloom.operators.keyed import latest_by
from tickloom.schemas import field_types
from tickloom.sinks.files import overwrite_table, replace_partitions
from tickloom.sinks.merge import (
    build_partition_filter,
    collect_partition_values,
    upsert_latest,
)
from tickloom.sources.tables import read_table, read_table_if_present
from tickloom.storage import cached
from tickloom.streaming.runner import Batch, StreamSettings, fan_out, run_stream

_SUMMARY_SCHEMA = (
    "symbol STRING, trade_day DATE, avg_price DOUBLE, high_price DOUBLE, low_price DOUBLE, "
    "last_price DOUBLE, total_volume BIGINT, bar_count BIGINT"
)


def _summarise_hours(latest_bars: DataFrame) -> DataFrame:
    """Aggregate bars by symbol and hour.

    An hour with no valid bars still produces a row, so that its stale summary is overwritten.
    """
    price, volume, event_time = (
        F.when(is_valid_price(), F.col(name))
        for name in ("price", "volume", "event_time")
    )
    return latest_bars.groupBy("symbol", "hour").agg(
        F.sum(price).alias("price_sum"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.max_by(price, event_time).alias("last_price"),
        F.sum(volume).alias("total_volume"),
        F.count(price).alias("bar_count"),
    )


def _summarise_days(hourly_df: DataFrame) -> DataFrame:
    trade_day = utc_date(F.timestamp_seconds(F.col("hour") * HOUR)).alias("trade_day")
    grouped = hourly_df.filter(F.col("bar_count") > 0).groupBy("symbol", trade_day)
    return grouped.agg(
        (F.sum("price_sum") / F.sum("bar_count")).alias("avg_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("last_price", "hour").alias("last_price"),
        F.sum("total_volume").alias("total_volume"),
        F.sum("bar_count").alias("bar_count"),
    )


def _overwrite_day_partitions(summaries: DataFrame, path: str, days: set[str]) -> None:
    """Overwrite the given days' partitions, emptying those that no longer have a valid bar."""
    with cached(summaries):
        replace_partitions(summaries, path, "trade_day")
        for day in days - collect_partition_values(summaries, "trade_day"):
            overwrite_table(
                summaries.drop("trade_day").limit(0), f"{path}/trade_day={day}"
            )


def start_live_daily(
    metrics: DataFrame, root: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that maintains the ``bars``, ``hourly`` and ``daily`` tables under ``root``.

    No watermark is applied, so revisions are never dropped as late.
    """
    spark = metrics.sparkSession

    def update_tables(batch: Batch) -> None:
        affected_hours = collect_partition_values(batch.rows, "hour")
        upsert_latest(batch.rows, f"{root}/bars", BAR_KEY, REVISION_ORDER, "hour")
        latest_bars = read_table(spark, f"{root}/bars", batch.rows.schema)
        hourly_df = _summarise_hours(
            latest_bars.filter(build_partition_filter("hour", affected_hours))
        )
        replace_partitions(hourly_df, f"{root}/hourly", "hour")

        epoch_days = {int(hour) * HOUR // DAY for hour in affected_hours}
        all_hourly_df = read_table(spark, f"{root}/hourly", hourly_df.schema)
        daily_df = _summarise_days(
            all_hourly_df.filter(F.floor(F.col("hour") * HOUR / DAY).isin(epoch_days))
        )
        affected_dates = {
            str(date(1970, 1, 1) + timedelta(days=day)) for day in epoch_days
        }
        _overwrite_day_partitions(daily_df, f"{root}/daily", affected_dates)

    def write_batch(revisions: DataFrame, batch_id: int) -> None:
        fan_out(update_tables)(latest_by(revisions, BAR_KEY, REVISION_ORDER), batch_id)

    hour = period_index("event_time", HOUR).alias("hour")
    projected_df = metrics.filter(has_bar_key()).select(
        *BAR_KEY, *REVISION_ORDER, "price", "volume", hour
    )
    return run_stream(projected_df, write_batch, settings, "append")


def read_live_daily(spark: SparkSession, root: str) -> DataFrame:
    """Read the current summary for each symbol and day that has a valid bar."""
    return read_table_if_present(spark, f"{root}/daily", _SUMMARY_SCHEMA).select(
        *field_types(_SUMMARY_SCHEMA)
    )
