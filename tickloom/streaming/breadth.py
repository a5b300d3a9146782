"""Sector breadth per minute: the number of active symbols and tick counts by direction.

Streaming aggregations do not support exact distinct counts, and a set of symbols per sector could
grow without bound. One aggregation therefore tracks two kinds of row: running tick counts per
sector and window, and the batch in which each symbol first appeared in a window. Each batch adds
its newly seen symbols to the counts of the open windows, which are kept as state between batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.feed.bars import BAR_DURATION
from tickloom.feed.messages import decode_messages, filter_priced_ticks
from tickloom.functions.clock import MINUTE
from tickloom.functions.market import DIRECTIONS, change_direction
from tickloom.marts.sectors import with_sector
from tickloom.sinks.batch_log import (
    append_batch,
    batch_folder_glob,
    read_latest_records,
)
from tickloom.storage import cached
from tickloom.streaming.carried_state import BatchStateStore
from tickloom.streaming.runner import StreamSettings, run_stream

_KEY_COLUMNS = ("sector", "window_start")
_TICK_COUNT_COLUMNS = {f"{direction}_ticks": direction for direction in DIRECTIONS}
_SYMBOL_COUNTS_SCHEMA = "sector STRING, window_start TIMESTAMP, symbols BIGINT"
_BREADTH_SCHEMA = (
    f"{_SYMBOL_COUNTS_SCHEMA}, up_ticks BIGINT, down_ticks BIGINT, flat_ticks BIGINT"
)


def _compute_breadth_updates(ticks_df: DataFrame, symbol_list: DataFrame) -> DataFrame:
    """Emit, per batch, ``symbols`` = 1 for each new symbol and tick counts for updated windows."""
    tick_counts = (
        F.count_if(change_direction() == direction).alias(name)
        for name, direction in _TICK_COUNT_COLUMNS.items()
    )
    is_total = F.col("member").isNull()
    return (
        with_sector(ticks_df, symbol_list)
        .withColumn("member", F.explode(F.array("symbol", F.lit(None))))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(F.window("event_time", BAR_DURATION), "sector", "member")
        .agg(F.min("batch_time").alias("first_seen"), *tick_counts)
        .filter(is_total | (F.col("first_seen") == F.current_timestamp()))
        .select(
            "sector",
            F.col("window.start").alias("window_start"),
            (~is_total).cast("bigint").alias("symbols"),
            *(
                F.when(is_total, F.col(name)).alias(name)
                for name in _TICK_COUNT_COLUMNS
            ),
        )
    )


def _drop_closed_windows(
    windows_df: DataFrame, state_df: DataFrame, watermark: str | None
) -> DataFrame:
    """Drop the windows guaranteed to be closed by the watermark of previous batches."""
    max_window_start = (
        watermark and state_df.agg(F.max(F.unix_seconds("window_start"))).first()[0]
    )
    if max_window_start is None:
        return windows_df
    window_age = F.make_dt_interval(
        secs=max_window_start - (F.unix_seconds("window_start") + MINUTE)
    )
    return windows_df.filter(window_age < F.expr(f"INTERVAL {watermark}"))


def start_sector_breadth(
    messages: DataFrame, target: str, settings: StreamSettings, symbol_list: DataFrame
) -> StreamingQuery:
    """Start a stream that writes the current metrics of each sector and minute a batch updates."""
    settings.refuse_foreign_output(messages.sparkSession, batch_folder_glob(target))
    state_store = BatchStateStore(settings.checkpoint, _SYMBOL_COUNTS_SCHEMA)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        state_df = state_store.before(updates_df.sparkSession, batch_id)
        windows_df = (
            updates_df.unionByName(state_df, allowMissingColumns=True)
            .groupBy(*_KEY_COLUMNS)
            .agg(
                *(F.sum(name).alias(name) for name in ("symbols", *_TICK_COUNT_COLUMNS))
            )
        )
        with cached(windows_df):
            updated_windows_df = windows_df.filter(F.col("up_ticks").isNotNull())
            append_batch(updated_windows_df, target, batch_id)
            open_windows_df = _drop_closed_windows(
                windows_df, state_df, settings.watermark
            )
            state_store.save(open_windows_df.select(*state_df.columns), batch_id)

    ticks_df = settings.with_watermark(filter_priced_ticks(decode_messages(messages)))
    updates_df = settings.true_times(
        _compute_breadth_updates(ticks_df, symbol_list), "window_start"
    )
    return run_stream(updates_df, process_batch, settings)


def read_sector_breadth(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest breadth metrics for each sector and minute."""
    return read_latest_records(spark, target, _BREADTH_SCHEMA, _KEY_COLUMNS)
