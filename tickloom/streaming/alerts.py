"""Price alerts that fire once per large move, then are suppressed until the symbol is re-armed.

The rule looks sequential, but only two kinds of tick affect the state: a move at or above the alert
threshold disarms a symbol, and one below the reset threshold (``calm_below``) re-arms it. An alert
is thus the first tick of a run of large moves, and runs can be detected in parallel. A per-key
state function would instead process a hot symbol's entire backlog in one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.feed.messages import (
    TICK_ORDER_COLUMNS,
    decode_messages,
    filter_keyed_ticks,
)
from tickloom.feed.quotes import LIVE_SOURCE
from tickloom.functions.clock import DAY
from tickloom.functions.numbers import is_finite
from tickloom.operators.keyed import latest_by, skew_safe_lookup
from tickloom.operators.series import (
    BURST_SECONDS,
    Series,
    with_running_aggregates,
    find_runs,
)
from tickloom.sinks.batch_log import append_batch, batch_folder_glob, read_batches
from tickloom.storage import cached
from tickloom.streaming.carried_state import BatchStateStore
from tickloom.streaming.runner import StreamSettings, run_stream

_ALERT_SCHEMA = "symbol STRING, alert_no BIGINT, event_time TIMESTAMP, price DOUBLE, change_pct DOUBLE"
_STATE_SCHEMA = (
    "symbol STRING, armed BOOLEAN, alerts BIGINT, "
    "place STRUCT<event_time: TIMESTAMP, msg_partition: INT, msg_offset: BIGINT>"
)


def start_price_alerts(
    messages: DataFrame,
    target: str,
    settings: StreamSettings,
    alert_at: float = 2.0,
    calm_below: float = 1.0,
) -> StreamingQuery:
    """Append an alert whenever an armed symbol's absolute live change reaches ``alert_at`` percent.

    Each batch is processed in event-time order. Alerts cannot be retracted, so a late tick is
    dropped if it precedes the last tick that armed or disarmed its symbol in an earlier batch.
    """
    settings.refuse_foreign_output(messages.sparkSession, batch_folder_glob(target))
    abs_change = F.abs("change_pct")
    signal_ticks_df = (
        filter_keyed_ticks(decode_messages(messages))
        .filter((F.col("source") == LIVE_SOURCE) & is_finite(abs_change))
        .filter((abs_change >= alert_at) | (abs_change < calm_below))
        .select(
            "symbol",
            *TICK_ORDER_COLUMNS,
            "price",
            "change_pct",
            (abs_change >= alert_at).alias("large")
        )
    )
    state_store = BatchStateStore(settings.checkpoint, _STATE_SCHEMA)

    def process_batch(ticks_df: DataFrame, batch_id: int) -> None:
        state_df = state_store.before(ticks_df.sparkSession, batch_id)
        with cached(_detect_tick_runs(state_df, ticks_df)) as runs_df:
            append_batch(_build_alerts(runs_df), target, batch_id)
            state_store.save(_compute_next_state(state_df, runs_df), batch_id)

    return run_stream(signal_ticks_df, process_batch, settings, "append")


def read_price_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Read all alerts emitted so far."""
    return read_batches(spark, target, _ALERT_SCHEMA).drop("batch_id")


def _tick_series() -> Series:
    return Series.by_time(["symbol"], TICK_ORDER_COLUMNS, BURST_SECONDS, DAY)


def _detect_tick_runs(state_df: DataFrame, ticks_df: DataFrame) -> DataFrame:
    """Group ticks newer than the state into large-move and reset runs; ``fires`` flags an alert."""
    new_ticks_df = (
        skew_safe_lookup(
            ticks_df.distinct(),
            state_df,
            ["symbol"],
            spread_by="msg_offset",
            how="left",
        )
        .filter(
            F.col("place").isNull() | (F.struct(*TICK_ORDER_COLUMNS) > F.col("place"))
        )
        .fillna({"armed": True, "alerts": 0})
    )
    runs_df = find_runs(
        new_ticks_df,
        _tick_series(),
        "large",
        ["price", "change_pct", "armed", "alerts"],
    )
    was_armed = ~F.col("opens_series") | F.col("first.armed")
    return runs_df.select(
        "symbol", "large", "first", "last", (F.col("large") & was_armed).alias("fires")
    )


def _build_alerts(runs_df: DataFrame) -> DataFrame:
    alerts_df = runs_df.filter("fires").select("symbol", "first.*")
    numbered_df = with_running_aggregates(
        alerts_df, _tick_series(), sums={"nth": F.lit(1)}
    )
    alert_no = (F.col("alerts") + F.col("nth")).alias("alert_no")
    return numbered_df.select("symbol", alert_no, "event_time", "price", "change_pct")


def _compute_next_state(state_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    updates_df = runs_df.select(
        "symbol",
        (~F.col("large")).alias("armed"),
        F.col("fires").cast("bigint").alias("alerts"),
        F.struct(
            *(F.col("last")[name].alias(name) for name in TICK_ORDER_COLUMNS)
        ).alias("place"),
    )
    merged_df = latest_by(
        state_df.unionByName(updates_df), ["symbol"], ["place"], total=F.sum("alerts")
    )
    return merged_df.withColumn("alerts", F.col("total")).drop("total")
