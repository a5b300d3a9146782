"""Windowed streaming metrics. Each micro-batch writes the current values of its updated windows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.feed.bars import BAR_DURATION, flatten_window
from tickloom.feed.messages import decode_messages, filter_priced_ticks
from tickloom.functions.market import is_valid_price
from tickloom.quality.rules import (
    bad_price,
    negative_volume,
    null_symbol,
    status,
    violations,
)
from tickloom.schemas import field_types
from tickloom.sinks.batch_log import read_latest_records
from tickloom.streaming.runner import StreamSettings, run_to_log


def _aggregate_sliding_prices(
    ticks: DataFrame,
    settings: StreamSettings,
    length: str = "5 minutes",
    step: str = BAR_DURATION,
) -> DataFrame:
    """Compute the average, high and low price per symbol over sliding windows."""
    return (
        settings.with_watermark(filter_priced_ticks(ticks))
        .groupBy(F.window("event_time", length, step), "symbol")
        .agg(
            F.avg("price").alias("avg_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.count("*").alias("ticks"),
        )
    )


def _aggregate_feed_crosscheck(
    ticks: DataFrame,
    settings: StreamSettings,
    quotes: DataFrame,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compare average quote and tick prices for each symbol and minute present in both feeds.

    The feeds are unioned into one aggregation, which holds each minute in state until the other
    feed arrives. A stream-stream join would buffer every row and pair each quote with each tick.
    """
    quote_prices = quotes.filter(is_valid_price("last_price")).select(
        "symbol", F.col("observed_at").alias("event_time"), "last_price"
    )
    tick_prices = filter_priced_ticks(ticks).select("symbol", "event_time", "price")
    minute_stats = (
        settings.with_watermark(quote_prices)
        .unionByName(settings.with_watermark(tick_prices), allowMissingColumns=True)
        .groupBy(F.window("event_time", BAR_DURATION), "symbol")
        .agg(
            F.count("last_price").alias("quotes"),
            F.count("price").alias("ticks"),
            F.avg("last_price").alias("quote_price"),
            F.avg("price").alias("tick_price"),
        )
    )
    abs_log_ratio = F.abs(F.log(F.col("tick_price") / F.col("quote_price")))
    matched_df = minute_stats.filter((F.col("quotes") > 0) & (F.col("ticks") > 0))
    return matched_df.withColumn("diverges", abs_log_ratio > tolerance)


def _aggregate_message_quality(
    ticks: DataFrame, settings: StreamSettings, length: str = "5 minutes"
) -> DataFrame:
    """Count data quality violations per window of broker time.

    A failing window is reported but does not stop the query.
    """
    has_event_time = F.col("event_time").isNotNull()
    violation_conditions = {
        "unusable": ~has_event_time,
        "null_symbols": has_event_time & null_symbol(),
        "bad_prices": has_event_time & bad_price(),
        "negative_volumes": has_event_time & negative_volume(),
    }
    return (
        settings.with_watermark(ticks, "broker_ts")
        .groupBy(F.window("broker_ts", length))
        .agg(
            F.count("*").alias("messages"),
            *(
                violations(condition).alias(name)
                for name, condition in violation_conditions.items()
            ),
        )
        .withColumn("status", status(F.greatest(*violation_conditions) == 0))
    )


@dataclass(frozen=True)
class Monitor:
    """A windowed aggregation and its output schema."""

    aggregate: Callable[..., DataFrame]
    keys: str
    figures: str

    @property
    def schema(self) -> str:
        """The output schema as a DDL string."""
        return f"{self.keys}, {self.figures}"

    def start(
        self, messages: DataFrame, target: str, settings: StreamSettings, **kwargs
    ) -> StreamingQuery:
        """Start the query, forwarding extra inputs and options in ``kwargs`` to ``aggregate``."""
        windowed_df = flatten_window(
            self.aggregate(decode_messages(messages), settings, **kwargs)
        )
        output_df = settings.true_times(windowed_df).select(*field_types(self.schema))
        return run_to_log(output_df, target, settings)

    def read(self, spark: SparkSession, target: str) -> DataFrame:
        """Read the latest values for each window written so far."""
        return read_latest_records(
            spark, target, self.schema, list(field_types(self.keys))
        )


SLIDING_PRICES = Monitor(
    _aggregate_sliding_prices,
    keys="symbol STRING, window_start TIMESTAMP, window_end TIMESTAMP",
    figures="avg_price DOUBLE, high_price DOUBLE, low_price DOUBLE, ticks BIGINT",
)
FEED_CROSSCHECK = Monitor(
    _aggregate_feed_crosscheck,
    keys="symbol STRING, window_start TIMESTAMP",
    figures="quotes BIGINT, ticks BIGINT, quote_price DOUBLE, tick_price DOUBLE, diverges BOOLEAN",
)
MESSAGE_QUALITY = Monitor(
    _aggregate_message_quality,
    keys="window_start TIMESTAMP",
    figures=(
        "messages BIGINT, unusable BIGINT, null_symbols BIGINT, bad_prices BIGINT, "
        "negative_volumes BIGINT, status STRING"
    ),
)
