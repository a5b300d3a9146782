"""Streaming producer that publishes vendor quotes as tick messages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.plans.publishing import publish
from tickloom.sources.kafka import KafkaTopic
from tickloom.streaming.runner import StreamSettings, run_stream


def start_publishing(
    quotes: DataFrame,
    target: KafkaTopic | str,
    settings: StreamSettings,
    quarantine: str,
) -> StreamingQuery:
    """Start a query that publishes each micro-batch of quotes and quarantines invalid quotes.

    Writes to a topic cannot be rolled back, so delivery is at-least-once: a batch replayed after
    a crash is sent again. ``start_distinct_ticks`` deduplicates these messages downstream.
    """

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        publish(batch_df, target, quarantine)

    return run_stream(quotes, publish_batch, settings, "append")
