"""Read and write tick messages using a Kafka topic or a Parquet folder that emulates one.

Kafka access requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The lower 33 bits of monotonically_increasing_id() hold the row number within a partition.
_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class KafkaTopic:
    """Connection settings for a topic. ``options``, such as credentials, go to the connector."""

    servers: str
    topic: str = "market_data"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def consumer_options(self) -> dict[str, str]:
        """Return source options that start at the latest offset and tolerate data loss."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            **self.options,
        }

    def producer_options(self) -> dict[str, str]:
        """Return sink options that wait for all in-sync replicas and retry up to three times."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
            "kafka.retries": "3",
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Subscribe to the topic."""
        reader = spark.readStream.format("kafka").options(**self.consumer_options())
        return to_message_schema(reader.load())

    def send(self, messages: DataFrame) -> None:
        """Publish ``key`` and ``value`` rows from the executors with at-least-once delivery."""
        messages.write.format("kafka").options(**self.producer_options()).save()


def to_message_schema(kafka_df: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to match the message schema."""
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"),
    )


def append_to_folder(messages: DataFrame, path: str) -> None:
    """Append ``key`` and ``value`` rows to a Parquet folder that consumers can read like a topic.

    Each Spark partition acts as a topic partition. Offsets start at the current epoch time in
    nanoseconds, so they keep increasing across runs.
    """
    now = F.current_timestamp()
    offset = (
        F.unix_micros(now) * 1000 + F.monotonically_increasing_id() % _ROWS_PER_TASK
    )
    metadata_cols = {
        "offset": offset,
        "partition": F.spark_partition_id(),
        "timestamp": now,
    }
    to_message_schema(messages.withColumns(metadata_cols)).write.mode("append").parquet(
        path
    )
