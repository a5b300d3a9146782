"""A Parquet table with one partition per micro-batch.

A batch writes only its own rows, regardless of table size, and a replayed batch overwrites its own
partition. When batches update earlier rows, readers keep the row from the latest batch per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import storage
from tickloom.operators.keyed import latest_by
from tickloom.sinks.compaction import BatchFolders
from tickloom.sinks.files import partition_overwrite_writer


def batch_folder_glob(path: str) -> str:
    """Return a glob that matches a log's batch folders and its ``_compacted`` folder."""
    return f"{path}/{{batch_id=*,_compacted}}"


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its partition. An empty batch adds no files."""
    writer = partition_overwrite_writer(
        df.withColumn("batch_id", F.lit(batch_id)), path
    )
    writer.partitionBy("batch_id").save(format="parquet")


def open_log(spark: SparkSession, path: str) -> BatchFolders:
    """Open a log, inferring the schema from its files. It must contain at least one batch."""
    has_batch_folders = storage.count_matches(spark, f"{path}/batch_id=*")
    stored_df = spark.read.parquet(
        path if has_batch_folders else f"{path}/_compacted/rows"
    )
    payload_df = stored_df.drop("batch_id", "partition_date", "run")
    return BatchFolders(spark, path, f"{payload_df.schema.toDDL()}, batch_id BIGINT")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all rows with their ``batch_id``, from both compacted and uncompacted batches."""
    return (
        BatchFolders(spark, path, f"{schema}, batch_id BIGINT").read().drop("compacted")
    )


def read_latest_records(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str]
) -> DataFrame:
    """Read the latest row per key. Keys must be unique within each batch."""
    df = read_batches(spark, path, schema)
    has_compacted_data = storage.exists(spark, f"{path}/_compacted")
    if has_compacted_data or storage.count_matches(spark, batch_folder_glob(path)) > 1:
        df = latest_by(df, keys, ["batch_id"])
    return df.drop("batch_id")
