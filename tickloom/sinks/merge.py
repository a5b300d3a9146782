"""Crash-safe upserts into a plain partitioned Parquet table.

Spark overwrites a partition by deleting the old files and then moving the new ones in, so a failure
between the two steps would lose data. The merged partitions are therefore first saved to a
write-ahead journal inside the table, and the next merge starts by replaying it if it is complete
but unpublished. Concurrent writers to the same table are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom import storage
from tickloom.operators.keyed import latest_by
from tickloom.sinks.files import overwrite_table, replace_partitions
from tickloom.sources.tables import read_table, read_table_if_present


def collect_partition_values(df: DataFrame, partition: str) -> set[str | None]:
    """Collect the distinct values of the partition column as strings, one per output folder."""
    values_df = df.select(partition).distinct().select(F.col(partition).cast("string"))
    return {row[0] for row in values_df.collect()}


def build_partition_filter(partition: str, values: set[str | None]) -> Column:
    """Build a literal predicate that enables partition pruning. None matches the null partition."""
    in_values = F.col(partition).cast("string").isin(values - {None})
    return in_values | F.col(partition).isNull() if None in values else in_values


def open_for_merge(
    spark: SparkSession, path: str, schema: StructType, partition: str
) -> DataFrame:
    """Recover any interrupted rewrite from the journal, then read the table."""
    _publish_journal(spark, path, schema, partition)
    return read_table_if_present(spark, path, schema)


def rewrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Overwrite the partitions present in ``df``, writing to the journal first."""
    spark = df.sparkSession
    overwrite_table(df, _journal(path))
    storage.touch(spark, f"{_journal(path)}/_COMPLETE")
    _publish_journal(spark, path, df.schema, partition)


def _journal(path: str) -> str:
    return f"{path}/_journal/rows"


def _publish_journal(
    spark: SparkSession, path: str, schema: StructType, partition: str
) -> None:
    journal_path = _journal(path)
    published_marker = f"{journal_path}/_PUBLISHED"
    if storage.exists(spark, f"{journal_path}/_COMPLETE") and not storage.exists(
        spark, published_marker
    ):
        replace_partitions(read_table(spark, journal_path, schema), path, partition)
        storage.touch(spark, published_marker)


def upsert_latest(
    updates_df: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[str],
    partition: str,
) -> None:
    """Upsert rows, keeping the latest by ``order`` for each key. Key matching is null-safe.

    The keys must determine the partition column. Only partitions with incoming rows are read and
    rewritten. The upsert is idempotent, and the result does not depend on delivery order.
    """
    spark = updates_df.sparkSession
    if not storage.exists(spark, path):
        replace_partitions(latest_by(updates_df, keys, order), path, partition)
        return
    existing_df = open_for_merge(spark, path, updates_df.schema, partition)
    affected_partitions = collect_partition_values(updates_df, partition)
    if affected_partitions:
        combined_df = updates_df.unionByName(
            existing_df.filter(build_partition_filter(partition, affected_partitions))
        )
        rewrite_partitions(latest_by(combined_df, keys, order), path, partition)
