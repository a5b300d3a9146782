"""Helpers for measuring shuffle skew as it would occur on tables too large to broadcast."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import temporary_setting


@contextmanager
def without_rescue(spark: SparkSession) -> Iterator[None]:
    """Use 32 shuffle partitions and disable AQE coalescing and automatic broadcast joins.

    These optimizations would otherwise hide skew on small tables.
    """
    with (
        temporary_setting(spark, "spark.sql.shuffle.partitions", "32"),
        temporary_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


def _find_shuffles(node) -> Iterator:
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleQueryStageExec":
        yield node
    if node_type.endswith("QueryStageExec"):
        yield from _find_shuffles(node.plan())
    for index in range(node.children().size()):
        yield from _find_shuffles(node.children().apply(index))


def _shuffle_partition_sizes(df: DataFrame) -> list[int]:
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    get_length = df.sparkSession._jvm.java.lang.reflect.Array.getLength
    shuffle_outputs = (
        stage.execute().glom().collect()
        for stage in _find_shuffles(plan.executedPlan())
    )
    return [
        get_length(partition)
        for partitions in shuffle_outputs
        for partition in partitions
    ]


def max_shuffle_partition_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the row count of the largest partition across its shuffles."""
    return max(_shuffle_partition_sizes(df))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of rows read from its shuffles."""
    return sum(_shuffle_partition_sizes(df))
