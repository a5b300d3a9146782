"""Exact order statistics for groups of any size.

Spark's exact ``percentile`` collects a group's values in one task. This module first counts each
distinct value and assigns it to a logarithmic bucket. The bucket totals identify which bucket
contains a target rank, and only that bucket's values are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.series import earlier

_BUCKETS_PER_DOUBLING = 32


def count_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return one row per group and distinct ``value``, with its frequency in ``copies``."""
    return df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("copies"))


def _log_bucket(value: Column) -> Column:
    """Map a finite value to a non-decreasing bucket index.

    The offset accounts for the smallest positive double, 2 ** -1074.
    """
    magnitude = F.floor((F.log2(F.abs(value)) + 1075) * _BUCKETS_PER_DOUBLING)
    return F.coalesce(F.when(value < 0, -magnitude).otherwise(magnitude), F.lit(0))


def _values_at_ranks(
    value_counts: DataFrame, keys: Sequence[str], first_rank: Column, last_rank: Column
) -> DataFrame:
    """Return the values in a rank range whose bounds are expressions of the group's ``size``.

    Each row includes the count and sum of the smaller values in its group.
    """
    frequency = F.col("copies")
    value_sum = F.col("mass")
    overlaps_ranks = (F.col("count_below") < last_rank) & (
        F.col("count_below") + frequency >= first_rank
    )
    bucketed = value_counts.withColumns(
        {"band": _log_bucket(F.col("value")), "mass": F.col("value") * frequency}
    )

    def sum_preceding(column: Column, window) -> Column:
        return F.coalesce(F.sum(column).over(earlier(window)), F.lit(0))

    bucket_window = Window.partitionBy(*keys).orderBy("band")
    target_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum(frequency).alias("copies"), F.sum(value_sum).alias("mass"))
        .withColumns(
            {
                "count_below": sum_preceding(frequency, bucket_window),
                "sum_below": sum_preceding(value_sum, bucket_window),
                "size": F.sum(frequency).over(Window.partitionBy(*keys)),
            }
        )
        .filter(overlaps_ranks)
        .drop("copies", "mass")
    )
    value_window = Window.partitionBy(*keys, "band").orderBy("value")
    return (
        bucketed.join(target_buckets, [*keys, "band"])
        .withColumns(
            {
                "count_below": F.col("count_below")
                + sum_preceding(frequency, value_window),
                "sum_below": F.col("sum_below")
                + sum_preceding(value_sum, value_window),
            }
        )
        .filter(overlaps_ranks)
    )


def exact_medians(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``size`` and ``median`` from the output of ``count_values``.

    Values must be finite and keys must be non-null.
    """
    median_rank = (F.col("size") + 1) / 2
    middle_values = _values_at_ranks(
        value_counts, keys, F.floor(median_rank), F.ceil(median_rank)
    )
    median = F.min("value") / 2 + F.max("value") / 2
    return middle_values.groupBy(*keys, "size").agg(median.alias("median"))


def summarize_lower_tails(
    value_counts: DataFrame, keys: Sequence[str], tail_divisor: int
) -> DataFrame:
    """Summarize the smallest ``ceil(size / tail_divisor)`` values per group of ``count_values``.

    Returns the group's ``size``, the tail's maximum as ``tail_edge`` and its mean as ``tail_mean``.
    """
    rank = F.ceil(F.col("size") / tail_divisor)
    cutoff = F.col("value")
    tail_sum = F.col("sum_below") + (rank - F.col("count_below")) * cutoff
    return _values_at_ranks(value_counts, keys, rank, rank).select(
        *keys,
        "size",
        cutoff.alias("tail_edge"),
        F.least(tail_sum / rank, cutoff).alias("tail_mean")
    )
