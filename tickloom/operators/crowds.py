"""Salting and row numbering to distribute hot keys whose rows may be exact duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.keyed import skew_safe_lookup
from tickloom.operators.series import Series, with_running_aggregates
from tickloom.storage import materialize

# Hot-key rows are numbered in blocks of at most 2 ** 20.
_BLOCK_BITS = 20


def lookup_salted_by_partition(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``skew_safe_lookup`` salted by partition ID, for keys whose rows may all be identical."""
    with_partition_id = df.withColumn("_partition", F.spark_partition_id())
    return skew_safe_lookup(with_partition_id, lookup_df, keys, "_partition", how).drop(
        "_partition"
    )


def number_hot_key_rows(
    df: DataFrame, keys: Sequence[str], output_col: str, weight: Column, max_weight: int
) -> DataFrame:
    """Add ``output_col``, a 1-based row number within each hot key and 0 for all other rows.

    A hot key is a non-null key with two or more rows whose total ``weight`` exceeds ``max_weight``.
    Only hot-key rows are materialized and shuffled. Materializing fixes their order, so row numbers
    are stable across plan branches and task retries.
    """
    is_hot_key = (F.count("*") > 1) & (F.sum(weight) > max_weight)
    flagged_keys = df.groupBy(*keys).agg(is_hot_key.alias("_is_crowd"))
    hot_keys = materialize(flagged_keys.filter("_is_crowd").select(*keys), "crowds")
    unnumbered = df.withColumn(output_col, F.lit(0).cast("bigint"))
    if hot_keys.isEmpty():
        return unnumbered
    hot_rows = lookup_salted_by_partition(df, hot_keys, keys, "left_semi")
    indexed = materialize(
        hot_rows.withColumn("_serial", F.monotonically_increasing_id()), "crowded"
    )
    series = Series(keys, ["_serial"], F.shiftright("_serial", _BLOCK_BITS))
    numbered = with_running_aggregates(
        indexed, series, sums={output_col: F.lit(1)}
    ).drop("_serial")
    return lookup_salted_by_partition(
        unnumbered, hot_keys, keys, "left_anti"
    ).unionByName(numbered)
