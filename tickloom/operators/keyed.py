"""Per-key operators: latest-row deduplication, skew-safe lookup joins and ID assignment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values per key; null keys form groups too.

    This uses an aggregate rather than a window, so each task keeps one candidate per key before the
    shuffle. Additional aggregates over each key's rows can be passed as keyword arguments.
    """
    payload_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *payload_cols)).alias("_latest"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    columns = [name if name in keys else f"_latest.{name}" for name in df.columns]
    return latest.select(*columns, *aggregates)


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def skew_safe_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    num_salts: int = 32,
) -> DataFrame:
    """Join to a lookup table with one row per key, without sending a hot key to a single task.

    A table within the broadcast threshold is broadcast. A larger one is replicated once per salt,
    and ``df`` is salted by the hash of ``spread_by``, a column that varies within a key. Unlike a
    random salt, the hash sends every row to the same partition when a task is retried.
    """
    if _fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(num_salts)))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_serial_ids(
    df: DataFrame, keys: Sequence[str], first_id: int, lanes: int = 4096
) -> DataFrame:
    """Add a unique ``id``, from ``first_id`` upward with gaps, to rows that are unique by ``keys``.

    Rows are hashed into ``lanes`` buckets, which are numbered in parallel with interleaved IDs. The
    IDs depend only on the set of keys, so they are deterministic across retries and replays.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(lanes))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
        - 1
    )
    return df.withColumn("id", row_index * lanes + bucket + first_id)
