"""Duplicate detection for the metric table: replayed batches and symbol spelling variants."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.clock import seconds_between
from tickloom.operators.keyed import latest_by
from tickloom.storage import materialize

# Each visible ASCII character has a Unicode full-width form at a fixed code point offset.
_ASCII = string.ascii_letters + string.digits + string.punctuation
_FULL_WIDTH = "".join(chr(ord(character) + 0xFEE0) for character in _ASCII)


def find_replayed_batches(
    metrics: DataFrame, min_share: float = 0.5, min_certain_rows: int = 3
) -> DataFrame:
    """Find batches that mostly duplicate the rows of a single earlier batch under new IDs.

    This happens when a consumer crashes between its insert and its commit, and the daily mart then
    double-counts the rows. Each row is matched to the last batch that contained it, so a few
    corrupt rows do not hide a replay. ``repeated_share`` is relative to the larger of the two
    batches. One or two rows can match by chance, so ``is_certain`` requires at least
    ``min_certain_rows`` duplicates.
    """
    # xxhash64 skips nulls, so include a null indicator for each field.
    content_hash = F.xxhash64(
        *schemas.EXPORT_COLUMNS, *map(F.isnull, schemas.EXPORT_COLUMNS)
    )
    row_counts = metrics.groupBy(
        "event_time", content_hash.alias("content"), "processed_at"
    ).count()
    row_counts = materialize(row_counts, "row-copies")
    batch_sizes = row_counts.groupBy("processed_at").agg(
        F.sum("count").alias("row_count")
    )

    window = Window.partitionBy("event_time", "content").orderBy("processed_at")
    matches = row_counts.select(
        "processed_at",
        F.lag("processed_at").over(window).alias("first_written_at"),
        F.least("count", F.lag("count").over(window)).alias("repeats"),
    )
    batch_pairs = (
        matches.groupBy("processed_at", "first_written_at")
        .agg(F.sum("repeats").alias("repeated_rows"))
        .join(batch_sizes.toDF("first_written_at", "first_count"), "first_written_at")
        .join(batch_sizes, "processed_at")
    )
    repeated_share = F.col("repeated_rows") / F.greatest("row_count", "first_count")
    replays = batch_pairs.filter(repeated_share >= min_share).select(
        "processed_at",
        "first_written_at",
        "row_count",
        "repeated_rows",
        repeated_share.alias("repeated_share"),
        seconds_between("first_written_at", "processed_at").alias("gap_seconds"),
        (F.col("repeated_rows") >= min_certain_rows).alias("is_certain"),
    )
    return latest_by(replays, ["processed_at"], ["repeated_rows", "first_written_at"])


def normalize_symbol(symbol: Column | str) -> Column:
    """Convert full-width characters to ASCII, then trim and uppercase the symbol."""
    return F.upper(F.trim(F.translate(symbol, _FULL_WIDTH, _ASCII)))


def find_unlisted_symbols(metrics: DataFrame, symbol_list: DataFrame) -> DataFrame:
    """Find unlisted symbols and the ``listed_symbol`` each matches after normalization, if any.

    Symbols are compared bytewise everywhere else, so every misspelling splits a symbol's history.
    """
    symbol_stats = (
        metrics.filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("metric_rows"),
            F.min("processed_at").alias("first_seen"),
            F.max("processed_at").alias("last_seen"),
        )
    )
    normalized_symbol = normalize_symbol("symbol").alias("spelling")
    listed = symbol_list.groupBy(normalized_symbol).agg(
        F.min("symbol").alias("listed_symbol")
    )
    return (
        symbol_stats.join(symbol_list, "symbol", "left_anti")
        .select("*", normalized_symbol)
        .join(listed, "spelling", "left")
        .select("symbol", "listed_symbol", *symbol_stats.columns[1:])
    )
