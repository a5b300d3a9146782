"""Sector enrichment from the manually maintained symbol list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.keyed import skew_safe_lookup

UNKNOWN_SECTOR = "unknown"


def build_sector_lookup(symbol_list: DataFrame) -> DataFrame:
    """Return one row per symbol with the sector from its first list entry, which may be null."""
    return symbol_list.groupBy("symbol").agg(
        F.min_by("sector", "list_position").alias("sector")
    )


def with_sector(df: DataFrame, symbol_list: DataFrame) -> DataFrame:
    """Add ``sector`` without dropping or duplicating rows. Requires an ``event_time`` column."""
    joined = skew_safe_lookup(
        df, build_sector_lookup(symbol_list), ["symbol"], "event_time", how="left"
    )
    return joined.withColumn("sector", F.coalesce("sector", F.lit(UNKNOWN_SECTOR)))
