"""Validate vendor quotes and normalize them to ticks. Invalid quotes are rejected, not imputed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import iso_timestamp
from tickloom.functions.market import PRICE_PLACES, change_pct
from tickloom.functions.numbers import fits_bigint, int_or_zero, is_finite, round_to

LIVE_SOURCE = "live"
FALLBACK_SOURCE = "simulated"

_HALF_CENT = 0.005


def reject_reason() -> Column:
    """Return the reason for a quote's first validation failure, or null if the quote is valid."""
    price = F.col("last_price")
    previous_close = F.col("previous_close")
    return (
        F.when(price.isNull() | previous_close.isNull(), "missing_price")
        .when(~is_finite(price) | ~is_finite(previous_close), "non_finite_price")
        .when(F.abs(previous_close) < _HALF_CENT, "zero_previous_close")
        .when(~fits_bigint(F.col("three_month_average_volume")), "bad_volume")
        .when(~fits_bigint(F.col("market_cap")), "bad_market_cap")
    )


def split_quotes(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split quotes into ``(accepted, rejected)``, adding ``reject_reason`` to rejected rows."""
    reason = reject_reason()
    key_cols = ("symbol", "observed_at")
    columns = (*key_cols, *(name for name in quotes.columns if name not in key_cols))
    rejected = quotes.filter(reason.isNotNull()).select(
        *columns, reason.alias("reject_reason")
    )
    return quotes.filter(reason.isNull()), rejected


def normalize_quotes(accepted_quotes: DataFrame) -> DataFrame:
    """Convert accepted quotes to ticks, computing ``change_pct`` from the rounded prices."""
    rounded = accepted_quotes.withColumns(
        {
            "price": round_to("last_price", PRICE_PLACES),
            "previous_close": round_to("previous_close", PRICE_PLACES),
        }
    )
    return rounded.select(
        "symbol",
        "price",
        "previous_close",
        change_pct(F.col("price"), F.col("previous_close")).alias("change_pct"),
        int_or_zero(F.col("three_month_average_volume")).alias("volume"),
        int_or_zero(F.col("market_cap")).alias("market_cap"),
        iso_timestamp("observed_at").alias("timestamp"),
        F.lit(LIVE_SOURCE).alias("source"),
    )
