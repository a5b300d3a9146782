"""Risk metrics per symbol: realized volatility, maximum drawdown and tail risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.returns import bar_series, compute_minute_returns
from tickloom.functions.clock import utc_date
from tickloom.operators.keyed import skew_safe_lookup
from tickloom.operators.quantiles import count_values, summarize_lower_tails
from tickloom.operators.series import with_running_aggregates
from tickloom.storage import materialize


def compute_daily_volatility(bars: DataFrame) -> DataFrame:
    """Compute realized volatility and the largest absolute minute return per symbol and day."""
    by_day = compute_minute_returns(bars).groupBy(
        "symbol", utc_date("event_time").alias("trade_day")
    )
    return by_day.agg(
        F.count("*").alias("return_count"),
        F.sqrt(F.sum(F.col("log_return") ** 2)).alias("realized_volatility"),
        F.max(F.abs("log_return")).alias("largest_move"),
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and when the price first recovered to its peak."""
    bars = materialize(bars, "bars")
    price = F.col("price")
    event_time = F.col("event_time")
    drawdown = F.struct(
        (price / F.col("peak_price")).alias("remaining"),
        event_time.alias("trough_time"),
        price.alias("trough_price"),
        "peak_price",
    )
    troughs = (
        with_running_aggregates(bars, bar_series(), maxima={"peak_price": "price"})
        .groupBy("symbol")
        .agg(F.min(drawdown).alias("worst"))
        .select("symbol", "worst.*")
    )
    at_or_above_peak = skew_safe_lookup(
        bars, troughs, ["symbol"], spread_by="event_time"
    ).filter(price >= F.col("peak_price"))
    max_drawdowns = at_or_above_peak.groupBy(*troughs.columns).agg(
        F.min(event_time).alias("peak_time"),
        F.min(F.when(event_time > F.col("trough_time"), event_time)).alias(
            "recovered_at"
        ),
    )
    return max_drawdowns.select(
        "symbol",
        "peak_time",
        "peak_price",
        "trough_time",
        "trough_price",
        (1 - F.col("remaining")).alias("max_drawdown"),
        "recovered_at",
    )


def compute_tail_risk(bars: DataFrame, one_in_n: int = 20) -> DataFrame:
    """Compute one-minute historical VaR and expected shortfall at quantile ``1 / one_in_n``."""
    return_counts = count_values(
        compute_minute_returns(bars), ["symbol"], F.col("log_return")
    )
    tails = summarize_lower_tails(return_counts, ["symbol"], one_in_n).filter(
        F.col("size") >= one_in_n
    )
    return tails.select(
        "symbol",
        F.col("size").alias("return_count"),
        (0 - F.col("tail_edge")).alias("value_at_risk"),
        (0 - F.col("tail_mean")).alias("expected_shortfall"),
    )
