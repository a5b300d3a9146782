"""The cap-weighted market index and per-symbol market betas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.returns import compute_plausible_returns
from tickloom.functions.clock import DAY
from tickloom.operators.series import Series, with_running_aggregates

# The floating-point error from subtracting a symbol's return from the total is far below this.
_CONSTANT_RETURN_RANGE = 1e-15


def compute_chained_index(bars: DataFrame, base_level: float = 1000.0) -> DataFrame:
    """Compute a chain-linked index of minute returns, weighted by the previous bar's ``market_cap``.

    Aggregating returns rather than prices avoids jumps when symbols enter or leave the index.
    """
    weight = F.col("previous_market_cap").cast("double")
    index_returns = (
        compute_plausible_returns(bars)
        .filter(weight > 0)
        .groupBy("event_time")
        .agg(
            F.count("*").alias("constituents"),
            (F.sum(weight * F.col("log_return")) / F.sum(weight)).alias("index_return"),
        )
    )
    cumulative_returns = with_running_aggregates(
        index_returns,
        Series.by_time([], ["event_time"], DAY),
        sums={"log_level": "index_return"},
    )
    level = F.exp("log_level") * base_level
    return cumulative_returns.select(
        "event_time", "constituents", level.alias("index_level")
    )


def compute_betas(bars: DataFrame, min_observations: int = 20) -> DataFrame:
    """Fit an OLS regression of each symbol's returns on the mean return of all other symbols.

    The leave-one-out mean is derived from the minute's total minus the symbol's own return, which
    avoids a pairwise join between symbols.
    """
    returns = compute_plausible_returns(bars).select(
        "symbol", "event_time", "log_return"
    )
    symbol_return = F.col("log_return")
    market_return = F.col("market_return")
    minute_totals = returns.groupBy("event_time").agg(
        F.sum(symbol_return).alias("total"), (F.count("*") - 1).alias("others")
    )
    market_varies = F.max(market_return) - F.min(market_return) > _CONSTANT_RETURN_RANGE
    beta = F.when(
        market_varies,
        F.covar_pop(symbol_return, market_return) / F.var_pop(market_return),
    )
    r_squared = F.when(
        F.min(symbol_return) < F.max(symbol_return),
        beta * F.covar_pop(symbol_return, market_return) / F.var_pop(symbol_return),
    )
    return (
        returns.join(minute_totals.filter(F.col("others") > 0), "event_time")
        .withColumn("market_return", (F.col("total") - symbol_return) / F.col("others"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            beta.alias("beta"),
            (F.avg(symbol_return) - beta * F.avg(market_return)).alias("alpha"),
            r_squared.alias("r_squared"),
        )
        .filter(F.col("observations") >= min_observations)
    )
