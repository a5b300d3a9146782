"""Daily close analytics. One row per symbol per day is small enough for a per-symbol window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.market import change_direction, is_valid_price
from tickloom.operators.series import earlier, so_far


def find_streaks(closes: DataFrame) -> DataFrame:
    """Find streaks of consecutive closes in the same direction. Missing days do not end a streak."""
    window = Window.partitionBy("symbol").orderBy("trade_day")
    direction_changed = ~F.col("direction").eqNullSafe(F.lag("direction").over(window))
    return (
        closes.withColumn("direction", change_direction())
        .withColumns(
            {
                "turned": direction_changed,
                "is_last": F.lead("trade_day").over(window).isNull(),
            }
        )
        .withColumn("streak", F.count_if("turned").over(so_far(window)))
        .groupBy("symbol", "streak", "direction")
        .agg(
            F.min("trade_day").alias("first_day"),
            F.max("trade_day").alias("last_day"),
            F.count("*").alias("streak_days"),
            F.bool_or("is_last").alias("is_current"),
        )
        .drop("streak")
    )


def adjust_for_splits(
    closes: DataFrame, log_ratio_threshold: float = 0.25
) -> DataFrame:
    """Back-adjust closes for splits, detected where the vendor's previous close diverges from ours."""
    symbol_window = Window.partitionBy("symbol")
    ratio = F.col("previous_close") / F.lag("price").over(
        symbol_window.orderBy("trade_day")
    )
    is_split = is_valid_price("previous_close") & (
        F.abs(F.log(ratio)) > log_ratio_threshold
    )
    later_days_window = earlier(symbol_window.orderBy(F.desc("trade_day")))
    adjustment_factor = F.coalesce(
        F.product("break_ratio").over(later_days_window), F.lit(1.0)
    )
    return closes.withColumn("break_ratio", F.when(is_split, ratio)).select(
        "symbol",
        "trade_day",
        F.col("price").alias("close_price"),
        "break_ratio",
        (F.col("price") * adjustment_factor).alias("adjusted_close"),
    )
