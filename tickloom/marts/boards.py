"""Market overview tables for dashboard panels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY, seconds_between
from tickloom.functions.market import (
    DIRECTIONS,
    change_direction,
    change_pct_or_zero,
    is_valid_price,
)
from tickloom.functions.numbers import is_finite
from tickloom.marts.revisions import (
    REVISION_ORDER,
    get_daily_closes,
    get_final_bars,
    has_bar_key,
)
from tickloom.marts.sectors import with_sector
from tickloom.operators.asof import asof_join
from tickloom.operators.keyed import latest_by
from tickloom.operators.series import Series, with_running_aggregates

# Order by event time first so a late revision of an older minute is never served over a newer one.
SERVING_ORDER = ("event_time", *REVISION_ORDER)


def build_price_board(metrics: DataFrame, symbol_list: DataFrame) -> DataFrame:
    """Return each symbol's latest price, direction and sector."""
    display_columns = ("price", "change_pct", "volume", "market_cap")
    priced_bars = metrics.filter(has_bar_key() & F.col("price").isNotNull())
    latest_bars = latest_by(
        priced_bars.select("symbol", *SERVING_ORDER, *display_columns),
        ["symbol"],
        SERVING_ORDER,
    )
    return with_sector(latest_bars, symbol_list).select(
        "symbol",
        "sector",
        *display_columns,
        "event_time",
        change_direction().alias("direction"),
    )


def join_served_prices(quotes: DataFrame, metrics: DataFrame) -> DataFrame:
    """As-of join each quote to the valid price being served when it was observed."""
    joined = asof_join(
        quotes.filter(is_finite("last_price")).select(
            "symbol", "observed_at", "last_price"
        ),
        metrics.filter(has_bar_key() & is_valid_price()),
        keys=["symbol"],
        row_time="observed_at",
        known_at="processed_at",
        fact=F.struct(*SERVING_ORDER, "price"),
        name="served",
    )
    return joined.select(
        "symbol",
        "observed_at",
        "last_price",
        F.col("served.id").alias("served_id"),
        F.col("served.price").alias("served_price"),
        F.col("served.event_time").alias("served_minute"),
        seconds_between("served.processed_at", "observed_at").alias("age_seconds"),
    )


def rank_top_movers(metrics: DataFrame, places: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers at the close.

    Spark applies the rank limit inside every task, so only a few rows per day are shuffled.
    """
    change_pct = F.col("change_pct")
    rank_window = Window.partitionBy("trade_day", "side").orderBy(
        F.abs(change_pct).desc(), "symbol"
    )
    return (
        get_daily_closes(metrics, "change_pct")
        .filter(is_finite(change_pct) & (change_pct != 0))
        .withColumn("side", F.when(change_pct > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "trade_day",
            "side",
            "place",
            "symbol",
            F.col("price").alias("close_price"),
            change_pct,
        )
    )


def compute_market_breadth(metrics: DataFrame) -> DataFrame:
    """Count up, down and flat symbols per minute and compute the advance-decline line."""
    minute_counts = (
        get_final_bars(metrics, "change_pct")
        .groupBy("event_time")
        .agg(
            *(
                F.count_if(change_direction() == direction).alias(f"{direction}_count")
                for direction in DIRECTIONS
            )
        )
    )
    net_advances = F.col("up_count") - F.col("down_count")
    series = Series.by_time([], ["event_time"], DAY)
    return with_running_aggregates(
        minute_counts, series, sums={"advance_decline_line": net_advances}
    )


def compute_sector_changes(metrics: DataFrame, symbol_list: DataFrame) -> DataFrame:
    """Compute the market-cap-weighted daily change per sector; a null sector is the full market."""
    change_pct = change_pct_or_zero()
    market_cap = F.col("market_cap").cast("double")
    closes = get_daily_closes(metrics, "change_pct", "market_cap").filter(
        (market_cap > 0) & is_finite(change_pct)
    )
    return (
        with_sector(closes, symbol_list)
        .groupingSets([["trade_day", "sector"], ["trade_day"]], "trade_day", "sector")
        .agg(
            F.count("*").alias("symbols"),
            F.sum(market_cap).alias("total_market_cap"),
            (F.sum(change_pct * market_cap) / F.sum(market_cap)).alias(
                "weighted_change_pct"
            ),
            F.min(F.struct(-change_pct, "symbol"))["symbol"].alias("leader"),
        )
    )
