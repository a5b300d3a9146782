"""Predefined mart and dashboard queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.feed.queries import decode_ticks
from tickloom.marts import boards, charts, revisions
from tickloom.sources.tables import load


def _load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stock_metrics")


def revision_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in the daily mart caused by counting every revision."""
    return revisions.compute_revision_bias(_load_metrics(spark, data_dir))


def latest_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest price, direction and sector."""
    return boards.build_price_board(
        _load_metrics(spark, data_dir), load(spark, data_dir, "symbol_list")
    )


def quotes_asof_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each vendor quote to the price shown on the dashboard, with that price's age."""
    return boards.join_served_prices(
        load(spark, data_dir, "vendor_quotes"), _load_metrics(spark, data_dir)
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers."""
    return boards.rank_top_movers(_load_metrics(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count up, down and flat symbols per minute and compute the advance-decline line."""
    return boards.compute_market_breadth(_load_metrics(spark, data_dir))


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market-cap-weighted daily change for each sector and the full market."""
    return boards.compute_sector_changes(
        _load_metrics(spark, data_dir), load(spark, data_dir, "symbol_list")
    )


def tick_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 1-, 5- and 60-minute OHLC candles directly from ticks."""
    return charts.build_candles(decode_ticks(spark, data_dir))


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and monthly OHLC prices and growth per symbol."""
    return charts.build_period_candles(_load_metrics(spark, data_dir))


def filled_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free, forward-filled minute series per symbol and day."""
    return charts.forward_fill_minutes(_load_metrics(spark, data_dir))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily time-weighted average price (TWAP) from vendor quotes."""
    return charts.compute_daily_twap(load(spark, data_dir, "vendor_quotes"))
