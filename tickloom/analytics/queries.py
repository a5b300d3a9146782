"""Predefined analytics queries over the metric table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import closes, comovement, indicators, market, risk
from tickloom.marts.revisions import get_daily_closes, get_final_bars
from tickloom.sources.tables import load


def _load_bars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return get_final_bars(load(spark, data_dir, "stock_metrics"), *columns)


def _load_closes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return get_daily_closes(load(spark, data_dir, "stock_metrics"), *columns)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger Bands at two standard deviations and flag breakouts."""
    return indicators.compute_bollinger_bands(_load_bars(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 5-bar/20-bar moving average crossovers and the gross return until the next one."""
    return indicators.find_crossovers(_load_bars(spark, data_dir))


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD over each symbol's full history."""
    return indicators.compute_macd(_load_bars(spark, data_dir))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index."""
    return indicators.compute_rsi(_load_bars(spark, data_dir))


def direction_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's streaks of consecutive up, down or flat daily closes."""
    return closes.find_streaks(_load_closes(spark, data_dir, "change_pct"))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes adjusted for subsequent splits."""
    return closes.adjust_for_splits(_load_closes(spark, data_dir, "previous_close"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realised volatility from one-minute returns."""
    return risk.compute_daily_volatility(_load_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery timestamp."""
    return risk.compute_max_drawdowns(_load_bars(spark, data_dir))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute value at risk and expected shortfall at 95% confidence."""
    return risk.compute_tail_risk(_load_bars(spark, data_dir))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market-cap-weighted index of all symbols with a base level of 1000."""
    return market.compute_chained_index(_load_bars(spark, data_dir, "market_cap"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta, alpha and R-squared against the rest of the market."""
    return market.compute_betas(_load_bars(spark, data_dir))


def similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five nearest peers by cosine similarity of minute returns."""
    return comovement.find_nearest_peers(_load_bars(spark, data_dir))


def sector_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of minute returns within each sector."""
    symbol_list = load(spark, data_dir, "symbol_list")
    return comovement.compute_sector_correlations(
        _load_bars(spark, data_dir), symbol_list
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols linked directly or transitively by highly correlated daily changes."""
    return comovement.find_correlation_clusters(
        _load_closes(spark, data_dir, "change_pct")
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the first principal component of minute returns."""
    return comovement.compute_factor_loadings(_load_bars(spark, data_dir))
