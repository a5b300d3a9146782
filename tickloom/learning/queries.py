"""Predefined queries that fit and apply models to a data directory.

These models last only as long as the application. Use ``train`` and ``score`` for persisted models.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.feed.queries import decode_ticks
from tickloom.learning import (
    anomalies,
    fallback_ticks,
    garch,
    next_move,
    regimes,
    segments,
    volatility,
)
from tickloom.marts.revisions import get_final_bars
from tickloom.sources.tables import load
from tickloom.storage import create_scratch_dir


def _load_bars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return get_final_bars(load(spark, data_dir, "stock_metrics"), *columns)


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) per symbol and forecast the next minute's volatility."""
    return garch.fit_garch(_load_bars(spark, data_dir))


def symbol_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five segments by median price, absolute daily change and volume."""
    bars = _load_bars(spark, data_dir, "change_pct", "volume")
    return segments.segment_symbols(bars, create_scratch_dir(spark, "segments"))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid bar against its symbol's baseline and report the suspect column."""
    bars = _load_bars(
        spark, data_dir, "previous_close", "change_pct", "volume", "market_cap"
    )
    return anomalies.find_anomalies(bars, create_scratch_dir(spark, "anomalies"))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each minute as calm or turbulent."""
    return regimes.find_regimes(
        _load_bars(spark, data_dir), create_scratch_dir(spark, "regimes")
    )
