"""Deduplicate the revision log to one row per bar.

The consumer writes a new revision of a minute bar each time more of its ticks arrive. Metrics that
should count each minute once build on this module.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.functions.market import is_valid_price
from tickloom.functions.numbers import is_finite
from tickloom.marts.metric_table import BAR_KEY
from tickloom.operators.keyed import latest_by

REVISION_ORDER = ("processed_at", "id")


def has_bar_key() -> Column:
    """Return whether both the symbol and the event time are non-null."""
    return F.col("symbol").isNotNull() & F.col("event_time").isNotNull()


def get_latest_revisions(metrics: DataFrame) -> DataFrame:
    """Return the latest row per symbol and event time, valid or not; null keys compare equal."""
    return latest_by(metrics, BAR_KEY, REVISION_ORDER)


def get_final_bars(metrics: DataFrame, *columns: str) -> DataFrame:
    """Return ``symbol``, ``event_time``, ``price`` and ``columns`` from each bar's latest revision.

    Bars whose latest price is invalid are dropped, with no fallback to an older revision.
    """
    revisions = metrics.filter(has_bar_key()).select(
        *BAR_KEY, *REVISION_ORDER, "price", *columns
    )
    valid_bars = get_latest_revisions(revisions).filter(is_valid_price())
    return valid_bars.select("symbol", "event_time", "price", *columns)


def get_daily_closes(metrics: DataFrame, *columns: str) -> DataFrame:
    """Return the last final bar per symbol and ``trade_day``."""
    bars = get_final_bars(metrics, *columns).withColumn(
        "trade_day", utc_date("event_time")
    )
    return latest_by(bars, ["symbol", "trade_day"], ["event_time"])


def compute_revision_bias(metrics: DataFrame) -> DataFrame:
    """Compare daily aggregates over all revisions with those over deduplicated bars."""
    revisions = metrics.filter(has_bar_key() & is_finite("price"))
    bars = latest_by(
        revisions.select(*BAR_KEY, *REVISION_ORDER, "price", "volume"),
        BAR_KEY,
        REVISION_ORDER,
        all_rows=F.count("*"),
        all_prices=F.sum("price"),
        all_volume=F.sum("volume"),
    )
    return bars.groupBy("symbol", utc_date("event_time").alias("trade_day")).agg(
        F.sum("all_rows").alias("revisions"),
        F.count("*").alias("bars"),
        (F.sum("all_prices") / F.sum("all_rows")).alias("avg_price_all"),
        F.avg("price").alias("avg_price_newest"),
        F.sum("all_volume").alias("volume_all"),
        F.sum("volume").alias("volume_newest"),
        F.try_divide(F.sum("all_volume"), F.sum("volume")).alias("volume_inflation"),
    )
