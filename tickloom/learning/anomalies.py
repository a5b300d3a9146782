"""Detect anomalous bars that fixed thresholds miss, using a per-symbol baseline.

A price of 5,000 passes the range check even if the symbol trades at 50. Each bar is therefore
compared with a centred rolling median, which tracks trends and splits but is robust to isolated
outliers. The symbol's profile provides the baseline magnitude of the resulting residual.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.analytics.returns import bar_series
from tickloom.functions.numbers import array_median, finite_or_null
from tickloom.operators.keyed import skew_safe_lookup
from tickloom.operators.series import with_sliding_windows
from tickloom.sinks.files import overwrite_table
from tickloom.sources.tables import read_table
from tickloom.storage import materialize

# Minimum baseline for each residual, as a fraction. Without it, any move in a constant series
# would get an infinite anomaly score.
_MIN_BASELINE_RESIDUALS = {
    "price": 0.0005,
    "previous_close": 0.0005,
    "volume": 0.02,
    "market_cap": 0.01,
    "change_pct": 0.0005,
}
# Widens the baseline for symbols that have too few bars for a profile.
_UNKNOWN_SYMBOL_MULTIPLIER = 20
_BASELINE_QUANTILE = 0.8
_NUM_NEIGHBOURS = 2
_LEVEL_COLUMNS = ("price", "previous_close", "volume", "market_cap")
_PROFILE_SCHEMA = ", ".join(
    ["symbol STRING", *(f"usual_{name} DOUBLE" for name in _MIN_BASELINE_RESIDUALS)]
)


def bar_residuals(bars: DataFrame) -> DataFrame:
    """Compute the absolute residual of each measure for final bars that have all five measures.

    ``change_pct`` is compared with the change implied by the bar's own price and previous close.
    """

    def collect_neighbours(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-_NUM_NEIGHBOURS, _NUM_NEIGHBOURS)
        return {
            f"nearby_{name}": F.collect_list(f"log_{name}").over(frame)
            for name in _LEVEL_COLUMNS
        }

    log_bars = bars.withColumns(
        {f"log_{name}": finite_or_null(F.log(name)) for name in _LEVEL_COLUMNS}
    )
    residuals = {
        name: F.col(f"log_{name}") - array_median(f"nearby_{name}")
        for name in _LEVEL_COLUMNS
    }
    implied_change = F.expm1(F.col("log_price") - F.col("log_previous_close"))
    residuals["change_pct"] = finite_or_null(F.col("change_pct") / 100 - implied_change)
    abs_residuals = F.struct(
        *(F.abs(value).alias(name) for name, value in residuals.items())
    )
    windowed = with_sliding_windows(
        log_bars,
        bar_series(),
        collect_neighbours,
        before=_NUM_NEIGHBOURS,
        after=_NUM_NEIGHBOURS,
    )
    return windowed.select(
        "symbol", "event_time", "price", abs_residuals.alias("residuals")
    )


def fit_profiles(residuals: DataFrame, root: str, min_bars: int = 20) -> None:
    """Save each symbol's baseline residuals, using a quantile for robustness to outliers."""
    baselines = (
        F.percentile_approx(F.col("residuals")[name], _BASELINE_QUANTILE, 1000).alias(
            f"usual_{name}"
        )
        for name in _MIN_BASELINE_RESIDUALS
    )
    profiles = residuals.groupBy("symbol").agg(F.count("*").alias("bars"), *baselines)
    overwrite_table(profiles.filter(F.col("bars") >= min_bars), f"{root}/profiles")


def score_residuals(
    residuals: DataFrame, root: str, threshold: float = 10.0
) -> DataFrame:
    """Score each bar by its largest residual-to-baseline ratio and report the anomalous column."""

    def score_column(name: str, min_baseline: float) -> Column:
        baseline = F.coalesce(
            F.col(f"usual_{name}") + min_baseline,
            F.lit(min_baseline * _UNKNOWN_SYMBOL_MULTIPLIER),
        )
        ratio = F.col("residuals")[name] / baseline
        return F.struct(
            ratio.alias("anomaly_score"), F.lit(name).alias("suspect_column")
        )

    profiles = read_table(residuals.sparkSession, f"{root}/profiles", _PROFILE_SCHEMA)
    max_score = F.greatest(
        *(
            score_column(name, min_baseline)
            for name, min_baseline in _MIN_BASELINE_RESIDUALS.items()
        )
    )
    is_anomaly = F.col("worst.anomaly_score") > threshold
    return (
        skew_safe_lookup(
            residuals, profiles, ["symbol"], spread_by="event_time", how="left"
        )
        .withColumn("worst", max_score)
        .select(
            "symbol",
            "event_time",
            "price",
            "worst.anomaly_score",
            is_anomaly.alias("is_anomaly"),
            F.when(is_anomaly, F.col("worst.suspect_column")).alias("suspect_column"),
        )
    )


def find_anomalies(bars: DataFrame, root: str) -> DataFrame:
    """Fit profiles on the bars, save them under ``root`` and score the same bars."""
    residuals = materialize(bar_residuals(bars), "residuals")
    fit_profiles(residuals, root)
    return score_residuals(residuals, root)
