"""Technical indicators over each symbol's full history of final bars."""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.analytics.returns import bar_series
from tickloom.functions.numbers import clamp
from tickloom.operators.series import (
    with_running_aggregates,
    find_runs,
    with_sliding_windows,
)
from tickloom.operators.smoothing import DecayedSum, with_decayed_sums


def _trailing_window(window: WindowSpec, num_bars: int) -> WindowSpec:
    return window.rowsBetween(1 - num_bars, 0)


def compute_bollinger_bands(
    bars: DataFrame, period: int = 20, num_std: float = 2.0, tolerance: float = 0.0001
) -> DataFrame:
    """Compute Bollinger Bands and flag prices outside them by more than ``tolerance``."""

    def compute_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        rolling_window = _trailing_window(window, period)
        has_full_window = F.row_number().over(window) >= period
        return {
            "middle_band": F.when(has_full_window, F.avg("price").over(rolling_window)),
            "width": num_std * F.stddev_pop("price").over(rolling_window),
        }

    price = F.col("price")
    middle = F.col("middle_band")
    upper = middle + F.col("width")
    lower = middle - F.col("width")
    band_state = (
        F.when(price - upper > tolerance, "above")
        .when(lower - price > tolerance, "below")
        .when(middle.isNotNull(), "inside")
    )
    return with_sliding_windows(
        bars, bar_series(), compute_rolling_stats, before=period - 1
    ).select(
        "symbol",
        "event_time",
        price,
        middle,
        upper.alias("upper_band"),
        lower.alias("lower_band"),
        band_state.alias("band_state"),
    )


def _with_crossover_side(
    bars: DataFrame, short_period: int, long_period: int
) -> DataFrame:
    """Add ``side``, the sign of the short minus the long moving average; null until both exist.

    Equality of the averages must not depend on floating-point error, so each price is split into
    two integers: whole cents, and a remainder in the smallest decimal unit whose sums fit 64 bits.
    """
    # Beyond a difference of this many cents, the remainders cannot change the sign.
    max_cents_diff = short_period * long_period + 1
    units_per_cent = 10 ** int(math.log10(2**62 / max_cents_diff))

    price = F.col("price")
    cents = F.rint(price * 100).cast("bigint")
    fraction_of_cent = (price.cast("decimal(25,18)") * 100 - cents).cast(
        "decimal(17,16)"
    )
    remainder = F.when(
        cents / 100 != price, (fraction_of_cent * units_per_cent).cast("bigint")
    )

    def compute_diffs(window: WindowSpec) -> dict[str, Column]:
        def compute_scaled_diff(column: str) -> Column:
            short_sum, long_sum = (
                F.sum(column).over(_trailing_window(window, n))
                for n in (short_period, long_period)
            )
            return F.when(
                F.row_number().over(window) >= long_period,
                short_sum * long_period - long_sum * short_period,
            )

        return {
            "cents_lead": compute_scaled_diff("cents"),
            "rest_lead": compute_scaled_diff("rest"),
        }

    fixed_point_bars = bars.withColumns(
        {"cents": cents, "rest": remainder.otherwise(0)}
    )
    total_diff = clamp(
        "cents_lead", -max_cents_diff, max_cents_diff
    ) * units_per_cent + F.col("rest_lead")
    bars_with_diffs = with_sliding_windows(
        fixed_point_bars, bar_series(), compute_diffs, before=long_period - 1
    )
    return bars_with_diffs.select(*bars.columns, F.signum(total_diff).alias("side"))


def find_crossovers(
    bars: DataFrame, short_period: int = 5, long_period: int = 20
) -> DataFrame:
    """Find moving average crossovers and the gross return from each crossover to the next."""
    bars_with_side = _with_crossover_side(bars, short_period, long_period).filter(
        F.col("side") != 0
    )
    runs = find_runs(bars_with_side, bar_series(), "side", carry=["price"])
    return runs.filter(~F.col("opens_series")).select(
        "symbol",
        "first.event_time",
        F.when(F.col("side") > 0, "up").otherwise("down").alias("crossing"),
        "first.price",
        F.col("following.event_time").alias("next_time"),
        (F.col("following.price") / F.col("first.price")).alias("growth"),
    )


def _with_price_deltas(bars: DataFrame) -> DataFrame:
    """Add ``step`` (price delta) and ``bars_before`` (prior bar count), both 0 for the first bar."""
    bars_with_previous = with_running_aggregates(
        bar_series().cut(bars),
        bar_series(),
        sums={"bars_before": F.lit(1)},
        maxima={"previous": F.struct("event_time", "price")},
        inclusive=False,
    )
    bars_with_deltas = bars_with_previous.withColumn(
        "step", F.col("price") - F.col("previous.price")
    )
    return bars_with_deltas.fillna(0, ["step", "bars_before"]).drop("previous")


def compute_macd(
    bars: DataFrame, fast_span: int = 12, slow_span: int = 26, signal_span: int = 9
) -> DataFrame:
    """Compute the fast and slow exponential moving averages (EMAs), MACD line and signal line.

    An EMA with decay a trails the price by a residual of ``a * (previous residual + price delta)``.
    Smoothing it again with decay c gives the price EMA with decay c plus ``a * (1 - c) / (a - c)``
    times the difference between the two EMAs, so one pass with three recurrences yields all four
    lines.
    """
    if signal_span in (fast_span, slow_span):
        raise ValueError("The signal span must differ from the two price spans.")
    spans = {"fast": fast_span, "slow": slow_span, "signal": signal_span}
    decays = {name: (span - 1) / (span + 1) for name, span in spans.items()}
    residuals = {
        name: DecayedSum(F.col("step") * decay, decay) for name, decay in decays.items()
    }

    def compute_smoothed_diff(name: str) -> Column:
        a, c = decays[name], decays["signal"]
        return (F.col("signal") - F.col(name)) * (a * (1 - c) / (a - c))

    return with_decayed_sums(_with_price_deltas(bars), bar_series(), residuals).select(
        "symbol",
        "event_time",
        (F.col("price") - F.col("fast")).alias("ema_fast"),
        (F.col("price") - F.col("slow")).alias("ema_slow"),
        (F.col("slow") - F.col("fast")).alias("macd_line"),
        (compute_smoothed_diff("fast") - compute_smoothed_diff("slow")).alias(
            "signal_line"
        ),
    )


def compute_rsi(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index once ``period`` price deltas are available."""
    decay = (period - 1) / period
    # Scale up the initial deltas to offset their decay, seeding the average with a simple mean.
    weight = (
        F.pow(F.lit(decay), F.least(F.col("bars_before") - period, F.lit(0))) / period
    )
    averages = {
        "gain": DecayedSum(F.greatest("step", F.lit(0.0)) * weight, decay),
        "loss": DecayedSum(F.greatest(-F.col("step"), F.lit(0.0)) * weight, decay),
    }
    rsi = F.try_divide("gain", F.col("gain") + F.col("loss")) * 100
    return (
        with_decayed_sums(_with_price_deltas(bars), bar_series(), averages)
        .filter(F.col("bars_before") >= period)
        .select("symbol", "event_time", rsi.alias("rsi"))
    )
