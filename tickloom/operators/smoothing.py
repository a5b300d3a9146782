"""Exponential smoothing over full histories, computed in parallel and entirely in the JVM."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.series import BLOCK_COLUMN, Series, so_far

# Natural-log magnitudes of the maximum scale factor and of the underflow threshold for doubles.
_LOG_MAX_SCALE = 400
_LOG_UNDERFLOW = 745


@dataclass(frozen=True)
class DecayedSum:
    """The recurrence ``total = decay * previous total + value``, starting from zero."""

    value: Column
    decay: float

    def __post_init__(self) -> None:
        if not 0 < self.decay < 1:
            raise ValueError(
                f"The decay must lie strictly between 0 and 1, not {self.decay}."
            )

    def weight(self, steps: Column) -> Column:
        """Return the decayed weight of a value after ``steps`` rows."""
        return F.pow(F.lit(self.decay), steps)


def with_decayed_sums(
    df: DataFrame, series: Series, sums: Mapping[str, DecayedSum]
) -> DataFrame:
    """Add one column per recurrence, evaluated over each series.

    Within a segment of rows the recurrence has a closed form: at step j it is ``decay^j`` times
    the running sum of ``value / decay^step``. Segments are kept short enough for these powers to
    stay finite. Each segment is initialized with the decayed totals of the preceding segments.
    """
    decay_rates = [-math.log(spec.decay) for spec in sums.values()]
    segment_size = max(1, int(_LOG_MAX_SCALE / max(decay_rates)))
    row_index = F.row_number().over(series.within_block()) - 1
    step = F.col("_step")
    segment_keys = [*series.keys, BLOCK_COLUMN, "_stretch"]
    scaled_values = [
        (spec.value / spec.weight(step)).alias(name) for name, spec in sums.items()
    ]
    segments = (
        series.cut(df)
        .withColumns(
            {
                "_stretch": F.floor(row_index / segment_size),
                "_step": row_index % segment_size,
            }
        )
        .withColumn("_scaled", F.struct(*scaled_values))
    )
    lookback_rows = math.ceil(_LOG_UNDERFLOW / min(decay_rates)) + segment_size
    initial_states = _propagate_segment_totals(segments, series, sums, lookback_rows)

    segment_window = so_far(Window.partitionBy(*segment_keys).orderBy(step))
    initial_state = F.col("_carries")[F.col("_stretch")]
    decayed_sums = {
        name: spec.weight(step)
        * (
            F.sum(F.col("_scaled")[name]).over(segment_window)
            + spec.decay * F.col("_carry")[name]
        )
        for name, spec in sums.items()
    }
    return (
        segments.join(initial_states, [*series.keys, BLOCK_COLUMN])
        .withColumn("_carry", initial_state)
        .withColumns(decayed_sums)
        .drop(BLOCK_COLUMN, "_stretch", "_step", "_scaled", "_carries", "_carry")
    )


def _propagate_segment_totals(
    segments: DataFrame,
    series: Series,
    sums: Mapping[str, DecayedSum],
    lookback_rows: int,
) -> DataFrame:
    """Return one row per block with an array of its segments' initial totals.

    Anything more than ``lookback_rows`` back is ignored because its weight underflows to zero.
    """
    segment_keys = [*series.keys, BLOCK_COLUMN, "_stretch"]
    last_step = F.max("_step")
    segment_totals = [
        (F.sum(F.col("_scaled")[name]) * spec.weight(last_step)).alias(name)
        for name, spec in sums.items()
    ]
    series_window = Window.partitionBy(*series.keys)
    lookback_window = series_window.orderBy("start").rangeBetween(-lookback_rows, -1)
    summaries = (
        segments.groupBy(*segment_keys)
        .agg(
            (last_step + 1).alias("length"), F.struct(*segment_totals).alias("closing")
        )
        .withColumn(
            "end",
            F.sum("length").over(
                so_far(series_window.orderBy(BLOCK_COLUMN, "_stretch"))
            ),
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "past", F.collect_list(F.struct("end", "closing")).over(lookback_window)
        )
    )

    def compute_initial_total(name: str, spec: DecayedSum) -> Column:
        def add_decayed_total(acc: Column, segment: Column) -> Column:
            return acc + segment["closing"][name] * spec.weight(
                F.col("start") - segment["end"]
            )

        return F.aggregate("past", F.lit(0.0), add_decayed_total).alias(name)

    initial_state = F.struct(
        *(compute_initial_total(name, spec) for name, spec in sums.items())
    )
    sorted_states = F.sort_array(F.collect_list(F.struct("_stretch", "carry")))["carry"]
    by_block = summaries.withColumn("carry", initial_state).groupBy(
        *series.keys, BLOCK_COLUMN
    )
    return by_block.agg(sorted_states.alias("_carries"))
