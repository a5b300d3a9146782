"""Aggregate ticks into minute bars of per-symbol averages, for both batch and streaming."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.clock import MINUTE, add_seconds, floor_time
from tickloom.functions.market import CHANGE_PLACES, PRICE_PLACES
from tickloom.functions.means import (
    exact_integer_mean,
    exact_mean,
    finish_mean,
    mean_sums,
    merge_mean_sums,
)
from tickloom.functions.numbers import truncate_to_bigint, zero_to_null
from tickloom.operators.series import so_far

BAR_DURATION = "1 minute"
TRIGGER_SECONDS = 10
STREAM_SOURCE = "spark_stream"

# Maps each measure in the metric table to its source bar column.
METRIC_MEASURES = {
    "price": "avg_price",
    "previous_close": "avg_prev_close",
    "change_pct": "avg_change_pct",
    "volume": "total_volume",
    "market_cap": "avg_market_cap",
}

VolumeAggregate = Literal["avg", "sum"]


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct of a windowed aggregate with start and end columns."""
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return df.withColumns(bounds).drop("window")


def aggregate_bars(
    ticks: DataFrame, duration: str = BAR_DURATION, volume_agg: VolumeAggregate = "avg"
) -> DataFrame:
    """Aggregate ticks by symbol and window, keeping volume and market cap as exact integers.

    Polled ticks report average daily volume, so ``total_volume`` is a mean by default; use
    ``volume_agg="sum"`` for trade feeds. Ticks with a null event time are dropped, and null
    symbols form their own group.
    """
    volume_fn = {"avg": exact_integer_mean, "sum": F.sum}[volume_agg]
    bars = ticks.groupBy(F.window("event_time", duration), "symbol").agg(
        exact_mean("price", PRICE_PLACES).alias("avg_price"),
        exact_mean("previous_close", PRICE_PLACES).alias("avg_prev_close"),
        exact_mean("change_pct", CHANGE_PLACES).alias("avg_change_pct"),
        volume_fn("volume").alias("total_volume"),
        exact_integer_mean("market_cap").alias("avg_market_cap"),
        F.count("*").alias("event_count"),
    )
    return flatten_window(bars)


def to_bar_schema(bars: DataFrame) -> DataFrame:
    """Cast bars to the published nine-column schema, in which every measure is a double."""
    types = schemas.field_types(schemas.BAR_SCHEMA)
    return bars.select(
        *(F.col(name).cast(data_type) for name, data_type in types.items())
    )


def build_minute_bars(
    ticks: DataFrame, duration: str = BAR_DURATION, volume_agg: VolumeAggregate = "avg"
) -> DataFrame:
    """Build bars with ``aggregate_bars`` and cast them to the published schema."""
    return to_bar_schema(aggregate_bars(ticks, duration, volume_agg))


def to_metric_rows(
    bars: DataFrame,
    *extra_cols: str,
    zero_as_null: bool = True,
    source: str = STREAM_SOURCE
) -> DataFrame:
    """Convert bars to the metric table schema, replacing zero measures with null by default."""
    bar_types = dict(bars.dtypes)
    metric_types = schemas.field_types(schemas.MEASURES_SCHEMA)

    def convert_measure(name: str, bar_column: str) -> Column:
        value = F.col(bar_column)
        if zero_as_null:
            value = zero_to_null(value)
        if metric_types[name] == "BIGINT" and bar_types[bar_column] == "double":
            value = truncate_to_bigint(value)
        return value.alias(name)

    return bars.select(
        "symbol",
        F.col("window_start").alias("event_time"),
        *(
            convert_measure(name, bar_column)
            for name, bar_column in METRIC_MEASURES.items()
        ),
        F.lit(source).alias("source"),
        *extra_cols,
    )


def build_revision_log(
    ticks: DataFrame, trigger_seconds: int = TRIGGER_SECONDS
) -> DataFrame:
    """Return every minute bar revision a consumer would emit at the given trigger interval.

    Ticks are pre-aggregated per bar and trigger, so the running means only scan a few partial sums
    per bar, regardless of its tick count.
    """
    trigger_time = add_seconds(
        floor_time("broker_ts", trigger_seconds), trigger_seconds
    )
    partial_sums = (
        ticks.filter(F.col("event_time").isNotNull())
        .groupBy(
            "symbol",
            floor_time("event_time", MINUTE).alias("window_start"),
            trigger_time.alias("trigger_time"),
        )
        .agg(
            mean_sums("price", PRICE_PLACES).alias("prices"),
            mean_sums("change_pct", CHANGE_PLACES).alias("changes"),
            F.count("*").alias("ticks"),
        )
    )
    bar_window = Window.partitionBy("window_start", "symbol").orderBy("trigger_time")
    cumulative = partial_sums.withColumns(
        {
            "prices": merge_mean_sums("prices", so_far(bar_window)),
            "changes": merge_mean_sums("changes", so_far(bar_window)),
            "event_count": F.sum("ticks").over(so_far(bar_window)),
            "revision": F.row_number().over(bar_window).cast("bigint"),
            "is_final": F.lead("trigger_time").over(bar_window).isNull(),
        }
    )
    return cumulative.select(
        "symbol",
        "window_start",
        "trigger_time",
        "revision",
        finish_mean("prices", PRICE_PLACES).alias("avg_price"),
        finish_mean("changes", CHANGE_PLACES).alias("avg_change_pct"),
        "event_count",
        "is_final",
    )
