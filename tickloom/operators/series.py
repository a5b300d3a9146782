"""Window computations over series that are too large for one task.

A window partitioned by symbol sends the symbol's whole history to one task. These operators split
each series into blocks, process the blocks in parallel, and then resolve cross-block dependencies
from a few rows per block. The results match those of the unsplit window.

Tick and quote volume can spike in any hour, so their blocks cover only seconds. A long series then
has many blocks, and their boundaries are resolved in two levels: within each span, then across spans.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import period_index

BLOCK_COLUMN = "_block"

# Block duration for tick and quote series. It distributes a high-volume hour over 360 tasks.
BURST_SECONDS = 10


@dataclass(frozen=True)
class Series:
    """Partitioning and ordering specification for a series.

    ``keys`` identify a series, and ``order`` sorts it without ties; neither may contain nulls.
    ``block`` is an integer, non-decreasing in that order, that splits the series into blocks.
    ``span``, if set, is the number of blocks merged together in the first level of aggregation.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column
    span: int | None = None

    @classmethod
    def by_time(
        cls,
        keys: Sequence[str],
        order: Sequence[str],
        block_seconds: int,
        span_seconds: int = 0,
    ) -> "Series":
        """Create a series with fixed-duration blocks; the first order column must be a time."""
        block = period_index(order[0], block_seconds)
        return cls(keys, order, block, span_seconds // block_seconds or None)

    def cut(self, df: DataFrame) -> DataFrame:
        """Add the block column if it is missing.

        Calling this before ``with_running_aggregates`` preserves the block partitioning afterwards.
        The column is non-nullable; otherwise joins on it would push a null filter into only some
        branches of the plan, which could then no longer share their scan.
        """
        if BLOCK_COLUMN in df.columns:
            return df
        return df.withColumn(BLOCK_COLUMN, F.coalesce(self.block, F.lit(0)))

    def within_block(self) -> WindowSpec:
        """Return an ordered window partitioned by the series keys and block."""
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)


def so_far(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_aggregates(
    df: DataFrame,
    series: Series,
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add running sums and running maxima over the series, including the current row by default.

    A series without keys covers the whole table. Its block totals, one row each, are then moved to
    a single partition, which triggers a Spark warning; the input rows stay distributed.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: (F.sum, value) for name, value in sums.items()}
    aggregates |= {name: (F.max, value) for name, value in maxima.items()}
    blocks = series.cut(df)
    block_keys = [*series.keys, BLOCK_COLUMN]

    block_totals = blocks.groupBy(*block_keys).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    if series.span is None:
        frame = earlier(Window.partitionBy(*series.keys).orderBy(BLOCK_COLUMN))
        prefixes = block_totals.withColumns(
            {name: agg_fn(name).over(frame) for name, (agg_fn, _) in aggregates.items()}
        )
    else:
        span_series = Series(
            series.keys, ["_number"], F.floor(F.col("_number") / series.span)
        )
        total_cols = ({name: name for name in names} for names in (sums, maxima))
        prefixes = with_running_aggregates(
            block_totals.withColumnRenamed(BLOCK_COLUMN, "_number"),
            span_series,
            *total_cols,
            False
        )
        prefixes = prefixes.withColumnRenamed("_number", BLOCK_COLUMN)
    prefix_lookup = prefixes.select(*block_keys, F.struct(*aggregates).alias("_carry"))

    frame = (so_far if inclusive else earlier)(series.within_block())

    def build_running_aggregate(name: str) -> Column:
        agg_fn, value = aggregates[name]
        local = agg_fn(value).over(frame)
        prefix = F.col("_carry")[name]
        if name in maxima:
            return F.greatest(local, prefix).alias(name)
        return F.coalesce(local + prefix, local, prefix).alias(name)

    passthrough_cols = [name for name in df.columns if name not in aggregates]
    return blocks.join(prefix_lookup, block_keys).select(
        *passthrough_cols, *map(build_running_aggregate, aggregates)
    )


def with_sliding_windows(
    df: DataFrame,
    series: Series,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``before`` rows back and ``after`` rows ahead.

    Most window frames fit within one block. The rest are computed with a per-series window over the
    boundary rows: the first and last few rows of every block.
    """
    block_window = series.within_block()
    boundary_size = before + after

    def is_near_boundary(rows_back: int, rows_ahead: int) -> Column:
        is_near_start = F.row_number().over(block_window) <= rows_back
        return (
            is_near_start | F.lead(BLOCK_COLUMN, rows_ahead).over(block_window).isNull()
        )

    blocks = series.cut(df).withColumns(
        {
            "_unsettled": is_near_boundary(before, after),
            "_seam": is_near_boundary(boundary_size, boundary_size),
        }
    )
    interior_rows = blocks.withColumns(build_columns(block_window)).filter(
        ~F.col("_unsettled")
    )
    boundary_window = Window.partitionBy(*series.keys).orderBy(*series.order)
    boundary_rows = (
        blocks.filter("_seam")
        .withColumns(build_columns(boundary_window))
        .filter("_unsettled")
    )
    return interior_rows.unionByName(boundary_rows).drop(
        BLOCK_COLUMN, "_unsettled", "_seam"
    )


def find_runs(
    df: DataFrame,
    series: Series,
    value_col: str,
    carry: Sequence[str] = (),
    min_members: int = 1,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null value.

    Besides the keys and the value, each run has ``members`` (its length), ``opens_series`` and
    three structs of the order and ``carry`` columns: its ``first`` and ``last`` rows and the
    ``following`` row, which is null at the end of the series.
    """
    block_window = series.within_block()
    value_changed = ~F.col(value_col).eqNullSafe(F.lag(value_col).over(block_window))
    partial_runs = (
        series.cut(df)
        .withColumn("_row", F.struct(*series.order, *carry))
        .withColumns(
            {"_changed": value_changed, "_next": F.lead("_row").over(block_window)}
        )
        .withColumn("_piece", F.count_if("_changed").over(so_far(block_window)))
        .groupBy(*series.keys, BLOCK_COLUMN, "_piece", value_col)
        .agg(
            F.min("_row").alias("first"),
            F.max("_row").alias("last"),
            F.max_by("_next", "_row").alias("following"),
            F.count("*").alias("members"),
        )
    )
    runs = partial_runs.withColumn("_opens", F.col("_piece") == 1)
    if series.span is not None:
        runs = _merge_partial_runs(
            runs,
            series,
            F.floor(F.col(BLOCK_COLUMN) / series.span),
            value_col,
            min_members,
        )
    runs = _merge_partial_runs(runs, series, F.lit(0), value_col, min_members)
    qualifying_runs = runs.filter(F.col("members") >= min_members)
    return qualifying_runs.withColumnRenamed("_opens", "opens_series").drop(
        BLOCK_COLUMN
    )


def _merge_partial_runs(
    partial_runs: DataFrame,
    series: Series,
    scope: Column,
    value_col: str,
    min_members: int,
) -> DataFrame:
    """Merge partial runs across the blocks or spans within each scope.

    Only a block's first and last runs can cross a boundary. These share one window partition per
    scope, while complete runs stay partitioned by block and pass through unchanged.
    """
    is_boundary = F.col("_opens") | F.col("following").isNull()
    merge_window = Window.partitionBy(*series.keys, "_scope", "_lane").orderBy(
        BLOCK_COLUMN, "first"
    )
    continues_run = F.col("_opens") & F.col(value_col).eqNullSafe(
        F.lag(value_col).over(merge_window)
    )
    return (
        partial_runs.filter(is_boundary | (F.col("members") >= min_members))
        .withColumns(
            {"_scope": scope, "_lane": F.when(~is_boundary, F.col(BLOCK_COLUMN))}
        )
        .withColumns(
            {
                "_starts": ~continues_run,
                "following": F.coalesce(
                    "following", F.lead("first").over(merge_window)
                ),
            }
        )
        .withColumn("_run", F.count_if("_starts").over(so_far(merge_window)))
        .groupBy(*series.keys, "_scope", "_lane", "_run", value_col)
        .agg(
            F.min(BLOCK_COLUMN).alias(BLOCK_COLUMN),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("following", "last").alias("following"),
            F.sum("members").alias("members"),
        )
        .withColumn("_opens", F.col("_lane").isNull() & (F.col("_run") == 1))
        .drop("_scope", "_lane", "_run")
    )
