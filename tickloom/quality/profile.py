"""Daily profiling of numeric columns, used to set and tune thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.clock import utc_date
from tickloom.functions.numbers import finite_or_null, is_finite
from tickloom.operators.quantiles import count_values, exact_medians
from tickloom.storage import materialize

_GROUP_KEYS = ["processed_day", "column_name"]


def build_daily_profile(
    metrics: DataFrame, columns: Sequence[str] = schemas.MEASURE_COLUMNS
) -> DataFrame:
    """Compute summary statistics for each column per processing day.

    Returns row, null and non-finite counts, plus the exact distinct count, minimum, median and
    maximum of the finite values.
    """
    dtypes = dict(metrics.dtypes)

    def to_value_struct(name: str) -> Column:
        # Distinct large integers can round to the same double, so keep their low bits as well.
        low_bits = F.col(name) % 4096 if dtypes[name] == "bigint" else F.lit(0)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("double").alias("value"),
            low_bits.cast("short").alias("low_bits"),
        )

    unpivoted = metrics.select(
        utc_date("processed_at").alias("processed_day"),
        F.inline(F.array(*map(to_value_struct, columns))),
    )
    value = F.col("value")
    counts = materialize(
        count_values(unpivoted, [*_GROUP_KEYS, "low_bits"], value), "value-counts"
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    stats = counts.groupBy(*_GROUP_KEYS).agg(
        F.sum("copies").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(~is_finite(value)).alias("non_finite_count"),
        F.count(finite_or_null(value)).alias("distinct_count"),
        F.min(finite_or_null(value)).alias("min_value"),
        F.max(finite_or_null(value)).alias("max_value"),
    )
    medians = exact_medians(counts.filter(is_finite(value)), _GROUP_KEYS)
    *leading_columns, last_column = stats.columns
    return stats.join(medians, _GROUP_KEYS, "left").select(
        *leading_columns, F.col("median").alias("median_value"), last_column
    )
