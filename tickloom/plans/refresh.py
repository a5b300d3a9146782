"""Jobs that refresh the tables downstream of the metric table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.clock import from_epoch_micros, timestamp_literal, utc_date
from tickloom.marts.daily import (
    DAILY_MART,
    daily_summary,
    daily_totals,
    merge_daily_totals,
    order_daily,
    with_daily_means,
)
from tickloom.marts.metric_table import BAR_KEY, filter_processed_since
from tickloom.marts.revisions import REVISION_ORDER, get_latest_revisions
from tickloom.marts.staging import (
    STAGING_VIEW,
    publish_staging,
    stage_metrics,
    staging_query,
)
from tickloom.sinks.catalog import materialize_table
from tickloom.sinks.merge import (
    build_partition_filter,
    open_for_merge,
    rewrite_partitions,
    upsert_latest,
)
from tickloom.sources.tables import read_table
from tickloom.storage import exists, materialize, qualify_path


def refresh_models(
    metrics: DataFrame,
    target: str,
    database: str | None = None,
    latest_only: bool = False,
) -> DataFrame:
    """Publish the staging view, run a full refresh of the daily mart, and return the mart.

    All revisions are aggregated unless ``latest_only`` is set, which keeps the latest for each bar.
    The new mart is materialized before the overwrite, so a failed build leaves the old one intact.
    """
    if latest_only:
        metrics = get_latest_revisions(metrics.select(*schemas.METRIC_COLUMNS))
    daily = daily_summary(publish_staging(metrics))
    if exists(metrics.sparkSession, target):
        daily = materialize(daily, DAILY_MART)
    return order_daily(materialize_table(daily, DAILY_MART, target, database))


def store_staging_view(
    spark: SparkSession, metrics_path: str, database: str
) -> DataFrame:
    """Create or replace the staging view over a Parquet metric table in a catalog database."""
    view = f"{database}.{STAGING_VIEW}"
    location = qualify_path(spark, metrics_path).replace("`", "``")
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS {staging_query(f'parquet.`{location}`')}"
    )
    return spark.table(view)


def _to_mart_rows(totals: DataFrame, watermark: Column) -> DataFrame:
    columns = {"read_through": watermark, "trade_day": utc_date("trade_date")}
    return with_daily_means(totals).withColumns(columns)


def _max_unix_micros(time_column: str) -> Column:
    return F.max(F.unix_micros(time_column))


def update_daily_mart(
    metrics: DataFrame, target: str, until: datetime | None = None
) -> DataFrame:
    """Incrementally merge rows processed since the last run into the mart, and return the mart.

    The mart stores exact sums alongside its aggregates, and the ``processed_at`` high watermark in
    ``read_through``. The watermark and aggregates are written together, so no row is counted
    twice. Only date partitions with new rows are rewritten. If a consumer is still writing, set
    ``until`` to a time before its current batch.
    """
    spark = metrics.sparkSession
    if until is not None:
        metrics = metrics.filter(F.col("processed_at") < timestamp_literal(until))
    schema = _to_mart_rows(daily_totals(metrics), F.col("last_updated")).schema
    mart = open_for_merge(spark, target, schema, "trade_day")
    watermark_micros = mart.agg(_max_unix_micros("read_through")).first()[0]
    if watermark_micros is not None:
        metrics = filter_processed_since(
            metrics, from_epoch_micros(watermark_micros + 1)
        )

    new_totals = materialize(daily_totals(stage_metrics(metrics)), "new-totals")
    day = utc_date("trade_date").cast("string")
    latest_by_day = dict(
        new_totals.groupBy(day).agg(_max_unix_micros("last_updated")).collect()
    )
    if not latest_by_day:
        return mart
    old_totals = mart.filter(
        build_partition_filter("trade_day", set(latest_by_day))
    ).select(*new_totals.columns)
    new_watermark = timestamp_literal(from_epoch_micros(max(latest_by_day.values())))
    merged = _to_mart_rows(
        merge_daily_totals(new_totals.union(old_totals)), new_watermark
    )
    rewrite_partitions(merged, target, "trade_day")
    return read_table(spark, target, schema)


def merge_action(since: datetime) -> Column:
    """Classify an incremental mart row as unchanged, inserted or updated since the given time."""
    return (
        F.when(F.col("last_updated") < timestamp_literal(since), "unchanged")
        .when(F.col("first_updated") >= timestamp_literal(since), "inserted")
        .otherwise("updated")
    )


def merge_revisions(updates: DataFrame, target: str) -> None:
    """Upsert metric rows into a table that keeps only the latest revision of each bar."""
    with_date = updates.select(
        *schemas.METRIC_COLUMNS, utc_date("event_time").alias("event_date")
    )
    upsert_latest(with_date, target, BAR_KEY, REVISION_ORDER, "event_date")
