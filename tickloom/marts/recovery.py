"""Recover metric rows from ticks, the archive and export files."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.feed.bars import METRIC_MEASURES, aggregate_bars, to_metric_rows
from tickloom.feed.messages import unquote_non_finite_measures, filter_priced_ticks
from tickloom.functions.clock import parse_iso_timestamp
from tickloom.functions.market import is_valid_price
from tickloom.marts.metric_table import BAR_KEY
from tickloom.marts.revisions import REVISION_ORDER, get_latest_revisions, has_bar_key
from tickloom.operators.keyed import latest_by
from tickloom.operators.records import evaluate_once, parse_object_arrays, parse_objects

REPAIR_SOURCE = "repair"

_ARCHIVE_ORDER = ("written_at", "object_key", "line_no")


def compute_repair_bars(ticks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Recompute bars from valid ticks where the stored bar is missing or has an invalid price.

    An average price below half a cent is stored as null, so a repaired bar can also lack a price.
    It is skipped if the latest revision already has the same values.
    """
    recomputed = to_metric_rows(
        aggregate_bars(filter_priced_ticks(ticks)), source=REPAIR_SOURCE
    )
    stored_measures = F.struct(*schemas.MEASURE_COLUMNS).alias("stored")
    revisions = metrics.filter(has_bar_key()).select(
        *BAR_KEY, *REVISION_ORDER, is_valid_price().alias("usable"), stored_measures
    )
    measure_matches = (
        F.col(c).eqNullSafe(F.col("stored")[c]) for c in schemas.MEASURE_COLUMNS
    )
    skip_repair = F.col("usable") | reduce(
        and_, measure_matches, F.col("stored").isNotNull()
    )
    reason = F.when(F.col("id").isNull(), "missing").otherwise("bad_price")
    return (
        recomputed.join(get_latest_revisions(revisions), list(BAR_KEY), "left")
        .filter(~skip_repair.eqNullSafe(True))
        .select(
            *recomputed.columns,
            reason.alias("repair_reason"),
            F.col("id").alias("superseded_id")
        )
    )


def parse_archive(lines: DataFrame) -> DataFrame:
    """Parse archive lines into bar fields. A line is valid if it has a ``window_start``."""
    bars = parse_objects(lines, F.col("line_text"), schemas.ARCHIVED_BAR_SCHEMA)
    return evaluate_once(
        bars, "window_start", parse_iso_timestamp(F.col("window_start"))
    )


def get_invalid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return parsed archive lines that contain no bar, with their location and rejection reason."""
    reason = F.when(F.col("is_object"), "no_window_start").otherwise("malformed")
    invalid_lines = parsed_lines.filter(F.col("window_start").isNull())
    return invalid_lines.select(*_ARCHIVE_ORDER, "line_text", reason.alias("reason"))


def restore_bars(parsed_lines: DataFrame) -> DataFrame:
    """Restore one metric row per bar from its latest line in the parsed archive."""
    valid_lines = parsed_lines.filter(F.col("window_start").isNotNull()).select(
        "window_start", "symbol", *_ARCHIVE_ORDER, *METRIC_MEASURES.values()
    )
    latest_lines = latest_by(
        valid_lines,
        ["window_start", "symbol"],
        _ARCHIVE_ORDER,
        archived_lines=F.count("*"),
    )
    return to_metric_rows(latest_lines, "archived_lines")


def wrap_lines_as_exports(lines: DataFrame) -> DataFrame:
    """Wrap each line of a JSON Lines export as a single-record JSON array export."""
    body = F.concat(
        F.lit("["), unquote_non_finite_measures(F.col("line_text")), F.lit("]")
    )
    return lines.select("object_key", body.alias("body"), "written_at")


def parse_exports(files: DataFrame) -> DataFrame:
    """Parse export files into a ``records`` column, which is null unless the whole file parses."""
    return parse_object_arrays(files, F.col("body"), schemas.EXPORT_RECORD_SCHEMA).drop(
        "body"
    )


def deduplicate_records(exports: DataFrame) -> DataFrame:
    """Deduplicate parsed export records, adding a ``copies`` count and the earliest source file."""
    return (
        exports.select("object_key", "written_at", F.inline("records"))
        .withColumn("event_time", parse_iso_timestamp(F.col("event_time")))
        .groupBy(*schemas.EXPORT_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("written_at", "object_key"))["object_key"].alias(
                "first_file"
            ),
        )
    )
