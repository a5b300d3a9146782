"""Historical analysis of saved data quality reports across sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    add_seconds,
    floor_time,
    seconds_between,
    utc_date,
)
from tickloom.operators.records import parse_documents
from tickloom.operators.series import Series, find_runs, with_sliding_windows
from tickloom.quality.rules import FAIL, PASS

# Covers both gate and suite reports. Checks are VARIANT so a malformed one cannot break the others.
_REPORT_SCHEMA = "STRUCT<status STRING, errors ARRAY<STRING>, checks ARRAY<VARIANT>>"

# Error message prefix for each quality gate check.
_GATE_ERRORS = {
    "no_null_symbols": "NULL symbols",
    "price_range": "Bad prices",
    "data_freshness": "Stale data",
}


def parse_reports(raw_reports: DataFrame) -> DataFrame:
    """Extract ``site``, ``status``, ``errors`` and ``checks`` from reports, where present."""
    parsed = parse_documents(raw_reports, "report", F.col("body"), _REPORT_SCHEMA)
    site = F.substring_index("object_key", "/", 1)
    return parsed.select(site.alias("site"), "object_key", "written_at", "report.*")


def _check_result(check_name: Column, failed: Column) -> Column:
    return F.struct(check_name.alias("check_name"), failed.alias("failed"))


def _suite_check_result(check: Column) -> Column:
    name, status = (
        F.try_variant_get(check, path, "string") for path in ("$.check", "$.status")
    )
    return _check_result(name, ~status.eqNullSafe(PASS))


def _gate_check_result(check_name: str) -> Column:
    failed = F.exists(
        "errors", lambda error: error.startswith(_GATE_ERRORS[check_name])
    )
    return _check_result(F.lit(check_name), failed)


def compute_failure_trends(raw_reports: DataFrame) -> DataFrame:
    """Count runs, failures and failing sites per day, report kind and check."""
    is_suite = F.col("checks").isNotNull()
    outcomes = F.when(is_suite, F.transform("checks", _suite_check_result)).when(
        F.col("errors").isNotNull(), F.array(*map(_gate_check_result, _GATE_ERRORS))
    )
    results = parse_reports(raw_reports).select(
        "site",
        utc_date("written_at").alias("report_day"),
        F.when(is_suite, "suite").otherwise("gate").alias("report_kind"),
        F.inline(outcomes),
    )
    return (
        results.filter(F.col("check_name").isNotNull())
        .groupBy("report_day", "report_kind", "check_name")
        .agg(
            F.count("*").alias("runs"),
            F.count_if("failed").alias("failures"),
            F.count_distinct(F.when(F.col("failed"), F.col("site"))).alias(
                "failing_sites"
            ),
        )
    )


def _parse_gate_reports(raw_reports: DataFrame) -> DataFrame:
    is_gate = F.col("errors").isNotNull() & F.col("status").isin(PASS, FAIL)
    return parse_reports(raw_reports).filter(is_gate)


def find_skipped_runs(raw_reports: DataFrame) -> DataFrame:
    """Find the ranges of hours with no gate report between each site's first and last one.

    A skipped gate run raises no alert, so these periods need to be backfilled.
    """
    hours = _parse_gate_reports(raw_reports).select(
        "site", floor_time("written_at", HOUR).alias("hour")
    )
    intervals = with_sliding_windows(
        hours.distinct(),
        Series.by_time(["site"], ["hour"], WEEK),
        lambda w: {"first_skipped": add_seconds(F.lag("hour").over(w), HOUR)},
        before=1,
    )
    skipped_count = (seconds_between("first_skipped", "hour") / HOUR).cast("bigint")
    return intervals.filter(skipped_count > 0).select(
        "site",
        "first_skipped",
        add_seconds("hour", -HOUR).alias("last_skipped"),
        skipped_count.alias("skipped_runs"),
    )


def find_incidents(raw_reports: DataFrame, block_seconds: int = DAY) -> DataFrame:
    """Group each site's consecutive gate failures into incidents, with their time to recovery."""
    series = Series.by_time(["site"], ["written_at", "object_key"], block_seconds)
    failures = find_runs(_parse_gate_reports(raw_reports), series, "status").filter(
        F.col("status") == FAIL
    )
    started_at = F.col("first.written_at")
    recovered_at = F.col("following.written_at")
    return failures.select(
        "site",
        F.col("first.object_key").alias("first_report"),
        started_at.alias("started_at"),
        F.col("members").alias("failed_reports"),
        recovered_at.alias("recovered_at"),
        F.floor(seconds_between(started_at, recovered_at)).alias("recovery_seconds"),
    )
