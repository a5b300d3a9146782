"""Tests for batch job outputs, including reruns and failure recovery."""

import json
import math
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    utc_timestamp,
    list_data_files,
    read_json_lines,
    make_metric_row,
    rows,
    table,
    make_tick_message,
)
from tickloom import schemas, storage
from tickloom.feed.messages import decode_messages
from tickloom.marts.metric_table import append_metrics, read_metrics
from tickloom.marts.revisions import get_latest_revisions
from tickloom.plans import publishing, rebuilds, refresh
from tickloom.session import temporary_setting
from tickloom.sinks import merge
from tickloom.sources.objects import read_lines
from tickloom.sources.tables import load

AS_OF = utc_timestamp("01-03 12:00")
QUOTES = [
    ("A", 10.0, 10.0, 5.0, 1.0, utc_timestamp("10:00:01")),
    ("A", 10.0, 10.0, 5.0, 1.0, utc_timestamp("10:00:01")),
    ("A", 12.0, 10.0, 7.0, 1.0, utc_timestamp("10:01:01")),
    ("B", None, 10.0, 5.0, 1.0, utc_timestamp("10:00:01")),
]


def make_metrics(spark, *records):
    return table(spark, schemas.METRIC_SCHEMA, list(records))


@pytest.fixture
def crash_while_publishing(monkeypatch):
    """Return a callable that makes the next overwrite delete its target partitions and fail."""

    def drop_partitions_and_fail(df, path, partition_col):
        for value in merge.collect_partition_values(df, partition_col):
            shutil.rmtree(f"{path}/{partition_col}={value}", ignore_errors=True)
        monkeypatch.undo()
        raise OSError("stopped midway")

    return lambda: monkeypatch.setattr(
        merge, "replace_partitions", drop_partitions_and_fail
    )


def test_published_messages_are_counted_and_can_be_consumed(spark, root):
    quotes_df = table(spark, schemas.QUOTE_SCHEMA, QUOTES)
    published_counts = [
        publishing.publish(quotes_df, f"{root}/topic", f"{root}/bad") for _ in range(2)
    ]
    consumed_df = decode_messages(spark.read.parquet(f"{root}/topic"))
    assert published_counts == [3, 3]
    assert rows(consumed_df, "price") == [(10.0,)] * 4 + [(12.0,)] * 2
    assert len(set(rows(consumed_df, "msg_partition", "msg_offset"))) == 6
    rejected_df = spark.read.parquet(f"{root}/bad")
    assert rows(rejected_df, "symbol", "reject_reason") == [("B", "missing_price")] * 2


def test_refresh_does_not_overwrite_unrelated_files(worked_metrics, root):
    notes_file = Path(root, "notes.txt")
    notes_file.write_text("keep me")
    for path in (root, str(notes_file)):
        with pytest.raises(ValueError, match="left untouched"):
            refresh.refresh_models(worked_metrics, path)
    assert notes_file.read_text() == "keep me"


def test_symbol_snapshot_is_a_single_document_in_list_order(spark, root):
    symbols_df = table(
        spark,
        schemas.SYMBOL_LIST_SCHEMA,
        [(9, "A", None), (2, " b", "x"), (5, "A", "y")],
    )
    publishing.snapshot_symbols(symbols_df.limit(1), root, utc_timestamp("01-02 00:00"))
    publishing.snapshot_symbols(symbols_df, root, utc_timestamp("01-03 00:00"))
    expected = {"symbols": [" b", "A", "A"], "updated": "2024-01-03T00:00:00"}
    assert read_json_lines(f"{root}/config") == [expected]


def test_refresh_publishes_models_and_preserves_mart_on_failure(
    spark, worked_metrics, root
):
    refresh.refresh_models(worked_metrics.limit(1), root)
    refresh.refresh_models(worked_metrics, root)
    assert spark.table("stg_stock_metrics").count() == 7
    assert spark.sql("SELECT sum(event_count) FROM mart_symbol_daily").first()[0] == 7

    overflow_df = worked_metrics.withColumn("volume", F.lit(2**63 - 1))
    with pytest.raises(Exception, match="OVERFLOW|overflow"):
        refresh.refresh_models(overflow_df, root)
    assert spark.read.parquet(root).count() == 4


def test_refresh_can_publish_mart_as_catalog_table(spark, worked_metrics, root):
    spark.sql(f"CREATE DATABASE market LOCATION '{root}/database'")
    for source_df in (worked_metrics.limit(1), worked_metrics):
        refresh.refresh_models(source_df, f"{root}/mart", database="market")
    assert spark.table("market.mart_symbol_daily").count() == 4


def test_merge_recovers_from_crash_and_ignores_stale_rows(
    spark, root, crash_while_publishing
):
    target_path = f"{root}/latest"
    initial_rows = [
        make_metric_row("A", "10:00", 1.0),
        make_metric_row("B", "10:00", 2.0),
        make_metric_row(None, None, 3.0),
    ]
    next_day_row = make_metric_row("A", "01-03 10:00", 4.0)
    updates = [make_metric_row("A", "10:00", None), make_metric_row(None, None, 5.0)]
    refresh.merge_revisions(
        make_metrics(spark, *initial_rows, next_day_row), target_path
    )
    next_day_files = list_data_files(f"{target_path}/event_date=2024-01-03")

    crash_while_publishing()
    with pytest.raises(OSError, match="stopped midway"):
        refresh.merge_revisions(make_metrics(spark, *updates), target_path)
    for batch in (updates, initial_rows[:1], []):
        refresh.merge_revisions(make_metrics(spark, *batch), target_path)

    assert rows(spark.read.parquet(target_path), "price") == [
        (None,),
        (2.0,),
        (4.0,),
        (5.0,),
    ]
    assert next_day_files and next_day_files == list_data_files(
        f"{target_path}/event_date=2024-01-03"
    )


def test_merge_reads_only_affected_partitions_for_outlier_dates(spark, root):
    wrong_year_row = make_metric_row(
        "A", "10:00", 1.0, event_time=utc_timestamp("10:00").replace(year=24)
    )
    refresh.merge_revisions(
        make_metrics(spark, wrong_year_row, make_metric_row("A", "10:00")),
        f"{root}/latest",
    )
    for unrelated_file in list_data_files(f"{root}/latest/event_date=2024-01-02"):
        unrelated_file.write_text("corrupted on purpose")
    refresh.merge_revisions(
        make_metrics(spark, wrong_year_row | {"id": 10**9}), f"{root}/latest"
    )
    assert rows(spark.read.parquet(f"{root}/latest/event_date=0024-01-02"), "id") == [
        (10**9,)
    ]


def test_rebuild_overwrites_previous_outputs(spark, root):
    for as_of in (utc_timestamp("01-02 11:00"), utc_timestamp("01-03 11:00")):
        daily_df = rebuilds.rebuild_history(
            table(spark, schemas.QUOTE_SCHEMA, QUOTES), root, as_of
        )
    assert rows(daily_df)[0][2:] == (11.0, 12.0, 10.0, 20.0, 12, 2, as_of)
    assert len(set(rows(read_metrics(spark, f"{root}/stock_metrics"), "id"))) == 2
    assert spark.read.parquet(f"{root}/rejected_quotes").count() == 1
    assert read_json_lines(f"{root}/dq_reports")[-1]["summary"] == "5/7 checks passed"


def test_backfill_overwrites_only_affected_dates(spark, root):
    batches = [
        [
            make_tick_message("A", "10:00", 1.0),
            make_tick_message("A", "01-03 10:00", 2.0),
        ],
        [make_tick_message("B", "01-03 10:07")],
    ]
    for messages in batches:
        ticks_df = decode_messages(table(spark, schemas.MESSAGE_SCHEMA, messages))
        bars_df = rebuilds.backfill_bars(ticks_df, root, duration="5 minutes")
    assert rows(bars_df, "symbol", "window_start") == [
        ("A", utc_timestamp("10:00")),
        ("B", utc_timestamp("01-03 10:05")),
    ]


@pytest.mark.parametrize("plain_files", [False, True])
def test_repair_appends_latest_revisions_and_is_idempotent(spark, root, plain_files):
    existing_rows = [
        make_metric_row("A", "10:00", 1.0),
        make_metric_row("B", "10:00", 1.0),
        make_metric_row("B", "10:00", -1.0),
    ]
    if plain_files:
        make_metrics(spark, *existing_rows).write.mode("append").parquet(root)
    else:
        append_metrics(make_metrics(spark, *existing_rows), root, "load")
    ticks = [
        make_tick_message("A", "10:00", 5.0),
        make_tick_message("B", "10:00", 6.0),
        make_tick_message("TINY", "10:00", 0.001),
    ]
    messages_df = table(spark, schemas.MESSAGE_SCHEMA, ticks)

    repairs_df = rebuilds.repair_bars(messages_df, root, AS_OF)
    assert rows(repairs_df, "symbol", "repair_reason", "superseded_id") == [
        ("B", "bad_price", existing_rows[2]["id"]),
        ("TINY", "missing", None),
    ]
    assert rebuilds.repair_bars(messages_df, root, AS_OF).isEmpty()
    repaired_df = read_metrics(spark, root)
    assert repaired_df.count() == repaired_df.select("id").distinct().count() == 5
    latest_rows = rows(get_latest_revisions(repaired_df), "symbol", "price")
    assert latest_rows == [("A", 1.0), ("B", 6.0), ("TINY", None)]


def test_restore_quarantines_invalid_lines(spark, root):
    # The last two lines are intentionally corrupted.
    line = json.dumps(
        {"symbol": "A", "avg_price": 2.5, "window_start": "2024-01-02T10:00:00"}
    )
    raw_lines = [line.replace("2.5", "1.5"), line, line[:20], '{"symbol": "A"}']
    records = [
        ("raw/epoch_1.json", line_no, text, AS_OF)
        for line_no, text in enumerate(raw_lines, 1)
    ]
    lines_df = table(spark, schemas.STORED_LINE_SCHEMA, records)
    restored_df = rebuilds.restore_from_archive(lines_df, f"{root}/bars", f"{root}/bad")
    assert rows(restored_df, "price", "archived_lines") == [(2.5, 2)]
    assert Path(root, "bars", "event_date=2024-01-02").is_dir()
    quarantined_rows = rows(spark.read.parquet(f"{root}/bad"), "line_no", "reason")
    assert quarantined_rows == [(3, "malformed"), (4, "no_window_start")]


def test_export_file_with_any_invalid_element_is_quarantined(spark, root):
    # All but the first three file bodies are intentionally corrupted.
    record = '{"symbol": "A", "price": NaN, "volume": "3"}'
    bodies = [
        f"[{record}]",
        f"[{record}, {record}]",
        "[]",
        f"[{record}, 1]",
        f"[{record}",
        record,
    ]
    files_df = table(
        spark,
        schemas.STORED_OBJECT_SCHEMA,
        [(f"{i}", body, AS_OF) for i, body in enumerate(bodies)],
    )
    history_df = rebuilds.load_exports(files_df, f"{root}/history", f"{root}/bad")
    assert rows(
        history_df.filter("isnan(price)"), "volume", "copies", "first_file"
    ) == [(None, 3, "0")]
    assert rows(spark.read.parquet(f"{root}/bad"), "object_key") == [
        ("3",),
        ("4",),
        ("5",),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, root):
    raw_lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 300)]
    file_path = Path(root, "a lake", "raw", "big.json")
    file_path.parent.mkdir(parents=True)
    file_path.write_text("\n".join(raw_lines))
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        lines = rows(read_lines(spark, f"{root}/a lake").drop("written_at"))
    assert lines == [
        ("raw/big.json", line_no, text) for line_no, text in enumerate(raw_lines, 1)
    ]


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (
        storage.create_scratch_dir(spark, "test") for _ in range(2)
    )
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir and first_dir.startswith(checkpoint_dir)
