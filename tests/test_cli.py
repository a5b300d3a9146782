"""End-to-end tests that run the daily CLI workflow as a scheduler would."""

import json
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    read_json_lines,
    message,
    make_metric_row,
    rows,
    make_tick_message,
    write_table,
)
from tickloom import schemas
from tickloom.cli import main


def run_cli(command_line: str) -> int:
    return main(command_line.split())


def test_ingest_mart_quality_export_and_restore_end_to_end(spark, root, capsys):
    messages = [
        make_tick_message("A", "10:00", 1.0),
        make_tick_message("A", "10:01", 3.0),
        make_tick_message(None, "10:00"),
        message(""),
    ]
    messages_path = write_table(
        f"{root}/messages.parquet", schemas.MESSAGE_SCHEMA, messages
    )
    metrics_arg = f"--metrics {root}/metrics"

    stream_args = f"--checkpoint {root}/checkpoint --trigger none"
    assert (
        run_cli(
            f"ingest --messages {messages_path} --root {root} {metrics_arg} {stream_args}"
        )
        == 0
    )
    assert run_cli(f"refresh-mart {metrics_arg} --target {root}/mart") == 0
    assert rows(spark.read.parquet(f"{root}/mart"), "symbol", "avg_price") == [
        ("A", 2.0)
    ]

    assert run_cli(f"quality-suite {metrics_arg} --mart {root}/mart --root {root}") == 0
    assert json.loads(capsys.readouterr().out)["summary"] == "4/7 checks passed"
    assert (
        run_cli(f"quality-gate {metrics_arg} --root {root} --as-of 2024-01-03T01:00")
        == 1
    )
    assert read_json_lines(f"{root}/dq_reports/2024/01/03/0100")[0]["errors"] == [
        "NULL symbols: 1"
    ]

    assert run_cli(f"export {metrics_arg} --root {root}") == 0
    assert len(read_json_lines(f"{root}/processed")) == 3

    assert (
        run_cli(
            f"restore --root {root} --target {root}/restored --quarantine {root}/bad"
        )
        == 0
    )
    restored_df, metrics_df = (
        spark.read.parquet(f"{root}/{name}") for name in ("restored", "metrics")
    )
    assert rows(restored_df, *schemas.EXPORT_COLUMNS) == rows(
        metrics_df, *schemas.EXPORT_COLUMNS
    )
    assert spark.read.parquet(f"{root}/bad").isEmpty()


_STREAM_ARGS = "--target {out} --checkpoint {root}/checkpoint --trigger none"
_MESSAGE_STREAMS = (
    "closed-bars",
    "tick-archive",
    "distinct-ticks",
    "latest-ticks",
    "price-alerts",
    "feed-sessions",
    "sliding-prices",
    "message-quality",
    "sector-breadth --second-source {symbol_list}",
    "feed-crosscheck --second-source {vendor_quotes}",
)


def test_load_exports_reads_json_lines_and_json_arrays(spark, root):
    lake_dir = f"{root}/lake"
    metrics_path = write_table(
        f"{root}/rows.parquet",
        schemas.METRIC_SCHEMA,
        [make_metric_row("A", "10:00", math.nan)],
    )
    assert (
        run_cli(f"export --metrics {metrics_path} --root {lake_dir} --as-of 2024-01-05")
        == 0
    )

    record = {"symbol": "A", "price": math.nan, "event_time": "2024-01-02T10:00:00"}
    json_array_path = Path(lake_dir, "north/processed/2024/01/05/daily_export.json")
    json_array_path.parent.mkdir(parents=True)
    json_array_path.write_text(
        json.dumps([record | {"source": "spark_stream"}], indent=2)
    )

    assert (
        run_cli(
            f"load-exports --root {lake_dir} --target {root}/out --quarantine {root}/bad"
        )
        == 0
    )
    history_df = spark.read.parquet(f"{root}/out")
    [(price, copies, first_file)] = rows(history_df, "price", "copies", "first_file")
    assert (
        math.isnan(price)
        and copies == 2
        and first_file.startswith("processed/2024/01/05/part-")
    )
