"""Builders for small synthetic tables and streams used in tests."""

import itertools
import json
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.sources.tables import stream_table

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_sequence_counter = itertools.count(1)


def utc_timestamp(text: str) -> datetime:
    """Parse "MM-DD HH:MM:SS" as a UTC timestamp in 2024. "HH:MM:SS" defaults to 2 January."""
    datetime_str = text if " " in text else f"01-02 {text}"
    return datetime.fromisoformat(f"2024-{datetime_str}").replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, records: list) -> pa.Table:
    """Build an Arrow table from tuples in schema order or dicts. Missing fields are null."""
    types = {
        name: _ARROW_TYPES[sql_type]
        for name, sql_type in schemas.field_types(schema).items()
    }
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(types, row)) for row in records
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(types))


def table(spark: SparkSession, schema: str, records: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def write_table(path: str, schema: str, records: list) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, records), path)
    return path


def collect_ordered_rows(df: DataFrame, *columns: str) -> list[tuple]:
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    collected = collect_ordered_rows(df, *columns)
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def read_json_lines(directory: str) -> list[dict]:
    """Read the records from all JSON part files under a directory, in path order."""
    files = sorted(Path(directory).rglob("part-*.json"))
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def list_data_files(directory: str) -> set[Path]:
    return {
        path for path in Path(directory).rglob("part-*") if "_journal" not in path.parts
    }


def message(value: bytes | str | None, key: bytes | None = b"A", **fields) -> dict:
    return {
        "msg_offset": next(_sequence_counter),
        "msg_partition": 0,
        "msg_key": key,
        "msg_value": value.encode() if isinstance(value, str) else value,
        "broker_ts": utc_timestamp("12:00"),
    } | fields


def make_tick_message(
    symbol: str | None, event_time: str, price: float | None = 10.0, **fields
) -> dict:
    """Build a well-formed tick message whose broker timestamp equals its event time."""
    timestamp = utc_timestamp(event_time).replace(tzinfo=None).isoformat()
    payload = {
        "symbol": symbol,
        "price": price,
        "timestamp": timestamp,
        "source": "live",
    } | fields
    return message(
        json.dumps(payload),
        symbol and symbol.encode(),
        broker_ts=utc_timestamp(event_time),
    )


def make_metric_row(
    symbol: str | None, event_time: str | None, price: float | None = 10.0, **fields
) -> dict:
    """Build a metric row. Later calls give newer revisions unless ``processed_at`` is set."""
    return {
        "id": next(_sequence_counter),
        "symbol": symbol,
        "price": price,
        "event_time": event_time and utc_timestamp(event_time),
        "processed_at": utc_timestamp("01-05 00:00"),
        "source": "spark_stream",
    } | fields


def make_bars(
    spark: SparkSession, prices: dict[str, list], step_minutes: int = 1
) -> DataFrame:
    """Build finalized bars from each symbol's prices, where None marks a missing bar.

    Each series starts shortly before a Thursday, the boundary between weekly blocks.
    """
    records = [
        (
            symbol,
            utc_timestamp("01-03 23:30") + timedelta(minutes=step_minutes * index),
            price,
        )
        for symbol, series in prices.items()
        for index, price in enumerate(series)
        if price is not None
    ]
    return table(spark, "symbol STRING, event_time TIMESTAMP, price DOUBLE", records)


class FileStreamSource:
    """A directory-backed stream that reads one file per micro-batch, in write order."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str = schemas.MESSAGE_SCHEMA
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        Path(path).mkdir(parents=True)

    def deliver(self, *records: dict) -> None:
        sequence_number = next(_sequence_counter)
        file_path = write_table(
            f"{self.path}/{sequence_number}.parquet", self.schema, list(records)
        )
        os.utime(file_path, (1_700_000_000 + sequence_number,) * 2)

    def stream(self) -> DataFrame:
        return stream_table(self.spark, self.path, self.schema, files_per_batch=1)


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
