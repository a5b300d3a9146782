"""Tests for maintenance jobs: the serving mart, compaction and dead-letter reprocessing."""

import math
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    utc_timestamp,
    list_data_files,
    message,
    rows,
    table,
    make_tick_message,
)
from tickloom import schemas, storage
from tickloom.cli import main
from tickloom.feed.messages import decode_messages
from tickloom.feed.payloads import find_dead_letters
from tickloom.plans import publishing
from tickloom.sinks import compaction
from tickloom.sinks.batch_log import append_batch, read_batches, read_latest_records
from tickloom.sinks.compaction import BatchFolders

READING_SCHEMA = "symbol STRING, seen TIMESTAMP, price DOUBLE"


@pytest.fixture
def log(spark, root):
    """Write a log of five batches. The second spans midnight, and the last updates the first."""
    batch_times = [
        ["10:00", "10:00"],
        ["23:59", "01-03 00:01"],
        ["01-03 08:00"],
        ["01-03 09:00"],
    ]
    for batch_id, timestamps in enumerate([*batch_times, ["01-04 10:00"]]):
        readings = [
            ("ABCDA"[batch_id], utc_timestamp(ts), float(batch_id)) for ts in timestamps
        ]
        append_batch(table(spark, READING_SCHEMA, readings), root, batch_id)
    return BatchFolders(spark, root, f"{READING_SCHEMA}, batch_id BIGINT")


def test_compaction_preserves_rows_and_retires_compacted_folders(spark, log, root):
    rows_before = rows(read_batches(spark, root, READING_SCHEMA))
    assert log.compact("seen", utc_timestamp("01-03 09:00")) == 5
    first_run_files = list_data_files(f"{root}/_compacted")
    assert sorted(file.parts[-3][-5:] for file in first_run_files) == ["01-02", "01-03"]

    command = f"compact --target {root} --time-column seen --cutoff 2024-01-04 --retired {root}/_r/list"
    assert main(command.split()) == 0
    retired_batches = rows(spark.read.parquet(f"{root}/_r/list"))
    assert [batch_id for batch_id, _ in retired_batches] == [0, 1, 2, 3]
    assert first_run_files < list_data_files(f"{root}/_compacted")
    for _, folder in retired_batches:
        shutil.rmtree(urlparse(folder).path)

    append_batch(
        table(spark, READING_SCHEMA, [("C", utc_timestamp("01-03 08:00"), 2.0)]),
        root,
        2,
    )
    assert log.compact("seen", utc_timestamp("01-04 00:00")) == 0
    assert rows(read_batches(spark, root, READING_SCHEMA)) == rows_before
    assert rows(read_latest_records(spark, root, READING_SCHEMA, ["symbol"]), "price")[
        -1
    ] == (4.0,)


def test_batch_folder_is_not_read_after_compaction(spark, log, root):
    rows_before = rows(read_batches(spark, root, READING_SCHEMA))
    assert log.compact("seen", utc_timestamp("01-03 00:00")) == 2
    # Simulate a corrupt Parquet file.
    Path(root, "batch_id=0", "part-damaged.parquet").write_text("not a Parquet file")
    assert rows(read_batches(spark, root, READING_SCHEMA)) == rows_before
    assert log.compact("seen", utc_timestamp("01-05 00:00")) == 5
    assert rows(read_batches(spark, root, READING_SCHEMA)) == rows_before


def test_batches_with_special_character_names_are_compacted_once_across_scans(
    spark, root, monkeypatch
):
    monkeypatch.setattr(compaction, "_FOLDERS_PER_SCAN", 3)
    names = ["a b", "a+b", "a%2Bb", "raw/1:2", "{x,y}*"]
    schema = f"{READING_SCHEMA}, batch STRING"
    readings = [
        ("A", utc_timestamp(f"1{hour}:00"), 1.0, name)
        for hour, name in enumerate(names)
    ]
    table(spark, schema, readings).write.parquet(f"{root}/log", partitionBy="batch")
    batch_folders = BatchFolders(spark, f"{root}/log", schema, "batch")
    assert [
        batch_folders.compact("seen", utc_timestamp(cutoff))
        for cutoff in ("11:00", "14:00")
    ] == [1, 3]
    assert rows(batch_folders.read()) == [
        (*reading, reading is not readings[-1]) for reading in readings
    ]
    entries = sorted(entry.name for entry in Path(root, "log").glob("[!.]*"))
    assert sorted(storage.iter_entry_names(spark, f"{root}/log", page=4)) == entries


@pytest.mark.parametrize("fault", ["crash", "mismatch"])
def test_failed_compaction_does_not_affect_readers(log, monkeypatch, fault):
    def simulate_crash(*_):
        raise OSError("stopped midway")

    rows_before = rows(log.read())
    original_method = BatchFolders._folded
    with monkeypatch.context() as patch, pytest.raises(OSError, match="midway|differ"):
        if fault == "crash":
            patch.setattr(storage, "touch", simulate_crash)
        else:
            patch.setattr(
                BatchFolders,
                "_folded",
                lambda *args: original_method(*args).filter("price > 0"),
            )
        log.compact("seen", utc_timestamp("01-05 00:00"))
    assert rows(log.read()) == rows_before and log.retired_batches().isEmpty()
    assert log.compact("seen", utc_timestamp("01-05 00:00")) == len(rows_before)
    assert rows(log.read()) == [(*row[:-1], True) for row in rows_before]


def test_recoverable_dead_letters_are_repaired_and_published_once(spark, root):
    # Synthetic invalid messages.
    recoverable = [
        make_tick_message(None, "10:00", 1.0, change_pct=math.inf)
        | {"msg_key": " ö".encode()},
        make_tick_message("B", "10:00", "2.5e1"),
        make_tick_message("C", "10:00", 3.0) | {"msg_key": b"wrong"},
    ]
    unrecoverable = [
        make_tick_message("D", "10:00", price)
        for price in (" 1", "01", "1\n", "NaN", "-1", None)
    ]
    unrecoverable += [
        make_tick_message(None, "10:00") | {"msg_key": key} for key in (b"", b"\xff")
    ] + [message("{")]
    dead_letters_df = find_dead_letters(
        table(spark, schemas.MESSAGE_SCHEMA, recoverable + unrecoverable)
    )
    dead_letters_df = storage.materialize(dead_letters_df, "letters")

    class FakeTopic(list):
        def send(self, messages):
            self.extend(
                rows(messages.select("key", F.col("headers.key").alias("headers")))
            )

    topic = FakeTopic()
    for _ in range(2):
        publishing.reprocess_dead_letters(
            dead_letters_df, f"{root}/retry", f"{root}/parked", topic
        )
    assert topic == [
        (key.encode(), ["msg_partition", "msg_offset"]) for key in (" ö", "B", "C")
    ]
    retry_df = spark.read.parquet(f"{root}/retry")
    ticks = rows(decode_messages(retry_df), "symbol", "price", "change_pct")
    assert ticks == [(" ö", 1.0, math.inf), ("B", 25.0, None), ("C", 3.0, None)]
    assert find_dead_letters(retry_df).isEmpty()
    parked_rows = rows(spark.read.parquet(f"{root}/parked"), "msg_offset", "msg_value")
    assert parked_rows == [
        (msg["msg_offset"], msg["msg_value"]) for msg in unrecoverable
    ]
