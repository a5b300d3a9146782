"""Test that built-in streaming queries partition micro-batches and state by backlog size."""

import pytest

from tests.builders import utc_timestamp, rows, make_tick_message, write_table
from tickloom import schemas, storage
from tickloom.session import temporary_setting
from tickloom.sources.tables import table_path
from tickloom.streaming import queries
from tickloom.streaming.runner import await_stream


@pytest.fixture
def batches(monkeypatch):
    """Capture the progress of each micro-batch in the most recent built-in streaming query."""
    progress = []

    def await_and_record(query):
        await_stream(query)
        progress[:] = query.recentProgress

    monkeypatch.setattr(queries, "await_stream", await_and_record)
    return progress


def get_state_partition_counts(batches) -> set[int]:
    return {
        state.numShufflePartitions
        for batch in batches
        for state in batch.stateOperators
    }


def scan_tasks(spark, batches) -> int:
    """Return the number of input scan tasks in the last micro-batch."""
    tracker = spark.sparkContext.statusTracker()
    last_job = tracker.getJobInfo(
        max(tracker.getJobIdsForGroup(str(batches[-1].runId)))
    )
    return tracker.getStageInfo(min(last_job.stageIds)).numTasks


def test_dedup_of_large_backlog_uses_more_state_partitions_than_cores(
    spark, root, batches, monkeypatch
):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(storage, "size_in_bytes", lambda *_: num_partitions * 2**24)
    times = [f"10:{minute:02}" for minute in range(40)]
    messages = [make_tick_message("A", time) for time in times * 2]
    write_table(table_path(root, "tick_messages"), schemas.MESSAGE_SCHEMA, messages)
    deduplicated_df = queries.stream_dedup_ticks(spark, root)
    assert get_state_partition_counts(batches) == {num_partitions}
    assert rows(deduplicated_df, "event_time") == [
        (utc_timestamp(time),) for time in times
    ]


@pytest.mark.parametrize("session_factor", [0, 2])
def test_large_backlog_uses_at_least_as_many_scan_tasks_as_state_partitions(
    spark, root, batches, monkeypatch, session_factor
):
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(storage, "size_in_bytes", lambda *_: num_partitions * 2**24)
    source_path = table_path(root, "tick_messages")
    messages = [make_tick_message("A", "10:00"), make_tick_message("A", "10:01")]
    for file_index in range(2 * num_partitions):
        write_table(
            f"{source_path}/{file_index}.parquet", schemas.MESSAGE_SCHEMA, messages
        )
    session_min_partitions = max(1, session_factor * num_partitions)
    with temporary_setting(
        spark, "spark.sql.files.minPartitionNum", session_min_partitions
    ):
        deduplicated_df = queries.stream_dedup_ticks(spark, root)
        assert spark.conf.get("spark.sql.files.minPartitionNum") == str(
            session_min_partitions
        )
    assert scan_tasks(spark, batches) == max(num_partitions, session_min_partitions)
    assert rows(deduplicated_df, "event_time") == [
        (utc_timestamp("10:00"),),
        (utc_timestamp("10:01"),),
    ]
