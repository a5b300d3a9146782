"""Data skew tests on synthetic rows.

A third of the rows are duplicates of one row, and no single task may receive all of them.
"""

from pathlib import Path
from statistics import median

from pyspark.sql import functions as F

from tests.builders import list_data_files, rows, make_tick_message, write_table
from tests.skew import max_shuffle_partition_rows, without_rescue
from tickloom import schemas
from tickloom.feed.traffic import find_missing_offsets
from tickloom.marts.charts import build_candles
from tickloom.operators.asof import asof_join
from tickloom.operators.components import flatten_once
from tickloom.operators.crowds import number_hot_key_rows
from tickloom.session import temporary_setting
from tickloom.sinks.files import replace_partitions
from tickloom.sources.objects import read_lines
from tickloom.sources.tables import stream_table
from tickloom.streaming.runner import StreamSettings, await_stream
from tickloom.streaming.ticks import read_tick_archive, start_tick_archive

NUM_ROWS = 6000
NUM_DUPLICATES = NUM_ROWS // 3


def make_skewed_ids(spark):
    """Return IDs below ``NUM_ROWS`` as column ``n``, replacing every multiple of three with 0."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS n"
    )


def test_plain_join_sends_hot_key_to_one_partition(spark):
    with without_rescue(spark):
        assert (
            max_shuffle_partition_rows(
                make_skewed_ids(spark).join(spark.range(9).toDF("n"), "n")
            )
            >= NUM_DUPLICATES
        )


def test_numbers_only_hot_key_rows_regardless_of_partitioning(spark):
    values = (
        [("a", 1)] * 7
        + [("b", 1)] * 3
        + [("c", 9), ("d", 2), ("d", 2)]
        + [(None, 1)] * 5
    )
    expected = [(None, 0)] * 5 + [("a", n) for n in range(1, 8)] + [("b", 0)] * 3
    expected += [("c", 0), ("d", 1), ("d", 2)]
    input_df = spark.createDataFrame(values, "key STRING, load INT")
    assert (
        rows(number_hot_key_rows(input_df, ["key"], "n", F.col("load"), 3), "key", "n")
        == expected
    )
    with without_rescue(spark):
        numbered_df = number_hot_key_rows(
            input_df.repartition(3), ["key"], "n", F.col("load"), 3
        )
        assert rows(numbered_df, "key", "n") == expected
    assert number_hot_key_rows(
        input_df.limit(0), ["key"], "n", F.col("load"), 3
    ).isEmpty()


def test_asof_join_avoids_skew_on_hot_timestamp(spark):
    left_df = make_skewed_ids(spark).selectExpr(
        "'a' AS key", "timestamp_seconds(n) AS asked", "n"
    )
    right_df = spark.range(0, NUM_ROWS, 100).selectExpr(
        "'a' AS key", "timestamp_seconds(id) AS at", "id"
    )
    with without_rescue(spark):
        joined_df = asof_join(
            left_df, right_df, ["key"], "asked", "at", F.col("id"), "best", lane_rows=50
        )
        assert max_shuffle_partition_rows(joined_df) < NUM_DUPLICATES / 2
        assert rows(joined_df, "n", "best") == [
            (n, n // 100 * 100) for n, in rows(make_skewed_ids(spark))
        ]


def test_asof_join_avoids_skew_on_hot_hour_with_tied_right_timestamps(spark):
    ids_df = spark.range(NUM_ROWS, numPartitions=16).selectExpr("'a' AS key", "id")
    left_df = ids_df.selectExpr("key", "timestamp_seconds(id div 2) AS asked")
    right_df = ids_df.withColumn("at", F.timestamp_seconds(F.lit(0)))
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        joined_df = asof_join(
            left_df, right_df, ["key"], "asked", "at", F.col("id"), "best", lane_rows=50
        )
        assert max_shuffle_partition_rows(joined_df) < NUM_ROWS / 4
        assert rows(joined_df, "best") == [(NUM_ROWS - 1,)] * NUM_ROWS


def test_find_missing_offsets_avoids_skew_on_duplicates_next_to_gap(spark):
    messages_df = make_skewed_ids(spark).selectExpr(
        "0 AS msg_partition",
        "if(n = 0, -5, n - n div 3) AS msg_offset",
        "timestamp_seconds(n) t",
    )
    with without_rescue(spark):
        gaps_df = find_missing_offsets(messages_df.withColumnRenamed("t", "broker_ts"))
        assert max_shuffle_partition_rows(gaps_df) < NUM_DUPLICATES / 2
        assert rows(gaps_df, "first_missing", "last_missing", "missing_count") == [
            (-4, 0, 5)
        ]


def test_candles_deduplicate_redelivered_ticks_without_skew(spark):
    ticks_df = make_skewed_ids(spark).selectExpr(
        "string(n % 500) AS symbol",
        "timestamp_seconds(0) AS event_time",
        "0 AS msg_partition",
        "n AS msg_offset",
        "n + 1D AS price",
    )
    expected_df = ticks_df.groupBy("symbol").agg(
        F.max("price"), F.count_distinct("msg_offset")
    )
    with without_rescue(spark):
        candles_df = build_candles(ticks_df, [1])
        assert max_shuffle_partition_rows(candles_df) < NUM_DUPLICATES / 2
        assert rows(candles_df, "symbol", "close_price", "ticks") == rows(expected_df)


def test_replace_partitions_splits_only_skewed_partition_across_tasks(spark, root):
    skewed_df = spark.range(600_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 150) AS day"
    )
    with (
        temporary_setting(spark, "spark.sql.shuffle.partitions", "64"),
        temporary_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"
        ),
    ):
        replace_partitions(skewed_df.withColumn("price", F.lit(1.0)), root, "day")
    file_counts = {
        day_dir.name: len(list_data_files(day_dir))
        for day_dir in Path(root).glob("day=*")
    }
    assert file_counts.pop("day=0") > 1 and median(file_counts.values()) == 1
    assert spark.read.parquet(root).count() == 600_000


def test_read_lines_numbers_lines_across_file_splits_without_skew(spark, root):
    Path(root, "large.json").write_text(
        "".join(f"{n}\n" for n in range(1, NUM_ROWS + 1))
    )
    Path(root, "small.json").write_text("1\n2\n")
    with without_rescue(spark), temporary_setting(
        spark, "spark.sql.files.maxPartitionBytes", "1k"
    ):
        lines_df = read_lines(spark, root)
        assert max_shuffle_partition_rows(lines_df) < NUM_ROWS / 4
        actual = rows(lines_df, "object_key", "line_no", "line_text")
    line_counts = {"large.json": NUM_ROWS, "small.json": 2}
    assert actual == [
        (name, n + 1, str(n + 1))
        for name in line_counts
        for n in range(line_counts[name])
    ]


def test_flatten_once_avoids_skew_on_high_degree_nodes(spark):
    hub_size = 20_000
    in_edges_df = spark.range(2, hub_size).selectExpr(
        "id AS node", "if(id = 2, 1, 2) AS parent"
    )
    out_edges_df = spark.range(hub_size, 2 * hub_size).selectExpr(
        f"{2 * hub_size}L AS node", "id AS parent"
    )
    with without_rescue(spark):
        flattened_df = flatten_once(in_edges_df.union(out_edges_df))
        assert max_shuffle_partition_rows(flattened_df) < hub_size / 8
        assert set(rows(flattened_df, "parent")) == {(1,), (hub_size,)}


def test_tick_archive_coalesces_small_partition_and_splits_large_one(spark, root):
    for file_index in range(8):
        messages = [make_tick_message("A", "10:00", float(n)) for n in range(500)] + [
            make_tick_message("A", "01-01 10:00")
        ]
        write_table(f"{root}/in/{file_index}.parquet", schemas.MESSAGE_SCHEMA, messages)
    settings = StreamSettings(f"{root}/checkpoint", trigger=None, partitions=64)
    with temporary_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"
    ):
        stream_df = stream_table(spark, f"{root}/in", schemas.MESSAGE_SCHEMA)
        await_stream(start_tick_archive(stream_df, f"{root}/out", settings))
    small_partition_files, large_partition_files = (
        list_data_files(f"{root}/out/event_date=2024-01-0{day}") for day in (1, 2)
    )
    assert len(small_partition_files) == 1 < len(large_partition_files)
    assert read_tick_archive(spark, f"{root}/out").count() == 8 * 501
