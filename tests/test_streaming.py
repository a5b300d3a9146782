"""Streaming tests: one input file per micro-batch, with stops, restarts and batch replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    FileStreamSource,
    utc_timestamp,
    list_data_files,
    read_json_lines,
    delete_last_commit,
    message,
    make_metric_row,
    rows,
    table,
    make_tick_message,
)
from tickloom import schemas, storage
from tickloom.marts.metric_table import read_metrics
from tickloom.session import temporary_setting
from tickloom.streaming import (
    alerts,
    breadth,
    ingest,
    live_daily,
    monitors,
    producer,
    sessions,
    ticks,
)
from tickloom.streaming.runner import StreamSettings, await_stream


@pytest.fixture
def inbox(spark, root):
    return FileStreamSource(spark, f"{root}/inbox")


@pytest.fixture
def target(root):
    return f"{root}/output"


@pytest.fixture
def settings(root):
    return StreamSettings(f"{root}/checkpoint", trigger=None, partitions=2)


@pytest.fixture
def run(inbox, target, settings):
    """Deliver the batches, run a stream until it has read them and return the late row count."""

    def deliver_and_run(start_query, *batches, **kwargs) -> int:
        for batch in batches:
            inbox.deliver(*batch)
        return await_stream(start_query(inbox.stream(), target, settings, **kwargs))

    return deliver_and_run


@pytest.fixture
def run_twice(spark, run, settings):
    """Run one batch, delete its commit to simulate a crash, then restart to replay it."""

    def run_and_replay(start_query, batch, **kwargs) -> None:
        with temporary_setting(
            spark, "spark.sql.streaming.noDataMicroBatches.enabled", False
        ):
            run(start_query, batch, **kwargs)
        delete_last_commit(settings.checkpoint)
        run(start_query, **kwargs)

    return run_and_replay


def consumer(messages, target, settings, **options):
    archive = ingest.BarArchive(target)
    metric_sink = ingest.MetricSink(f"{target}/metrics", **options)
    return ingest.start_ingest(messages, archive, metric_sink, settings)


def read_ingested_metrics(spark, target):
    metric_sink = ingest.MetricSink(f"{target}/metrics")
    return ingest.read_ingested(spark, ingest.BarArchive(target), metric_sink)


def test_stream_settings_defaults():
    assert StreamSettings("anywhere") == StreamSettings(
        "anywhere", "30 seconds", "10 seconds"
    )


def test_ingest_writes_each_revision_to_both_sinks_exactly_once(
    spark, run, run_twice, target
):
    run(
        consumer,
        [
            make_tick_message("A", "10:00:05", 10.0, change_pct=0.0),
            make_tick_message("A", "10:00:20", 20.0),
        ],
    )
    run_twice(consumer, [make_tick_message("A", "10:00:40", 60.0)])
    run(consumer, [message("no tick")])

    metrics_df = read_metrics(spark, f"{target}/metrics")
    metric_rows = rows(metrics_df, "id", "processed_at", "price", "change_pct")
    assert [row[2:] for row in metric_rows] == [(15.0, None), (30.0, None)]
    assert metric_rows[0][1] < metric_rows[1][1]
    assert len(list(Path(target).glob("raw/*/*/*/epoch_*"))) == 2
    first_line, second_line = read_json_lines(f"{target}/raw")
    assert second_line["event_count"] == 3
    assert first_line == {
        "symbol": "A",
        "avg_price": 15.0,
        "avg_prev_close": None,
        "avg_change_pct": 0.0,
        "total_volume": None,
        "avg_market_cap": None,
        "window_start": "2024-01-02T10:00:00",
        "window_end": "2024-01-02T10:01:00",
        "event_count": 2,
    }


def test_metric_ids_keep_increasing_with_new_checkpoint(spark, root, target):
    for price in (2.0, 1.0):
        source = FileStreamSource(spark, f"{root}/inbox-{price}")
        source.deliver(make_tick_message("A", "10:00", price))
        new_settings = StreamSettings(
            f"{root}/checkpoint-{price}", None, None, partitions=2
        )
        await_stream(consumer(source.stream(), target, new_settings))
    metric_rows = rows(read_metrics(spark, f"{target}/metrics"), "id", "price")
    assert [price for _, price in metric_rows] == [2.0, 1.0]


def test_small_batch_writes_one_file_per_sink(run, target):
    run(consumer, [make_tick_message(f"S{i}", "10:00") for i in range(50)])
    assert [
        len(list_data_files(f"{target}/{output}")) for output in ("raw", "metrics")
    ] == [1, 1]


def test_restarted_producer_sends_only_new_quotes(spark, inbox, run, target, root):
    inbox.schema = schemas.QUOTE_SCHEMA
    for price in (1.0, None, 2.0):
        quote = ("A", price, 1.0, None, None, utc_timestamp("10:00"))
        run(producer.start_publishing, [quote], quarantine=f"{root}/rejected")
    assert spark.read.parquet(target).count() == 2
    assert spark.read.parquet(f"{root}/rejected").count() == 1


def test_small_backlog_caps_state_partitions_at_default_parallelism(
    spark, inbox, target, root
):
    inbox.deliver(make_tick_message("A", "10:00"))
    with temporary_setting(spark, "spark.sql.shuffle.partitions", "5000"):
        backlog_settings = StreamSettings.for_backlog(
            spark, inbox.path, f"{root}/checkpoint"
        )
        query = ingest.start_bar_revisions(inbox.stream(), target, backlog_settings)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    await_stream(query)
    [state_operator] = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == spark.sparkContext.defaultParallelism
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_state_partitions_scale_with_backlog_size(spark, monkeypatch):
    monkeypatch.setattr(storage, "size_in_bytes", lambda *_: 2**40)
    assert StreamSettings.for_backlog(spark, "source", "checkpoint").partitions == 65536


@pytest.mark.parametrize(
    "size, batch, partitions",
    [(2**33, 2**34, 512), (2**36, 2**34, 1024), (2**42, 2**34, 4096)],
)
def test_batch_and_backlog_bytes_per_state_partition_are_bounded(
    spark, monkeypatch, size, batch, partitions
):
    monkeypatch.setattr(storage, "size_in_bytes", lambda *_: size)
    backlog_settings = StreamSettings.for_backlog(
        spark, "source", "checkpoint", bytes_per_batch=batch
    )
    assert backlog_settings.partitions == partitions


def test_pre_epoch_ticks_are_not_late_in_first_batch(spark, run, target):
    pre_epoch_ticks = [
        make_tick_message("A", "10:00", timestamp=f"{year}-12-31T10:00:30")
        for year in (1700, 1969)
    ]
    assert run(ingest.start_bar_revisions, pre_epoch_ticks[1:]) == 0
    assert run(ingest.start_bar_revisions, pre_epoch_ticks[:1]) == 1
    [(window_start,)] = rows(ingest.read_current_bars(spark, target), "window_start")
    assert window_start == utc_timestamp("12-31 10:00").replace(year=1969)


def test_sink_error_fails_batch_and_retry_completes_it(spark, inbox, target, settings):
    class FailingMetricSink(ingest.MetricSink):
        def __call__(self, *_):
            raise OSError("the table is unreachable")

    inbox.deliver(make_tick_message("A", "10:00"))
    archive = ingest.BarArchive(target, "parquet")
    path = f"{target}/metrics"
    with pytest.raises(StreamingQueryException, match="unreachable"):
        await_stream(
            ingest.start_ingest(
                inbox.stream(), archive, FailingMetricSink(path), settings
            )
        )
    await_stream(
        ingest.start_ingest(inbox.stream(), archive, ingest.MetricSink(path), settings)
    )
    assert rows(archive.read(spark), "window_start", "batch_id") == [
        (utc_timestamp("10:00"), 0)
    ]
    assert read_metrics(spark, path).count() == 1


def test_batch_unpersisted_between_sinks_is_recomputed_exactly(spark, run, target):
    class UnpersistingArchive(ingest.BarArchive):
        def __call__(self, batch):
            super().__call__(batch)
            batch.rows.unpersist(blocking=True)

    def start_query(messages, target, settings):
        metric_sink = ingest.MetricSink(f"{target}/metrics")
        return ingest.start_ingest(
            messages, UnpersistingArchive(target), metric_sink, settings
        )

    run(
        start_query,
        *([make_tick_message("A", "10:00", price)] for price in (1.0, 3.0, 8.0)),
    )
    assert rows(read_metrics(spark, f"{target}/metrics"), "price") == [
        (1.0,),
        (2.0,),
        (4.0,),
    ]


def test_live_stream_stays_active_between_batches(spark, inbox, target, root):
    live_settings = StreamSettings(
        f"{root}/checkpoint", watermark=None, trigger="100 milliseconds"
    )
    query = ingest.start_bar_revisions(inbox.stream(), target, live_settings)
    try:
        for price in (1.0, 3.0):
            inbox.deliver(make_tick_message("A", "10:00", price))
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert rows(ingest.read_current_bars(spark, target), "avg_price") == [(2.0,)]

    with pytest.raises(ValueError, match="another checkpoint"):
        ingest.start_bar_revisions(
            inbox.stream(), target, StreamSettings(f"{root}/new")
        )


def test_open_bars_and_watermark_survive_restart(spark, run, target, settings):
    start_query = ingest.start_bar_revisions
    assert (
        run(
            start_query,
            [
                make_tick_message("B", "10:00:59", 5.0),
                make_tick_message("A", "10:01:30", 40.0),
            ],
        )
        == 0
    )
    assert (
        run(
            start_query,
            [
                make_tick_message("B", "10:00:31", 100.0),
                make_tick_message("A", "10:01:00", 20.0),
            ],
        )
        == 1
    )
    bars_df = ingest.read_current_bars(spark, target)
    assert rows(bars_df, "symbol", "avg_price", "event_count") == [
        ("A", 30.0, 2),
        ("B", 5.0, 1),
    ]
    state_df = spark.read.format("statestore").load(settings.checkpoint)
    assert rows(state_df, "key.symbol") == [("A",)]


def test_bar_is_appended_once_when_window_closes(spark, inbox, run, target, root):
    run(
        ingest.start_closed_bars,
        [
            make_tick_message("A", "10:00:05", 10.0),
            make_tick_message("A", "10:01:29", 1.0),
        ],
    )
    assert spark.read.schema(schemas.BAR_SCHEMA).parquet(target).isEmpty()
    run(
        ingest.start_closed_bars,
        [
            make_tick_message("A", "10:00:50", 20.0),
            make_tick_message("A", "10:01:30", 1.0),
        ],
    )
    run(ingest.start_closed_bars, [make_tick_message("A", "10:00:55", 90.0)])
    assert rows(spark.read.parquet(target), "window_start", "avg_price") == [
        (utc_timestamp("10:00"), 15.0)
    ]

    with pytest.raises(ValueError, match="another checkpoint"):
        ingest.start_closed_bars(inbox.stream(), target, StreamSettings(f"{root}/new"))


def test_tick_archive_writes_each_message_exactly_once(spark, run, run_twice, target):
    run(ticks.start_tick_archive, [make_tick_message("A", "10:00"), message("no tick")])
    run_twice(
        ticks.start_tick_archive,
        [make_tick_message("A", "10:00"), make_tick_message("A", "01-01 10:00")],
    )
    summary_rows = rows(ticks.summarise_archive(ticks.read_tick_archive(spark, target)))
    assert [(date and date.day, count) for date, _, count, *_ in summary_rows] == [
        (None, 1),
        (1, 1),
        (2, 2),
    ]


def test_deduplication_state_survives_restart_until_expiry(
    spark, run, run_twice, target, settings
):
    start_query = ticks.start_distinct_ticks
    nan = float("nan")
    run(
        start_query,
        [
            make_tick_message("A", "10:00", 0.0, change_pct=nan),
            make_tick_message("A", "10:00", 0.0, change_pct=nan),
        ],
    )
    run_twice(
        start_query,
        [
            make_tick_message("A", "10:00", -0.0, change_pct=nan, extra=1),
            make_tick_message("A", "10:00", 2.0),
        ],
    )
    run(start_query, [make_tick_message("A", "11:00", 3.0)])
    assert rows(ticks.read_distinct_ticks(spark, target), "price") == [
        (0.0,),
        (2.0,),
        (3.0,),
    ]
    assert spark.read.format("statestore").load(settings.checkpoint).count() == 1


def test_older_tick_does_not_overwrite_newer_tick(spark, run, run_twice, target):
    run(
        ticks.start_latest_ticks,
        [
            make_tick_message("A", "10:05", 5.0),
            make_tick_message("B", "10:00", 1.0, volume=7),
        ],
    )
    run_twice(
        ticks.start_latest_ticks,
        [make_tick_message("A", "09:00", 9.0), make_tick_message("B", "10:00", 2.0)],
    )
    latest_ticks = rows(
        ticks.read_latest_ticks(spark, target), "symbol", "price", "volume"
    )
    assert latest_ticks == [("A", 5.0, None), ("B", 2.0, None)]


def test_alert_state_survives_batches_restarts_and_replays(
    spark, run, run_twice, target
):
    def make_ticks(symbol, **changes):
        return [
            make_tick_message(symbol, f"10:0{minute_key[1]}", change_pct=value)
            for minute_key, value in changes.items()
        ]

    start_query = alerts.start_price_alerts
    run(start_query, make_ticks("A", m1=3.0, m0=2.0) + make_ticks("B", m0=-2.5, m1=0.9))
    run_twice(
        start_query, make_ticks("A", m0=0.0, m2=1.0, m3=2.2) + make_ticks("B", m2=4.0)
    )
    run(
        start_query,
        [message("no tick")],
        make_ticks("A", m4=0.5, m5=-2.0, m6=0.0, m7=2.1) * 2,
    )
    assert rows(
        alerts.read_price_alerts(spark, target), "symbol", "alert_no", "change_pct"
    ) == [
        ("A", 1, 2.0),
        ("A", 2, -2.0),
        ("A", 3, 2.1),
        ("B", 1, -2.5),
        ("B", 2, 4.0),
    ]


def test_sessions_extend_and_merge_across_batches(
    spark, run, run_twice, target, settings
):
    def read_sessions():
        return rows(sessions.read_feed_sessions(spark, target, settings.checkpoint))

    run(
        sessions.start_feed_sessions,
        [make_tick_message("A", "10:00:00"), make_tick_message("A", "10:02:00.000001")],
    )
    assert len(read_sessions()) == 2
    run_twice(
        sessions.start_feed_sessions,
        [make_tick_message("A", "10:01:45"), make_tick_message("A", "10:04:00.000001")],
    )
    run(
        sessions.start_feed_sessions,
        [make_tick_message("A", "11:00"), make_tick_message("A", "11:02")],
    )
    assert read_sessions() == [
        ("A", utc_timestamp("10:00"), utc_timestamp("10:04:00.000001"), 4),
        ("A", utc_timestamp("11:00"), utc_timestamp("11:02"), 2),
    ]


def test_sliding_windows_update_across_batches(spark, run, run_twice, target):
    run(
        monitors.SLIDING_PRICES.start,
        [make_tick_message("A", "10:00", 1.0), make_tick_message("A", "10:00", 1.0)],
    )
    run_twice(monitors.SLIDING_PRICES.start, [make_tick_message("A", "10:04", 4.0)])
    windows = rows(
        monitors.SLIDING_PRICES.read(spark, target), "window_start", "avg_price"
    )
    assert [mean for _, mean in windows] == [1.0] * 4 + [2.0] + [4.0] * 4


def test_symbol_is_counted_once_per_sector_minute_across_batches(
    spark, run, run_twice, target
):
    symbols_df = table(
        spark, schemas.SYMBOL_LIST_SCHEMA, [(1, "A", "x"), (2, "A", "y"), (3, "B", "x")]
    )
    start_query = breadth.start_sector_breadth
    run(
        start_query,
        [
            make_tick_message("A", "10:00:50", change_pct=1.0),
            make_tick_message("Z", "10:00:55"),
        ],
        symbol_list=symbols_df,
    )
    ticks_behind_watermark = [
        make_tick_message("A", "10:00:01", change_pct=-1.0),
        make_tick_message("B", "10:00:02"),
    ]
    run_twice(start_query, ticks_behind_watermark, symbol_list=symbols_df)
    assert rows(breadth.read_sector_breadth(spark, target)) == [
        ("unknown", utc_timestamp("10:00"), 1, 0, 0, 1),
        ("x", utc_timestamp("10:00"), 2, 1, 1, 1),
    ]


def test_symbol_count_state_is_retained_only_while_window_is_open(
    spark, run, target, settings
):
    # Spark still accepts the third batch because it filters late rows with the first batch's watermark.
    event_times = {"A": "10:00:10", "B": "10:30:00", "C": "10:00:20", "D": "10:00:30"}
    batches = (
        [make_tick_message(symbol, time)] for symbol, time in event_times.items()
    )
    run(
        breadth.start_sector_breadth,
        *batches,
        symbol_list=table(spark, schemas.SYMBOL_LIST_SCHEMA, []),
    )
    counts = rows(breadth.read_sector_breadth(spark, target), "window_start", "symbols")
    assert counts == [(utc_timestamp("10:00"), 2), (utc_timestamp("10:30"), 1)]
    state_df = spark.read.parquet(f"{settings.checkpoint}/carried_state/*")
    assert set(rows(state_df, "window_start")) == {(utc_timestamp("10:30"),)}


def test_feed_crosscheck_buffers_unmatched_window_across_restart(
    spark, run, target, root
):
    quotes = FileStreamSource(spark, f"{root}/quotes", schemas.QUOTE_SCHEMA)
    quotes.deliver(
        *[{"symbol": "A", "last_price": 10.0, "observed_at": utc_timestamp("10:00:10")}]
        * 2
    )
    run(
        monitors.FEED_CROSSCHECK.start,
        [make_tick_message("B", "11:00")],
        quotes=quotes.stream(),
    )
    assert monitors.FEED_CROSSCHECK.read(spark, target).isEmpty()
    run(
        monitors.FEED_CROSSCHECK.start,
        [make_tick_message("A", "10:00:20", 11.0)] * 3,
        quotes=quotes.stream(),
    )
    crosscheck_rows = rows(monitors.FEED_CROSSCHECK.read(spark, target))
    assert crosscheck_rows == [("A", utc_timestamp("10:00"), 2, 3, 10.0, 11.0, True)]


def test_failed_quality_check_does_not_stop_monitor(spark, run, target):
    batches = [make_tick_message("A", "12:01")], [
        message("no tick"),
        make_tick_message(None, "12:02", -1.0, volume=-1),
    ]
    run(monitors.MESSAGE_QUALITY.start, *batches, [make_tick_message("A", "12:05")])
    assert rows(monitors.MESSAGE_QUALITY.read(spark, target)) == [
        (utc_timestamp("12:00"), 3, 1, 1, 1, 1, "FAIL"),
        (utc_timestamp("12:05"), 1, 0, 0, 0, 0, "PASS"),
    ]


def test_daily_aggregates_exclude_superseded_revisions(
    spark, inbox, run, run_twice, target
):
    inbox.schema = schemas.METRIC_SCHEMA
    stale_row = make_metric_row("A", "10:01", 70.0)
    first_batch = [
        make_metric_row("A", "10:00", 99.0),
        make_metric_row("A", "10:01", 2.0),
        make_metric_row("B", "01-03 10:00"),
    ]
    run(live_daily.start_live_daily, first_batch)
    revision_batch = [
        make_metric_row("A", "10:00", 4.0),
        stale_row,
        make_metric_row("B", "01-03 10:00", -1.0),
    ]
    run_twice(live_daily.start_live_daily, revision_batch)
    expected = ("A", utc_timestamp("10:00").date(), 3.0, 4.0, 2.0, 2.0, None, 2)
    assert rows(live_daily.read_live_daily(spark, target)) == [expected]


def test_revision_rewrites_only_affected_hour_partition(spark, inbox, run, target):
    inbox.schema = schemas.METRIC_SCHEMA
    run(
        live_daily.start_live_daily,
        [make_metric_row("A", f"{hour}:00", 1.0) for hour in (10, 11, 12)],
    )
    files_before = list_data_files(f"{target}/bars")
    run(live_daily.start_live_daily, [make_metric_row("A", "11:00", 4.0)])
    assert len(files_before - list_data_files(f"{target}/bars")) == 1
    daily_df = live_daily.read_live_daily(spark, target)
    assert rows(daily_df, "avg_price", "last_price") == [(2.0, 1.0)]
