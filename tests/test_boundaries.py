"""Test query boundary conditions against hand-computed results."""

import math
from datetime import timedelta

import pytest

from tests.builders import (
    utc_timestamp,
    make_bars,
    message,
    make_metric_row,
    rows,
    table,
    make_tick_message,
    write_table,
)
from tickloom import schemas
from tickloom.analytics import indicators
from tickloom.feed import prints, traffic
from tickloom.feed.bars import build_revision_log
from tickloom.feed.messages import decode_messages
from tickloom.marts import boards, charts
from tickloom.marts.recovery import parse_archive
from tickloom.quality import coverage, history

DAY = utc_timestamp("00:00").date()


def decode_test_messages(spark, *messages):
    return decode_messages(table(spark, schemas.MESSAGE_SCHEMA, list(messages)))


def with_arrival_time(time, record):
    return record | {"broker_ts": utc_timestamp(time)}


def make_quotes(spark, *quotes):
    return table(
        spark,
        schemas.QUOTE_SCHEMA,
        [("A", price, 1.0, 1.0, 1.0, utc_timestamp(time)) for time, price in quotes],
    )


def test_tick_on_trigger_boundary_belongs_to_next_revision(spark):
    ticks_df = decode_test_messages(
        spark,
        make_tick_message("A", "10:00:09.999999", 1.0),
        make_tick_message("A", "10:00:10", 1.01),
        with_arrival_time("11:00:00", make_tick_message("A", "10:00:59", math.nan)),
    )
    assert rows(
        build_revision_log(ticks_df),
        "revision",
        "trigger_time",
        "avg_price",
        "is_final",
    ) == [
        (1, utc_timestamp("10:00:10"), 1.0, False),
        (2, utc_timestamp("10:00:20"), 1.01, False),
        (3, utc_timestamp("11:00:10"), 1.01, True),
    ]


def test_tick_is_dropped_when_window_end_equals_watermark(spark):
    same_batch_tick, next_batch_tick = (
        with_arrival_time(time, make_tick_message("A", "10:00:59"))
        for time in ("10:01:39", "10:01:40")
    )
    drops_df = traffic.compute_watermark_drops(
        decode_test_messages(
            spark, make_tick_message("B", "10:01:30"), same_batch_tick, next_batch_tick
        )
    )
    actual = rows(drops_df, "delay_seconds", "dropped_ticks")
    assert actual == [(0, 1), (30, 1), (60, 0), (300, 0), (3600, 0)]


def test_message_rate_includes_idle_minutes_and_rounds_half_up(spark):
    first, second = (
        message("", broker_ts=utc_timestamp(time)) for time in ("10:00:59", "10:03:00")
    )
    rates_df = traffic.compute_rate_by_minute(
        table(spark, schemas.MESSAGE_SCHEMA, [first, first, second])
    )
    assert rows(rates_df) == [
        (utc_timestamp("10:00"), 1, 1, 60, 1),
        (utc_timestamp("10:03"), 1, 2, 240, 1),
    ]


def test_candles_exclude_window_end_and_break_ties_by_partition_and_offset(spark):
    tied_ticks = [
        make_tick_message("A", "10:04:59", 3.0) | {"msg_partition": 1},
        make_tick_message("A", "10:04:59", 2.0),
    ]
    candles_df = charts.build_candles(
        decode_test_messages(
            spark, *tied_ticks, *tied_ticks, make_tick_message("A", "10:05", 1.0)
        ),
        (5, 60),
    )
    assert [row[1:] for row in rows(candles_df)] == [
        (5, utc_timestamp("10:00"), 2.0, 3.0, 2.0, 3.0, 2),
        (5, utc_timestamp("10:05"), 1.0, 1.0, 1.0, 1.0, 1),
        (60, utc_timestamp("10:00"), 2.0, 3.0, 1.0, 1.0, 3),
    ]


def test_candles_handle_large_offset_gaps_and_invalid_message_ids(spark):
    schema = "symbol STRING, event_time TIMESTAMP, msg_partition INT, msg_offset BIGINT, price DOUBLE"
    ticks = [
        ("A", utc_timestamp("10:00:01"), 1, 1, 4.0),
        ("A", utc_timestamp("10:00:01"), 0, 10**9, 3.0),
        ("A", utc_timestamp("10:00:30"), 0, 5, 9.0),
        ("A", utc_timestamp("10:00:30"), 0, 5, 1.0),
        ("A", utc_timestamp("10:00:59"), 0, 10**6, 6.0),
        ("A", utc_timestamp("10:00:59"), 0, 7, 5.0),
        ("B", utc_timestamp("10:59"), 0, 8, 2.0),
        ("B", utc_timestamp("10:59"), 0, None, 1.0),
        ("B", utc_timestamp("11:00"), 0, -1, 3.0),
        ("B", utc_timestamp("11:00"), None, 9, 4.0),
        (None, utc_timestamp("10:00"), 0, 10, 1.0),
        ("C", None, 0, 11, 1.0),
        ("C", utc_timestamp("10:00"), 0, 12, None),
    ]
    assert rows(charts.build_candles(table(spark, schema, ticks * 2), (7, 60))) == [
        ("A", 7, utc_timestamp("09:58"), 3.0, 9.0, 1.0, 6.0, 6),
        ("A", 60, utc_timestamp("10:00"), 3.0, 9.0, 1.0, 6.0, 6),
        ("B", 7, utc_timestamp("10:54"), 1.0, 4.0, 1.0, 3.0, 4),
        ("B", 60, utc_timestamp("10:00"), 1.0, 2.0, 1.0, 2.0, 2),
        ("B", 60, utc_timestamp("11:00"), 4.0, 4.0, 3.0, 3.0, 2),
    ]
    assert charts.build_candles(table(spark, schema, [])).isEmpty()


def test_twap_caps_quote_duration_at_next_poll_one_minute_or_midnight(spark):
    tied_quotes = [("23:50:00", 1.0), ("23:50:00", 1.0), ("23:50:00", 3.0)]
    quotes_df = make_quotes(
        spark,
        *tied_quotes,
        ("23:50:30", 4.0),
        ("23:59:50", 10.0),
        ("01-03 00:00:05", 7.0),
    )
    assert [row[2:] for row in rows(charts.compute_daily_twap(quotes_df))] == [
        (3, 100.0, pytest.approx((2 * 30 + 4 * 60 + 10 * 10) / 100)),
        (1, 60.0, 7.0),
    ]


def test_stale_run_requires_three_quotes_and_two_minutes(spark):
    at_threshold = [("10:00", 1.0), ("10:01", 1.0), ("10:02", 1.0)]
    below_threshold = [("10:03", 2.0), ("10:04", 2.0), ("10:04:59.999999", 2.0)]
    quotes_df = make_quotes(
        spark, *at_threshold, *below_threshold, ("10:06", 1.0), ("11:00", 1.0)
    )
    assert rows(prints.find_stale_quote_runs(quotes_df)) == [
        ("A", utc_timestamp("10:00"), utc_timestamp("10:02"), 1.0, 3)
    ]


def test_sinks_are_compared_only_on_archived_days(spark):
    bar_template = '{"symbol": "A", "window_start": "2024-01-02T%s", "avg_price": NaN}'
    lines = [
        bar_template % "10:00:00",
        bar_template % "11:00:00+01:00",
        bar_template % "10:01:00",
        (bar_template % "10:02:00")[:-1],
    ]
    lines_df = table(
        spark,
        schemas.STORED_LINE_SCHEMA,
        [("k", n, line, utc_timestamp("12:00")) for n, line in enumerate(lines)],
    )
    metric_rows = [
        make_metric_row("A", time)
        for time in ("10:00", "10:00", "10:02", "01-01 10:00")
    ]
    comparison_df = coverage.compare_sinks(
        parse_archive(lines_df), table(spark, schemas.METRIC_SCHEMA, metric_rows)
    )
    assert rows(comparison_df) == [(DAY, "A", 1, 1, 1, False)]


def test_bollinger_bands_start_at_twentieth_bar_and_ignore_negligible_breakouts(spark):
    series = {
        "FLAT": [5.0] * 20,
        "HAIR": [5.0] * 19 + [5.0001],
        "JUMP": [5.0] * 19 + [25.0],
    }
    bands_df = indicators.compute_bollinger_bands(make_bars(spark, series)).filter(
        "middle_band IS NOT NULL"
    )
    assert rows(bands_df, "symbol", "upper_band", "band_state") == [
        ("FLAT", 5.0, "inside"),
        ("HAIR", pytest.approx(5.000005 + math.sqrt(19) * 1e-5), "inside"),
        ("JUMP", pytest.approx(6 + 2 * math.sqrt(19)), "above"),
    ]


def test_top_movers_are_ranked_by_closing_change_then_symbol(spark):
    changes = {
        "B": 2.0,
        "A": 2.0,
        "C": 1.0,
        "D": -1.0,
        "E": 0.0,
        "F": math.inf,
        "G": None,
    }
    records = [
        make_metric_row(symbol, "15:00", change_pct=change)
        for symbol, change in changes.items()
    ]
    records += [
        make_metric_row("G", "10:00", change_pct=9.0),
        make_metric_row("D", "16:00", -1.0, change_pct=9.0),
    ]
    movers_df = boards.rank_top_movers(
        table(spark, schemas.METRIC_SCHEMA, records), places=2
    )
    actual = rows(movers_df, "side", "place", "symbol")
    assert actual == [("gainer", 1, "A"), ("gainer", 2, "B"), ("loser", 1, "D")]


def test_sector_changes_are_market_cap_weighted_and_treat_null_change_as_zero(spark):
    closes = {"A": (4.0, 100), "B": (None, 300), "C": (9.0, 0), "Z": (4.0, 400)}
    records = [
        make_metric_row(symbol, "15:00", change_pct=change, market_cap=cap)
        for symbol, (change, cap) in closes.items()
    ]
    symbol_rows = [(1, "A", "x"), (2, "B", "x"), (3, "C", "x"), (4, "A", "y")]
    tables = table(spark, schemas.METRIC_SCHEMA, records), table(
        spark, schemas.SYMBOL_LIST_SCHEMA, symbol_rows
    )
    assert rows(boards.compute_sector_changes(*tables)) == [
        (DAY, None, 3, 800.0, 2.5, "A"),
        (DAY, "unknown", 1, 400.0, 4.0, "Z"),
        (DAY, "x", 2, 400.0, 1.0, "A"),
    ]


def test_malformed_report_counts_as_skipped_run(spark):
    report = '{"total_rows": 1, "errors": [], "status": "PASS"}'
    reports_by_hour = {0: report, 1: report, 2: report[:-1], 5: report}
    files = [
        (
            f"s/dq_reports/{hour}.json",
            body,
            utc_timestamp("10:59") + timedelta(hours=hour),
        )
        for hour, body in reports_by_hour.items()
    ]
    skipped_df = history.find_skipped_runs(
        table(spark, schemas.STORED_OBJECT_SCHEMA, files)
    )
    assert rows(skipped_df) == [
        ("s", utc_timestamp("12:00"), utc_timestamp("14:00"), 3)
    ]
