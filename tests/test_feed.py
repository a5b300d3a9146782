import itertools
import json
import math
from datetime import timedelta

from tests.builders import (
    utc_timestamp,
    message,
    collect_ordered_rows,
    rows,
    table,
    make_tick_message,
)
from tests.comparing import definitions, run_sql
from tickloom import schemas
from tickloom.feed import bars, payloads, queries, traffic
from tickloom.feed.messages import decode_messages, encode_ticks, with_tick_fields
from tickloom.feed.quotes import normalize_quotes, split_quotes
from tickloom.sources.kafka import KafkaTopic, to_message_schema
from tickloom.sources.tables import load


def decode_test_messages(spark, *messages):
    return decode_messages(table(spark, schemas.MESSAGE_SCHEMA, list(messages)))


def make_quotes(spark, measures):
    return table(
        spark,
        schemas.QUOTE_SCHEMA,
        [("A", *row, utc_timestamp("10:00")) for row in measures],
    )


def test_quotes_are_rounded_before_computing_change_pct(spark):
    cases = {
        (101.004, 100.0, 1500.9, 3e12): (101.0, 100.0, 1.0, 1500, 3_000_000_000_000),
        (99.0, 300.0, None, None): (99.0, 300.0, -67.0, 0, 0),
        (0.0, 50.0, -1.5, 10): (0.0, 50.0, -100.0, -1, 10),
        (2.675, 2.0, 10, 10): (2.68, 2.0, 34.0, 10, 10),
        (1.0, 0.005, 10, 10): (1.0, 0.01, 9900.0, 10, 10),
    }
    valid_df, rejected_df = split_quotes(make_quotes(spark, cases))
    assert collect_ordered_rows(
        normalize_quotes(valid_df), *schemas.MEASURE_COLUMNS
    ) == [*cases.values()]
    assert rejected_df.isEmpty()


def test_rejected_quote_gets_first_matching_reason(spark):
    cases = {
        (math.nan, None, 1, 1): "missing_price",
        (math.inf, 0.0, 1, 1): "non_finite_price",
        (10.0, -0.004, math.nan, 1): "zero_previous_close",
        (10.0, 10.0, 2.0**63, math.nan): "bad_volume",
        (10.0, 10.0, None, -math.inf): "bad_market_cap",
    }
    valid_df, rejected_df = split_quotes(make_quotes(spark, cases))
    assert collect_ordered_rows(rejected_df, "reject_reason") == [
        (reason,) for reason in cases.values()
    ]
    assert valid_df.isEmpty()


def test_tick_encoding_round_trips(spark):
    records = [
        (
            'a "b"\\\n',
            0.1 + 0.2,
            1e-7,
            -1e21,
            2**63 - 1,
            -(2**63),
            "2024-01-02T10:00:00",
            "live",
        ),
        ("NaN", None, None, None, None, None, None, None),
        ("ÖＬ 📈", 1.0, 2.0, 3.0, 0, 0, "junk", ""),
    ]
    encoded_df = encode_ticks(table(spark, schemas.TICK_SCHEMA, records))
    assert (
        collect_ordered_rows(
            with_tick_fields(encoded_df, "value"), *schemas.TICK_COLUMNS
        )
        == records
    )
    for (key, value), record in zip(collect_ordered_rows(encoded_df), records):
        assert key.decode() == record[0]
        assert json.loads(value) == dict(zip(schemas.TICK_COLUMNS, record))


def test_payload_must_be_a_single_json_object(spark):
    # Intentionally malformed variants of a valid payload.
    valid_json = '{"symbol": "A", "price": 1}'
    bad_payloads = [
        valid_json[:-1],
        f"{valid_json} x",
        valid_json * 2,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        f"{valid_json}]",
        "null",
    ]
    bad_payloads += [
        " ",
        "1",
        valid_json.replace('"', "'"),
        '{"symbol": "A",}',
        b'{"symbol": "A", "x": "\xe9"}',
    ]
    messages_df = table(
        spark, schemas.MESSAGE_SCHEMA, [message(payload) for payload in bad_payloads]
    )
    assert rows(decode_messages(messages_df), "symbol", "price") == [
        (None, None)
    ] * len(bad_payloads)
    assert rows(payloads.find_dead_letters(messages_df), "reason") == [
        ("malformed",)
    ] * len(bad_payloads)


def test_type_mismatch_does_not_affect_other_fields(spark):
    cases = {
        '{"price": "1.5", "symbol": "A", "volume": 2}': ("A", None, 2),
        '{"price": "Infinity", "symbol": "Infinity", "volume": 1.5}': (
            "Infinity",
            None,
            None,
        ),
        '{"price": -Infinity, "symbol": 7, "volume": 99999999999999999999}': (
            "7",
            -math.inf,
            None,
        ),
        ' {"price": 3, "symbol": [1], "meta": {"volume": 4}, "Volume": 5}\n': (
            "[1]",
            3.0,
            None,
        ),
    }
    ticks_df = decode_test_messages(spark, *map(message, cases))
    assert collect_ordered_rows(ticks_df, "symbol", "price", "volume") == [
        *cases.values()
    ]


def test_dead_letters_preserve_raw_bytes_and_are_deduplicated(spark):
    wrong_key_message = make_tick_message("A", "10:00") | {"msg_key": b"a"}
    messages_by_reason = {
        "bad_price": make_tick_message("A", "10:00", math.nan),
        "empty": message(None),
        "key_mismatch": wrong_key_message,
        "no_event_time": message("{}"),
        "no_symbol": make_tick_message(None, "10:00", None),
    }
    messages_df = table(
        spark,
        schemas.MESSAGE_SCHEMA,
        [
            make_tick_message("A", "10:00"),
            wrong_key_message,
            *messages_by_reason.values(),
        ],
    )
    assert rows(
        payloads.find_dead_letters(messages_df), "reason", "msg_key", "msg_value"
    ) == [
        (reason, msg["msg_key"], msg["msg_value"])
        for reason, msg in messages_by_reason.items()
    ]


def test_field_profile_infers_json_types_and_keeps_last_duplicate_key(spark):
    payload = r'{"price": 1, "price": "1", "a": "{", "b": {"c": 1}, "n": NaN, "\"": "true", "z": null}'
    long_payload = json.dumps({"note": '\\"é' * 20_000})
    messages_df = table(
        spark, schemas.MESSAGE_SCHEMA, [message(payload), message(long_payload)]
    )
    profile_df = payloads.profile_payload_fields(messages_df)
    assert dict(
        rows(
            profile_df.filter("messages = 1 AND NOT expected"),
            "field_name",
            "json_type",
        )
    ) == {
        '"': "string",
        "a": "string",
        "b": "object",
        "n": "number",
        "note": "string",
        "price": "string",
        "z": "null",
    }
    assert profile_df.count() == 7


def test_bars_average_volume_by_default_and_support_sum(spark):
    ticks_df = decode_test_messages(
        spark,
        make_tick_message("A", "10:00:00", 1.0, volume=1),
        make_tick_message("A", "10:00:59.999999", 1.01, volume=2),
        make_tick_message("A", "10:01:00", None, volume=4),
        make_tick_message(None, "10:00:30", 3.0),
        message("{}"),
    )
    columns = ("symbol", "window_end", "avg_price", "total_volume", "event_count")
    assert rows(bars.build_minute_bars(ticks_df), *columns) == [
        (None, utc_timestamp("10:01"), 3.0, None, 1),
        ("A", utc_timestamp("10:01"), 1.01, 2.0, 2),
        ("A", utc_timestamp("10:02"), None, 4.0, 1),
    ]
    summed_df = bars.build_minute_bars(ticks_df, "5 minutes", volume_agg="sum").filter(
        "symbol = 'A'"
    )
    assert rows(summed_df, *columns) == [("A", utc_timestamp("10:05"), 1.01, 7.0, 3)]


def test_metric_rows_store_zero_as_null_by_default(spark):
    bar_df = bars.build_minute_bars(
        decode_test_messages(
            spark, make_tick_message("A", "10:00", 0.004, change_pct=0.0, volume=0)
        )
    )
    columns = ("price", "change_pct", "volume", "source")
    assert rows(bars.to_metric_rows(bar_df), *columns) == [
        (None, None, None, "spark_stream")
    ]
    with_zeros_df = bars.to_metric_rows(bar_df, zero_as_null=False)
    assert rows(with_zeros_df, *columns) == [(0.0, 0.0, 0, "spark_stream")]


def test_finds_offset_gaps_within_and_across_bitmap_words(spark):
    max_offset = 2**63 - 1
    offsets = [
        -70,
        -1,
        0,
        0,
        62,
        *range(64, 256),
        *range(320, 384),
        385,
        2**22,
        max_offset - 2,
        max_offset,
    ]
    arrival_times = {
        offset: utc_timestamp("10:00") + timedelta(seconds=offset % 997)
        for offset in offsets
    }
    messages = [
        message(None, msg_offset=offset, broker_ts=arrival_times[offset])
        for offset in offsets
    ]
    assert rows(
        traffic.find_missing_offsets(table(spark, schemas.MESSAGE_SCHEMA, messages))
    ) == [
        (
            0,
            lower + 1,
            upper - 1,
            upper - lower - 1,
            arrival_times[lower],
            arrival_times[upper],
        )
        for lower, upper in itertools.pairwise(offsets)
        if upper - lower > 1
    ]


def test_overall_rate(spark):
    events_df = spark.range(5)
    assert rows(
        traffic.compute_overall_rate(
            events_df, utc_timestamp("10:00"), utc_timestamp("10:02")
        )
    ) == [(5, 120.0, 3)]
    assert rows(
        traffic.compute_overall_rate(
            events_df, utc_timestamp("10:00"), utc_timestamp("10:00")
        )
    ) == [(5, 0.0, None)]


def test_latency_percentiles_are_within_rank_error_bounds(spark, sample_dir):
    latency_sql = f"""
        SELECT stage, arrival::DATE, list_sort(list((epoch_us(arrival) - epoch_us(event)) / 1e6))
        FROM (
            SELECT 'broker', broker_ts, event_time FROM ({definitions()["decode_ticks"]})
            UNION ALL
            SELECT 'store', processed_at, event_time FROM stock_metrics
        ) AS timed (stage, arrival, event)
        WHERE event IS NOT NULL
        GROUP BY ALL ORDER BY ALL"""
    expected = [
        tuple(row.values()) for row in run_sql(sample_dir, latency_sql).to_pylist()
    ]
    result = rows(queries.latency_percentiles(spark, sample_dir))
    for (*key, sample_count, p50, p95, p99, max_latency), (
        *expected_key,
        latencies,
    ) in zip(result, expected, strict=True):
        assert (key, sample_count, max_latency) == (
            expected_key,
            len(latencies),
            latencies[-1],
        )
        for quantile, value in ((0.5, p50), (0.95, p95), (0.99, p99)):
            min_rank = max(math.floor((quantile - 0.001) * sample_count) - 1, 0)
            max_rank = min(
                math.ceil((quantile + 0.001) * sample_count), sample_count - 1
            )
            assert latencies[min_rank] <= value <= latencies[max_rank]


def test_kafka_options_and_message_schema(spark, empty_dir):
    topic = KafkaTopic("broker.invalid:9092", options={"startingOffsets": "earliest"})
    assert topic.consumer_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "market_data",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert topic.producer_options().items() >= {
        ("kafka.acks", "all"),
        ("kafka.retries", "3"),
    }

    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    messages_df = to_message_schema(
        table(spark, schema, [(b"k", b"v", 1, 2, utc_timestamp("10:00"))])
    )
    assert messages_df.dtypes == load(spark, empty_dir, "tick_messages").dtypes
    assert rows(messages_df) == [(2, 1, b"k", b"v", utc_timestamp("10:00"))]


def test_crafted_payloads_cannot_bypass_strict_parsing(spark):
    # Synthetic payloads covering malformed JSON and parser edge cases.
    cases = {
        '{"symbol": "A", "price": 1},null] junk': (None, None),
        '{"symbol": "A", "price": 1},null\n]': (None, None),
        '{"symbol": "null]", "price": 1, "more": [NaN, null]}': ("null]", 1.0),
        r'{"symbol": "A", "price": "N\u0061N"}': ("A", None),
        r'{"symbol": "A", "price": "\u002DInfinit\u0079"}': ("A", None),
        '{"symbol": 1.50, "price": 1.50}': ("1.50", 1.5),
        r'{"a\"1": 2, "symbol": 1e3}': ("1e3", None),
        '{"symbol": "1000.0"}': ("1000.0", None),
    }
    ticks_df = decode_test_messages(spark, *map(message, cases))
    assert collect_ordered_rows(ticks_df, "symbol", "price") == list(cases.values())
