import itertools
import random

import pytest

from tests.builders import utc_timestamp, make_metric_row, rows, table
from tickloom import schemas
from tickloom.plans import queries
from tickloom.quality import coverage, duplicates, profile
from tickloom.sources.tables import load

AS_OF = utc_timestamp("01-03 12:00")


def test_profile_distinguishes_integers_beyond_double_precision(spark):
    records = [
        make_metric_row("A", "10:00", price, volume=2**60 + i)
        for i, price in enumerate([0.0, -0.0])
    ]
    profile_df = profile.build_daily_profile(
        table(spark, schemas.METRIC_SCHEMA, records), ["price", "volume"]
    )
    assert rows(profile_df, "column_name", "distinct_count") == [
        ("price", 1),
        ("volume", 2),
    ]


def test_gaps_count_minutes_missing_for_all_symbols(spark):
    rng = random.Random(1)
    minutes_by_symbol = {"A": sorted(rng.sample(range(1440), 30)), "B": range(100, 700)}
    active_minutes = {*minutes_by_symbol["A"], *minutes_by_symbol["B"]}
    records = [
        make_metric_row(s, f"{m // 60:02}:{m % 60:02}")
        for s in minutes_by_symbol
        for m in minutes_by_symbol[s]
    ]
    gaps_df = coverage.find_minute_gaps(table(spark, schemas.METRIC_SCHEMA, records))
    assert [row[3:] for row in rows(gaps_df)] == [
        (end - start - 1, len(set(range(start, end)) - active_minutes))
        for start, end in itertools.pairwise(minutes_by_symbol["A"])
        if end - start > 1
    ]


def test_detects_partially_corrupted_and_single_row_replays(spark):
    def make_batch(processed_at, symbols, **overrides):
        return [
            make_metric_row(s, "10:00", processed_at=utc_timestamp(processed_at))
            | overrides
            for s in symbols
        ]

    corrupted_replay = make_batch("10:01:04", [None, "B", "C"]) + make_batch(
        "10:01:04", "D", price=-1.0
    )
    swapped_null_batch = make_batch("10:02", "BCD", price=None, previous_close=10.0)
    low_overlap_batch = make_batch("10:03", "BXY")
    records = (
        make_batch("10:01", [None, *"BCD"])
        + corrupted_replay
        + swapped_null_batch
        + low_overlap_batch
    )
    records += make_batch("10:05", "Z") + make_batch("10:06", "Z")
    assert rows(
        duplicates.find_replayed_batches(table(spark, schemas.METRIC_SCHEMA, records))
    ) == [
        (utc_timestamp("10:01:04"), utc_timestamp("10:01"), 4, 3, 0.75, 4.0, True),
        (utc_timestamp("10:06"), utc_timestamp("10:05"), 1, 1, 1.0, 60.0, False),
    ]


def test_unlisted_symbols_are_matched_after_normalization(spark):
    listed_df = table(
        spark, schemas.SYMBOL_LIST_SCHEMA, [(1, "AB.C", None), (2, "AB.C", "x")]
    )
    symbols = ["AB.C", " ab.c", "ＡＢ．Ｃ", "ABC", None]
    metrics_df = table(
        spark,
        schemas.METRIC_SCHEMA,
        [make_metric_row(symbol, "10:00") for symbol in symbols],
    )
    unlisted_rows = rows(
        duplicates.find_unlisted_symbols(metrics_df, listed_df),
        "symbol",
        "listed_symbol",
    )
    assert unlisted_rows == [(" ab.c", "AB.C"), ("ABC", None), ("ＡＢ．Ｃ", "AB.C")]
