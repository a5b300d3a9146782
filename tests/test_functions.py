import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import utc_timestamp, collect_ordered_rows, rows, table
from tickloom.functions import clock, numbers
from tickloom.functions.market import change_pct, change_direction, is_valid_price


def evaluate_expression(spark, data_type, values, expression):
    df = table(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in collect_ordered_rows(df.select(expression))]


def round_half_up(value: Fraction, places: int) -> Fraction:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(units if value > 0 else -units, 10**places)


def reference_mean(values, places):
    finite_values = [
        Fraction(Decimal(repr(v))) for v in values if v is not None and math.isfinite(v)
    ]
    return (
        float(round_half_up(sum(finite_values) / len(finite_values), places))
        if finite_values
        else None
    )


def grouped(spark, groups, data_type="DOUBLE"):
    records = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    return table(spark, f"g INT, x {data_type}", records)


DOUBLES = st.one_of(
    st.integers(-3000, 3000).map(lambda n: n / 100),
    st.integers(-3000, 3000).map(lambda n: n / 1000),
    st.integers(-(10**14), 10**14).map(lambda n: n / 10**5),
    st.floats(0.1, 1e6),
    st.floats(1e9, 2.0**53),
    st.floats(-1e14, -1e9),
    st.sampled_from([None, math.nan, math.inf, -math.inf]),
)


def test_change_pct_is_exact_to_four_decimal_places(spark):
    cases = {
        (101.0, 100.0): 1.0,
        (1.29, 1.28): 0.7813,
        (1.27, 1.28): -0.7813,
        (1.0, -3.0): -133.3333,
        (5.0, 0.0): None,
        (2e30, 1e30): 100.0,
    }
    prices_df = table(spark, "price DOUBLE, close DOUBLE", list(cases))
    result_df = prices_df.select(change_pct(F.col("price"), F.col("close")))
    assert collect_ordered_rows(result_df) == [
        (expected,) for expected in cases.values()
    ]


def test_truncation_returns_null_outside_bigint_range(spark):
    values = [1500.9, -1.9, -(2.0**63), 2.0**63, math.nan, math.inf, None]
    truncated = evaluate_expression(
        spark, "DOUBLE", values, numbers.truncate_to_bigint(F.col("x"))
    )
    assert truncated == [1500, -1, -(2**63), None, None, None, None]
    assert evaluate_expression(
        spark, "DOUBLE", [None, 2.5], numbers.int_or_zero(F.col("x"))
    ) == [0, 2]


def test_change_direction_and_price_validation_edge_cases(spark):
    values = [0.01, -0.01, 0.0, None, math.nan, 100000.0, 100000.01]
    expected_directions = ["up", "down", "flat", "flat", "up", "up", "up"]
    expected_validity = [True, False, False, None, False, True, False]
    assert (
        evaluate_expression(spark, "DOUBLE", values, change_direction("x"))
        == expected_directions
    )
    assert (
        evaluate_expression(spark, "DOUBLE", values, is_valid_price("x"))
        == expected_validity
    )


def test_parses_only_iso_timestamps_with_date_and_time(spark):
    cases = {
        "2024-01-02T10:00:05.123456": utc_timestamp("10:00:05.123456"),
        "2024-01-02T10:00:05.123456789": utc_timestamp("10:00:05.123456"),
        "2024-01-02 10:00:00": utc_timestamp("10:00"),
        "2024-01-02T10:00": utc_timestamp("10:00"),
        "2024-01-02T10:00Z": utc_timestamp("10:00"),
        "2024-01-02T12:00:00.5+02:00": utc_timestamp("10:00:00.5"),
        "2024-01-02T04:30:00-0530": utc_timestamp("10:00"),
    }
    invalid_inputs = ["2024", "2024-01-02", "10:00", "now", ""]
    invalid_inputs += ["2024-02-30T10:00:00", "2024-01-02T10:00\n"]
    parsed = evaluate_expression(
        spark,
        "STRING",
        [*cases, *invalid_inputs],
        clock.parse_iso_timestamp(F.col("x")),
    )
    assert parsed == [*cases.values(), *[None] * len(invalid_inputs)]


def test_timestamps_are_formatted_and_truncated_in_utc(spark):
    before_epoch = utc_timestamp("23:59:59.5").replace(year=1969)
    timestamps = [
        utc_timestamp("23:59"),
        utc_timestamp("10:00:00.120"),
        before_epoch,
        None,
    ]
    iso_strings = [ts and ts.replace(tzinfo=None).isoformat() for ts in timestamps]
    dates = [ts and ts.date() for ts in timestamps]
    midnights = [
        ts and ts.replace(hour=0, minute=0, second=0, microsecond=0)
        for ts in timestamps
    ]
    assert (
        evaluate_expression(spark, "TIMESTAMP", timestamps, clock.iso_timestamp("x"))
        == iso_strings
    )
    assert (
        evaluate_expression(spark, "TIMESTAMP", timestamps, clock.utc_date("x"))
        == dates
    )
    assert (
        evaluate_expression(spark, "TIMESTAMP", timestamps, clock.trade_date("x"))
        == midnights
    )


def test_age_hours_includes_full_days(spark):
    ages = evaluate_expression(
        spark,
        "TIMESTAMP",
        [utc_timestamp("10:30")],
        clock.age_hours("x", utc_timestamp("01-03 12:00")),
    )
    assert ages == [pytest.approx(25.5)]
