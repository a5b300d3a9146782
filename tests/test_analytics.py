"""Analytics tests for cases that cannot be expressed in SQL or are unlikely in sample data."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_bars, rows, table
from tickloom import schemas
from tickloom.analytics import comovement, indicators, market, risk


@pytest.fixture(scope="module")
def prices():
    """Return 12 price series with a common factor and gaps, plus a constant and a too-short one."""
    rng = np.random.default_rng(8)
    returns = rng.normal(size=(12, 80)) + rng.normal(size=80) * 1.5
    levels = np.where(
        rng.random((12, 80)) < 0.1, None, 50 * np.exp(returns.cumsum(1) / 1000)
    )
    random_walks = {f"S{index:02}": list(series) for index, series in enumerate(levels)}
    return random_walks | {"FLAT": [7.0] * 80, "SHORT": [1.0, 2.0, 3.0]}


@pytest.fixture(scope="module")
def returns(prices):
    random_walks = {
        symbol: series
        for symbol, series in prices.items()
        if symbol not in ("FLAT", "SHORT")
    }
    return np.log(pd.DataFrame(random_walks, dtype=float)).diff()


def test_nearest_peers_match_brute_force_cosine_similarity(spark, prices, returns):
    normalized = returns.fillna(0) / np.sqrt((returns**2).sum())
    cosines = normalized.T @ normalized
    expected = [
        (symbol, rank, peer, pytest.approx(cosine))
        for symbol in cosines
        for rank, (peer, cosine) in enumerate(
            cosines[symbol].drop(symbol).nlargest(5).items(), 1
        )
    ]
    assert (
        rows(comovement.find_nearest_peers(make_bars(spark, prices), tile_size=4))
        == expected
    )


def test_non_overlapping_symbols_are_peers_with_zero_similarity(spark):
    series = [1.0, 2.0] * 11
    bars_df = make_bars(spark, {"EARLY": series, "LATE": [None] * 40 + series})
    expected = [("EARLY", 1, "LATE", 0.0), ("LATE", 1, "EARLY", 0.0)]
    assert rows(comovement.find_nearest_peers(bars_df, tile_size=1)) == expected


def test_correlations_use_only_overlapping_timestamps(spark, prices, returns):
    # HALTED's price changes initially but is constant while LATE trades.
    extra_prices = {
        "HALTED": [5.0, 6.0, 4.0] + [4.0] * 60,
        "LATE": [None] * 10 + prices["S00"][10:],
    }
    sectors = [(n, symbol, "x") for n, symbol in enumerate(returns)]
    symbols_df = table(
        spark,
        schemas.SYMBOL_LIST_SCHEMA,
        [*sectors, (20, "HALTED", "y"), (21, "LATE", "y")],
    )
    correlations_df = comovement.compute_sector_correlations(
        make_bars(spark, prices | extra_prices), symbols_df, tile_size=5
    )
    matrix = returns.corr()
    expected = [("HALTED", "LATE", None)]
    expected += [
        (a, b, pytest.approx(matrix[a][b])) for a in matrix for b in matrix if a < b
    ]
    assert rows(correlations_df, "symbol_a", "symbol_b", "correlation") == expected


def test_clusters_are_transitive_across_tiles(spark):
    # Each sine wave is linked only to those one step out of phase with it. D's outlier falls on
    # a day when no other symbol has data.
    phases = {"E": 0, "B": 1, "D": 2, "A": 3, "C": 4, "LONE": 8}
    changes = [
        (
            symbol,
            date(2024, 1, 1) + timedelta(days=day),
            math.sin((day + phase) * math.pi / 6),
        )
        for symbol, phase in phases.items()
        for day in range(12)
    ]
    changes += [("FLAT", day, None) for _, day, _ in changes[:12]]
    changes += [("D", date(2024, 2, 1), 1e12)]
    closes_df = table(
        spark, "symbol STRING, trade_day DATE, change_pct DOUBLE", changes
    )
    assert rows(comovement.find_correlation_clusters(closes_df, tile_size=2)) == [
        ("A", "A", 5, 2),
        ("B", "A", 5, 2),
        ("C", "A", 5, 1),
        ("D", "A", 5, 2),
        ("E", "A", 5, 1),
        ("FLAT", "FLAT", 1, 0),
        ("LONE", "LONE", 1, 0),
    ]


def test_factor_loadings_match_leading_eigenvector(spark, prices, returns):
    centred = (returns - returns.mean()).fillna(0)
    normalized = centred / np.sqrt((centred**2).sum())
    eigenvalues, eigenvectors = np.linalg.eigh(normalized.T @ normalized)
    leading_eigenvector = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    assert rows(comovement.compute_factor_loadings(make_bars(spark, prices))) == [
        (
            symbol,
            pytest.approx(loading, abs=1e-9),
            pytest.approx(eigenvalues[-1] / 12, abs=1e-9),
        )
        for symbol, loading in zip(returns, leading_eigenvector)
    ]


def test_macd_is_accurate_over_long_history_at_high_prices(spark):
    random_walk = pd.Series(
        99_000 + np.random.default_rng(9).normal(0, 5, 12_000).cumsum().round(2)
    )
    fast, slow = (random_walk.ewm(span=span, adjust=False).mean() for span in (12, 26))
    signal = (fast - slow).ewm(span=9, adjust=False).mean()
    actual = [
        row[2:]
        for row in rows(
            indicators.compute_macd(make_bars(spark, {"A": list(random_walk)}))
        )
    ]
    assert actual[0] == (random_walk[0], random_walk[0], 0, 0)
    np.testing.assert_allclose(
        actual, np.c_[fast, slow, fast - slow, signal], rtol=0, atol=1e-9
    )


def test_rsi_carries_forward_through_long_halt(spark):
    series = {
        "HALT": [10.0, 13.0] + [12.0] * 3000,
        "FLAT": [5.0] * 15,
        "SHORT": [1.0, 2.0] * 7,
    }
    actual = rows(
        indicators.compute_rsi(make_bars(spark, series, step_minutes=60)),
        "symbol",
        "rsi",
    )
    assert actual == [("FLAT", None)] + [("HALT", pytest.approx(75))] * 2988


def test_equal_moving_averages_do_not_cross_despite_floating_point_error(spark):
    repeating = [0.1, 0.2, 0.3, 0.7, 1.105] * 12
    perturbed = [1.0] * 19 + [0.99] + [1.0] * 25 + [0.9999999999999999]
    crossovers_df = indicators.find_crossovers(
        make_bars(spark, {"EVEN": repeating, "NUDGED": perturbed})
    )
    assert [(row[0], row[2]) for row in rows(crossovers_df)] == [
        ("NUDGED", "up"),
        ("NUDGED", "down"),
    ]


def test_beta_is_null_against_constant_market(spark, prices):
    betas_df = market.compute_betas(
        make_bars(spark, {symbol: prices[symbol] for symbol in ("FLAT", "S00")})
    )
    expected = [("FLAT", 0.0, 0.0, None), ("S00", None, None, None)]
    assert rows(betas_df, "symbol", "beta", "alpha", "r_squared") == expected


def test_max_drawdown_ties_resolve_to_earliest(spark):
    series = {
        "RISES": [1.0, 2.0],
        "SINKS": [4.0, 3.0],
        "TWICE": [8.0, 8.0, 4.0, 8.0, 10.0, 5.0],
    }
    actual = rows(
        risk.compute_max_drawdowns(make_bars(spark, series, step_minutes=10_000))
    )

    def to_bar_index(timestamp):
        return timestamp and (timestamp - actual[0][1]) // timedelta(minutes=10_000)

    assert [
        (to_bar_index(row[1]), to_bar_index(row[3]), row[5], to_bar_index(row[6]))
        for row in actual
    ] == [
        (0, 0, 0.0, 1),
        (0, 1, 0.25, None),
        (0, 2, 0.5, 3),
    ]
