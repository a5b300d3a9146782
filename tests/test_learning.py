"""Test models against synthetic data with known structure and brute-force references."""

import itertools
import math
from datetime import timedelta
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import utc_timestamp, make_bars, read_json_lines, rows, table
from tests.comparing import assert_matches_sql, definitions
from tickloom import schemas
from tickloom.learning import (
    anomalies,
    garch,
    regimes,
    segments,
)
from tickloom.marts.revisions import get_final_bars
from tickloom.sources.tables import load


@pytest.fixture
def sample_bars(spark, sample_dir):
    return get_final_bars(load(spark, sample_dir, "stock_metrics"))


def reference_garch(returns, alpha, beta):
    mean_square = variance = np.mean(returns**2)
    loss = 0.0
    for value in returns:
        loss += math.log(variance) + value**2 / variance
        variance = mean_square * (1 - alpha - beta) + alpha * value**2 + beta * variance
    return loss / len(returns), math.sqrt(variance)


def test_garch_fits_match_reference_across_segments(spark):
    rng = np.random.default_rng(10)
    variance = 1.0
    simulated_returns = []
    for shock in rng.normal(size=3500):
        simulated_returns.append(shock * math.sqrt(variance))
        variance = 0.05 + 0.15 * simulated_returns[-1] ** 2 + 0.8 * variance
    prices = {
        "CLUSTERED": list(50 * np.exp(np.cumsum(simulated_returns) / 1000)),
        "SPIKE": [5.0] * 20 + [500.0] + [5.0] * 20,
    }
    excluded_prices = {"FLAT": [1.0] * 50, "SHORT": [1.0, 2.0] * 15}
    fits = rows(
        garch.fit_garch(make_bars(spark, prices | excluded_prices), segment_rows=1024)
    )

    assert [fit[0] for fit in fits] == list(prices)
    assert fits[0][2:4] == pytest.approx((0.15, 0.8), abs=0.051)
    coarse_grid = [(a / 10, b / 10) for a in range(10) for b in range(10 - a)]
    for symbol, count, alpha, beta, loss, next_volatility in fits:
        returns = np.diff(np.log(prices[symbol]))
        assert count == len(returns) and alpha + beta <= 0.99
        assert (loss, next_volatility) == pytest.approx(
            reference_garch(returns, alpha, beta)
        )
        assert (
            loss
            <= min(reference_garch(returns, *params)[0] for params in coarse_grid)
            + 1e-9
        )


def test_garch_forecasts_use_full_history_for_any_series_length(spark):
    volatility = np.where(np.arange(31_751) % 1500 < 700, 1e-3, 3e-3)
    random_walk = 50 * np.exp(
        (np.random.default_rng(14).normal(size=len(volatility)) * volatility).cumsum()
    )
    prices = {
        str(count): list(random_walk[: count + 1])
        for count in (15_360, 15_365, 16_384, 31_750)
    }
    fits = rows(garch.fit_garch(make_bars(spark, prices)))
    assert len(fits) == len(prices)
    for symbol, _, alpha, beta, *actual in fits:
        expected = reference_garch(np.diff(np.log(prices[symbol])), alpha, beta)
        assert actual == pytest.approx(expected, rel=1e-9)


def test_segments_are_compact_and_new_symbols_can_be_assigned(spark, sample_dir, root):
    bars_df = get_final_bars(
        load(spark, sample_dir, "stock_metrics"), "change_pct", "volume"
    )
    segmented_df = segments.segment_symbols(bars_df, root)
    assert_matches_sql(
        segmented_df.drop("segment"), sample_dir, definitions()["symbol_traits"]
    )

    assignments = rows(segmented_df)
    features, labels = np.array([row[1:4] for row in assignments]), np.array(
        [row[4] for row in assignments]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert distances.min(axis=1).sum() < 0.5 * (features**2).sum()

    assert read_json_lines(f"{root}/evaluation") == [
        {"converged": True, "starts": 1, "segments": 5}
    ]

    new_symbol_df = segmented_df.filter(
        F.col("symbol") == assignments[0][0]
    ).withColumn("symbol", F.lit("NEW"))
    assert rows(segments.assign_segments(new_symbol_df.drop("segment"), root)) == rows(
        new_symbol_df
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_segment_count_matches_distinct_points_up_to_k(spark, root, distinct):
    log_prices = [0.0] * 200 + [0.001, 0.002, 50.0, 9000.0][: distinct - 1]
    schema = "symbol STRING, log_price DOUBLE, abs_change DOUBLE, log_volume DOUBLE"
    features_df = table(
        spark,
        schema,
        [(f"S{i}", log_price, 0.1, 7.0) for i, log_price in enumerate(log_prices)],
    )
    segments.fit_segments(features_df, root)
    assert (
        len(set(rows(segments.assign_segments(features_df, root), "segment")))
        == distinct
    )


def test_flags_injected_anomalies_but_not_stock_splits_or_volatile_symbols(spark, root):
    rng = np.random.default_rng(11)
    injected_anomalies = {
        20: ("price", 1.03),
        40: ("volume", 3),
        60: ("change_pct", -9),
    }
    records = []
    for (symbol, noise_std), minute in itertools.product(
        [("CALM", 1e-4), ("WILD", 0.02)], range(100)
    ):
        split_ratio = 2 if minute >= 80 else 1
        price = 102 * (1 + rng.normal(0, noise_std)) / split_ratio
        bar = {
            "symbol": symbol,
            "event_time": utc_timestamp("10:00") + timedelta(minutes=minute),
        }
        bar |= {
            "price": price,
            "previous_close": 100 / split_ratio,
            "volume": 1000 * split_ratio,
        }
        column, factor = (
            injected_anomalies.get(minute, (None, 1)) if symbol == "CALM" else (None, 1)
        )
        bar |= {column: bar[column] * factor} if column in bar else {}
        bar["change_pct"] = (bar["price"] * split_ratio - 100) * (
            factor if column == "change_pct" else 1
        )
        records.append(bar)
    bars_df = table(
        spark,
        f"symbol STRING, event_time TIMESTAMP, {schemas.MEASURES_SCHEMA}",
        records,
    )
    flagged_df = anomalies.find_anomalies(bars_df, root).filter("is_anomaly")
    assert rows(flagged_df, "symbol", "event_time", "suspect_column") == [
        ("CALM", utc_timestamp("10:00") + timedelta(minutes=minute), column)
        for minute, (column, _) in injected_anomalies.items()
    ]


def test_recovers_simulated_regimes(spark, root):
    is_turbulent = np.arange(2000) % 400 >= 300
    shocks = np.random.default_rng(12).normal(size=(4, 2000)) * np.where(
        is_turbulent, 4, 1
    )
    volatilities = {"A": 1e-4, "B": 2e-4, "C": 5e-4, "D": 1e-3}
    prices = {
        s: list(50 * np.exp(row.cumsum() * volatilities[s]))
        for s, row in zip(volatilities, shocks)
    }
    regimes_df = regimes.find_regimes(
        make_bars(spark, prices | {"FLAT": [1.0] * 2000}), root
    )
    predicted = np.array([row[-1] == "turbulent" for row in rows(regimes_df)])
    assert (predicted == is_turbulent[1:]).mean() > 0.98
    model = regimes.RegimeModel.load(spark, root)
    assert (
        model.turbulent_variance > 5 * model.calm_variance
        and model.onset < model.relief
    )


def test_minutes_with_only_flat_or_outlier_prices_infer_state_from_neighbours(
    spark, root, caplog
):
    random_walk = list(
        50 * np.exp(np.random.default_rng(15).normal(size=200).cumsum() / 1000)
    )
    prices = {
        "A": random_walk[:50]
        + [None] * 3
        + random_walk[53:150]
        + [None] * 3
        + random_walk[153:],
        "FLAT": [None] * 50 + [1.0, 1.0],
        "BAD": [None] * 150 + [1.0, 100.0],
    }
    regime_rows = rows(regimes.find_regimes(make_bars(spark, prices), root))
    assert len(regime_rows) == 199 - 8 + 2
    unobserved_indices = [i for i, row in enumerate(regime_rows) if row[2] is None]
    assert unobserved_indices == [49, 146] and all(
        0 < regime_rows[i][3] < 1 for i in unobserved_indices
    )

    assert regimes.RegimeModel.load(spark, root).converged
    assert not regimes.fit_regime_model(
        regimes.market_days(make_bars(spark, prices)), max_passes=1
    ).converged
    assert "still improving" in caplog.text


def test_regime_detection_ignores_intraday_seasonality(spark, root):
    minute = np.arange(8 * 1440)
    is_peak_hour = minute % 1440 < 60
    is_volatile_day = minute // 1440 == 5
    volatility = np.where(is_peak_hour, 5e-4, 1e-4) * np.where(is_volatile_day, 3, 1)
    random_walks = 50 * np.exp(
        (np.random.default_rng(13).normal(size=(3, len(minute))) * volatility).cumsum(1)
    )
    prices = {
        s: list(np.where(minute % 1440 < 120, walk, None))
        for s, walk in zip("ABC", random_walks)
    }
    regime_rows = rows(regimes.find_regimes(make_bars(spark, prices), root))
    daily_turbulent_share = np.reshape(
        [row[-1] == "turbulent" for row in regime_rows], (8, 119)
    ).mean(axis=1)
    assert daily_turbulent_share == pytest.approx([0, 0, 0, 0, 0, 1, 0, 0], abs=0.05)


def test_state_posteriors_match_brute_force_path_enumeration():
    model = regimes.RegimeModel(1.0, 5.0, onset=0.1, relief=0.3)
    minutes = np.array([0, 1, 4, 5])
    weights = np.array([1, 2, 1, 3])
    mean_squares = np.array([1, 6, 0, 2])
    transition_matrix = np.array([[0.9, 0.1], [0.3, 0.7]])
    variances = np.array([1.0, 5.0])
    joint_probs = np.zeros((4, 2))
    for path in map(list, itertools.product([0, 1], repeat=4)):
        emissions = np.exp(
            -0.5 * weights * (np.log(variances[path]) + mean_squares / variances[path])
        )
        transitions = zip(np.diff(minutes), path, path[1:])
        transition_probs = [
            np.linalg.matrix_power(transition_matrix, gap)[a, b]
            for gap, a, b in transitions
        ]
        joint_probs[range(4), path] += (
            [0.75, 0.25][path[0]] * emissions.prod() * np.prod(transition_probs)
        )

    day = SimpleNamespace(minute=minutes, evidence=weights, power=mean_squares)
    posteriors, _, log_likelihood = model.smooth(day)
    np.testing.assert_allclose(posteriors, joint_probs / joint_probs[0].sum())
    assert log_likelihood == pytest.approx(math.log(joint_probs[0].sum()))
