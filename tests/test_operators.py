"""Test that partitioned operators match a single-pass computation over each full group."""

import itertools
import math
import random
import statistics
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import utc_timestamp, rows, table
from tests.skew import count_shuffled_rows, without_rescue
from tickloom.operators.asof import asof_join
from tickloom.operators.components import connected_components
from tickloom.operators.eigen import block_lanczos
from tickloom.operators.keyed import latest_by, skew_safe_lookup, with_serial_ids
from tickloom.operators.quantiles import (
    count_values,
    exact_medians,
    summarize_lower_tails,
)
from tickloom.operators.series import (
    Series,
    with_running_aggregates,
    earlier,
    find_runs,
    with_sliding_windows,
    so_far,
)
from tickloom.operators.smoothing import DecayedSum, with_decayed_sums
from tickloom.operators.tiles import DOT_PRODUCT, prepare_vectors, reduce_blocks
from tickloom.session import temporary_setting

POINT_SCHEMA = "key STRING, step BIGINT, value BIGINT"


@pytest.fixture(scope="module")
def points():
    """Return rows for dense, sparse (nearly empty blocks), constant and single-row series."""
    rng = random.Random(5)
    steps_by_key = {
        "dense": range(200),
        "sparse": sorted(rng.sample(range(900), 60)),
        "one": [7],
    }
    random_points = [
        (key, step, rng.choice([1, 1, 2, 3]))
        for key in steps_by_key
        for step in steps_by_key[key]
    ]
    return sorted(random_points + [("flat", step, 4) for step in range(70)])


def make_series(block_steps: int = 16, span: int | None = None) -> Series:
    return Series(["key"], ["step"], F.floor(F.col("step") / block_steps), span)


PARAMETRIZE_LEVELS = pytest.mark.parametrize(
    "cuts", [(16,), (5, 4)], ids=["one level", "two levels"]
)


def reference_window():
    return Window.partitionBy("key").orderBy("step")


@PARAMETRIZE_LEVELS
@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_span_blocks_and_ignore_nulls(
    spark, points, inclusive, cuts
):
    df = table(spark, POINT_SCHEMA, points).withColumn(
        "value", F.nullif("value", F.lit(1))
    )
    window = so_far(reference_window()) if inclusive else earlier(reference_window())
    expected_df = df.select(
        "*", F.sum("value").over(window), F.max("value").over(window)
    )
    result_df = with_running_aggregates(
        df, make_series(*cuts), {"total": "value"}, {"peak": "value"}, inclusive
    )
    assert rows(result_df) == rows(expected_df)


@pytest.mark.parametrize("before, after", [(1, 0), (0, 1), (3, 2), (19, 0)])
def test_sliding_windows_span_blocks(spark, points, before, after):
    def build_window_columns(window):
        return {"seen": F.collect_list("step").over(window.rowsBetween(-before, after))}

    df = table(spark, POINT_SCHEMA, points)
    expected_df = df.withColumns(build_window_columns(reference_window()))
    assert rows(
        with_sliding_windows(df, make_series(), build_window_columns, before, after)
    ) == rows(expected_df)


@PARAMETRIZE_LEVELS
@pytest.mark.parametrize("min_members", [1, 3])
def test_runs_are_merged_across_blocks(spark, points, min_members, cuts):
    expected = []
    for key, group in itertools.groupby(points, lambda point: point[0]):
        runs = [
            list(run) for _, run in itertools.groupby(group, lambda point: point[2])
        ]
        for run, next_run in itertools.zip_longest(runs, runs[1:]):
            next_step = next_run and next_run[0][1]
            expected.append(
                (key, run[0][1], run[-1][1], next_step, len(run), run is runs[0])
            )

    runs_df = find_runs(
        table(spark, POINT_SCHEMA, points),
        make_series(*cuts),
        "value",
        min_members=min_members,
    )
    boundary_cols = (
        F.col(name)["step"].alias(name) for name in ("first", "last", "following")
    )
    result = rows(runs_df.select("key", *boundary_cols, "members", "opens_series"))
    assert result == [run for run in expected if run[4] >= min_members]


@pytest.mark.parametrize("block_steps", [16, 10**6])
def test_decayed_sums_match_the_recurrence(spark, points, block_steps):
    long_series = [("long", step, step % 7 - 3) for step in range(1500)]
    decays = {"quick": 0.1, "slow": 0.99}
    expected = []
    for _, group in itertools.groupby(
        sorted(points + long_series), lambda point: point[0]
    ):
        totals = np.zeros(2)
        for _, _, value in group:
            totals = totals * list(decays.values()) + value
            expected.append(totals)

    sum_specs = {
        name: DecayedSum(F.col("value"), decay) for name, decay in decays.items()
    }
    result_df = with_decayed_sums(
        table(spark, POINT_SCHEMA, points + long_series),
        make_series(block_steps),
        sum_specs,
    )
    totals = [row[2:] for row in rows(result_df, "key", "step", *decays)]
    np.testing.assert_allclose(totals, expected, atol=1e-10)


def test_exact_order_statistics(spark):
    rng = random.Random(2)
    groups = {
        "crowded": [100 + rng.random() / 1000 for _ in range(101)],
        "repeats": [rng.choice([-2.0, -0.0, 0.0, 5.0]) for _ in range(60)],
        "single": [3.0],
        "two_bands": [-1e300, 5e-324],
        "wide": [rng.gauss(0, 1) * 10 ** rng.randrange(-9, 9) for _ in range(200)],
    }
    records = [(key, value) for key, values in groups.items() for value in values]
    value_counts = count_values(
        table(spark, "key STRING, x DOUBLE", records), ["key"], F.col("x")
    )
    expected_medians = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert rows(exact_medians(value_counts, ["key"])) == expected_medians

    for key, size, cutoff, mean in rows(
        summarize_lower_tails(value_counts, ["key"], 20)
    ):
        tail = sorted(groups[key])[: math.ceil(len(groups[key]) / 20)]
        assert (size, cutoff, mean) == (
            len(groups[key]),
            tail[-1],
            pytest.approx(np.mean(tail)),
        )


def test_asof_join_returns_max_value_at_or_before_lookup_time(spark):
    rng = random.Random(3)

    def make_random_timestamp():
        return utc_timestamp("00:00") + timedelta(minutes=20 * rng.randrange(100))

    left_rows = [(rng.choice("abc"), make_random_timestamp()) for _ in range(150)]
    right_rows = [
        (rng.choice("abd"), make_random_timestamp(), rng.randrange(999))
        for _ in range(60)
    ]
    expected = [
        (
            key,
            left_ts,
            max(
                (
                    rank
                    for right_key, right_ts, rank in right_rows
                    if right_key == key and right_ts <= left_ts
                ),
                default=None,
            ),
        )
        for key, left_ts in sorted(left_rows)
    ]
    left_df = table(spark, "key STRING, asked TIMESTAMP", left_rows)
    right_df = table(spark, "key STRING, known TIMESTAMP, rank INT", right_rows)
    joined_df = asof_join(
        left_df, right_df, ["key"], "asked", "known", F.col("rank"), "best"
    )
    assert rows(joined_df) == expected


@pytest.mark.parametrize("lane_rows", [100, 4], ids=["quiet hours", "a busy hour"])
def test_asof_join_preserves_duplicates_and_nulls_and_forward_fills_across_hours(
    spark, lane_rows
):
    right_rows = [
        (None, utc_timestamp("09:00"), 99),
        ("a", None, 99),
        ("a", utc_timestamp("08:30"), 2),
        ("a", utc_timestamp("10:00:05"), 1),
        *[("a", utc_timestamp("10:30"), 5)] * 2,
        ("a", utc_timestamp("10:59:59.999999"), 6),
        ("a", utc_timestamp("11:00"), None),
        ("a", utc_timestamp("12:00"), 7),
    ]
    expected = [
        (None, None, 1, None),
        (None, utc_timestamp("10:00"), 1, None),
        ("a", None, 1, None),
        ("a", utc_timestamp("08:29:59.999999"), 1, None),
        ("a", utc_timestamp("10:00"), None, 2),
        ("a", utc_timestamp("10:15"), 1, 2),
        *[("a", utc_timestamp("10:30"), 1, 5)] * 5,
        ("a", utc_timestamp("10:30"), 2, 5),
        *[("a", utc_timestamp("11:00"), 1, 6)] * 2,
        ("a", utc_timestamp("12:00"), 1, 7),
        ("a", utc_timestamp("03-01 00:00"), 1, 7),
        ("b", utc_timestamp("10:30"), 1, None),
    ]
    left_df = table(
        spark, "key STRING, asked TIMESTAMP, n INT", [row[:3] for row in expected]
    )
    right_df = table(spark, "key STRING, known TIMESTAMP, rank INT", right_rows)
    join_args = (["key"], "asked", "known", F.col("rank"), "best")
    assert (
        rows(asof_join(left_df, right_df, *join_args, lane_rows=lane_rows)) == expected
    )
    unmatched_df = asof_join(
        left_df, right_df.limit(0), *join_args, lane_rows=lane_rows
    )
    assert rows(unmatched_df) == [(*row[:3], None) for row in expected]


def test_asof_join_shuffles_each_side_once(spark):
    left_df = spark.range(2000).selectExpr(
        "id % 2 AS key", "timestamp_seconds(id * 6) AS asked"
    )
    right_df = spark.range(2000).selectExpr(
        "id % 2 AS key", "timestamp_seconds(id * 7) AS at", "id"
    )
    with without_rescue(spark):
        joined_df = asof_join(
            left_df, right_df, ["key"], "asked", "at", F.col("id"), "best"
        )
        assert count_shuffled_rows(joined_df) < 1.1 * (
            left_df.count() + right_df.count()
        )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(100, 140), 40)
    star = [(299, leaf) for leaf in range(200, 230)]
    edges = [*itertools.pairwise(chain), *star, (1, 2), (2, 3), (3, 1), (2, 1), (9, 9)]
    nodes = sorted({node for edge in edges for node in edge} - {9})
    result_df = connected_components(table(spark, "a INT, b INT", edges), "a", "b")
    assert rows(result_df) == [(node, max(node // 100 * 100, 1)) for node in nodes]


def test_connected_components_supports_string_node_ids(spark):
    edges_df = table(spark, "a STRING, b STRING", list(itertools.pairwise("abcd")))
    assert rows(connected_components(edges_df, "a", "b")) == [
        (node, "a") for node in "abcd"
    ]


@pytest.mark.parametrize("chunk_steps", [7, 1000])
def test_blocks_cover_each_pair_within_a_group_once(spark, chunk_steps):
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(12, 30)) * (rng.random((12, 30)) < 0.3)
    entries = [
        (f"f{i % 2}", f"m{i:02}", j, matrix[i, j]) for i, j in zip(*np.nonzero(matrix))
    ]
    df = table(
        spark, "family STRING, member STRING, step BIGINT, value DOUBLE", entries
    )

    def extract_dot_products(block):
        return pd.DataFrame(
            (*sorted([block.left[i], block.right[j]]), block.sums[0, i, j])
            for i, j in zip(*np.nonzero(block.distinct_pairs()))
        )

    vectors = prepare_vectors(df, chunk_steps, F.lit(True), F.col("value"))
    result_df = reduce_blocks(
        vectors, DOT_PRODUCT, extract_dot_products, "a STRING, b STRING, dot DOUBLE", 2
    )
    assert rows(result_df) == [
        (f"m{i:02}", f"m{j:02}", pytest.approx(matrix[i] @ matrix[j]))
        for i, j in itertools.combinations(range(12), 2)
        if i % 2 == j % 2
    ]


@pytest.mark.parametrize("size, steps", [(1, 1), (17, 3), (40, 400), (1500, 2000)])
def test_block_lanczos_finds_leading_eigenvector_of_random_matrix(size, steps):
    noise = np.random.default_rng(7).normal(size=(size, steps))
    matrix = noise @ noise.T
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    eigenvalue, eigenvector = block_lanczos(lambda vectors: vectors @ matrix, size)
    assert eigenvalue == pytest.approx(eigenvalues[-1], rel=1e-12)
    np.testing.assert_allclose(
        eigenvector * (eigenvector @ eigenvectors[:, -1]),
        eigenvectors[:, -1],
        atol=1e-8,
    )


def test_latest_by_preserves_null_values_and_null_keys(spark):
    df = table(
        spark, POINT_SCHEMA, [("a", 1, 5), ("a", 2, None), (None, 1, 6), (None, 0, 9)]
    )
    latest_df = latest_by(df, ["key"], ["step"], copies=F.count("*"))
    assert rows(latest_df) == [(None, 1, 6, 2), ("a", 2, None, 2)]


@pytest.mark.parametrize(
    "threshold, strategy", [("10MB", "BroadcastHashJoin"), ("-1", "_salt")]
)
def test_broadcast_and_salted_lookups_match_plain_join(
    spark, points, threshold, strategy
):
    df = table(spark, POINT_SCHEMA, points)
    lookup_df = table(spark, "key STRING, label INT", [("dense", 1), ("absent", 2)])
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        joined_df = skew_safe_lookup(df, lookup_df, ["key"], "step", how="left")
        assert rows(joined_df) == rows(df.join(lookup_df, "key", "left"))
        assert strategy in joined_df._jdf.queryExecution().executedPlan().toString()


def test_serial_ids_are_unique_and_independent_of_partitioning(spark, points):
    df = table(spark, POINT_SCHEMA, points)
    first_result, second_result = (
        rows(
            with_serial_ids(
                df.repartition(num_partitions), ["key", "step"], 50, lanes=8
            )
        )
        for num_partitions in (1, 5)
    )
    ids = {row[-1] for row in first_result}
    assert first_result == second_result
    assert len(ids) == len(points) and min(ids) >= 50
