"""Segment symbols by median price, absolute daily change and volume using k-means."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite
from tickloom.learning.reports import save_evaluation
from tickloom.operators.quantiles import count_values, exact_medians
from tickloom.sinks.files import write_document
from tickloom.storage import materialize

logger = logging.getLogger(__name__)

FEATURE_COLUMNS = ("log_price", "abs_change", "log_volume")

_SCALER_SCHEMA = "means ARRAY<DOUBLE>, deviations ARRAY<DOUBLE>, distinct_points BIGINT"
_MAX_INITIALISATIONS = 10
_MAX_ITERATIONS = 100


def describe_symbols(bars: DataFrame, min_bars: int = 10) -> DataFrame:
    """Compute exact feature medians per symbol from final bars with ``change_pct`` and ``volume``."""
    valid_bars = bars.filter(is_finite("change_pct") & (F.col("volume") > 0))
    features = F.array(F.log("price"), F.abs("change_pct"), F.log("volume"))
    unpivoted = valid_bars.select(
        "symbol", F.posexplode(features).alias("trait", "value")
    )
    group_keys = ["symbol", "trait"]
    medians = exact_medians(
        count_values(unpivoted, group_keys, F.col("value")), group_keys
    )
    pivot_columns = (
        F.max(F.when(F.col("trait") == index, F.col("median"))).alias(name)
        for index, name in enumerate(FEATURE_COLUMNS)
    )
    return (
        medians.filter(F.col("size") >= min_bars).groupBy("symbol").agg(*pivot_columns)
    )


def _standardise_features(symbols: DataFrame, root: str) -> DataFrame:
    scaler_stats = symbols.sparkSession.read.json(
        f"{root}/scaling", _SCALER_SCHEMA
    ).first()
    scaled_features = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(
            FEATURE_COLUMNS, scaler_stats.means, scaler_stats.deviations
        )
    )
    return symbols.withColumn("features", array_to_vector(F.array(*scaled_features)))


def fit_segments(symbols: DataFrame, root: str, segments: int = 5) -> None:
    """Fit the scaler and k-means model on non-empty symbol features and save them under ``root``."""
    scaler_stats = symbols.agg(
        F.array(*map(F.avg, FEATURE_COLUMNS)).alias("means"),
        F.array(*map(F.stddev_pop, FEATURE_COLUMNS)).alias("deviations"),
        F.count_distinct(*FEATURE_COLUMNS).alias("distinct_points"),
    )
    target_clusters = min(
        segments,
        write_document(scaler_stats, f"{root}/scaling").first().distinct_points,
    )
    points = _standardise_features(symbols, root)
    # Initialisation can miss closely spaced points and leave a cluster empty. Each retry uses more
    # initialisation steps to sample the initial centroids.
    for attempt in range(1, _MAX_INITIALISATIONS + 1):
        k_means = KMeans(k=segments, seed=attempt, initSteps=2 * attempt, tol=0.01)
        model = k_means.setMaxIter(_MAX_ITERATIONS).fit(points)
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        converged = (
            non_empty_clusters >= target_clusters
            and model.summary.numIter < _MAX_ITERATIONS
        )
        if converged:
            break
    else:
        logger.warning(
            "None of %d starts settled on %d segments.",
            _MAX_INITIALISATIONS,
            target_clusters,
        )
    model.write().overwrite().save(f"{root}/model")
    metrics = {
        "converged": F.lit(converged),
        "starts": F.lit(attempt),
        "segments": F.lit(non_empty_clusters),
    }
    save_evaluation(symbols.sparkSession.range(1).withColumns(metrics).drop("id"), root)


def assign_segments(symbols: DataFrame, root: str) -> DataFrame:
    """Add the ``segment`` of the nearest saved centroid to symbol features, even for new symbols."""
    assigned = KMeansModel.load(f"{root}/model").transform(
        _standardise_features(symbols, root)
    )
    return assigned.select(*symbols.columns, F.col("prediction").alias("segment"))


def segment_symbols(bars: DataFrame, root: str, segments: int = 5) -> DataFrame:
    """Build symbol features, fit the k-means model and assign each symbol to a segment."""
    symbols = materialize(describe_symbols(bars), "symbol-traits")
    if symbols.isEmpty():
        return symbols.withColumn("segment", F.lit(0))
    fit_segments(symbols, root, segments)
    return assign_segments(symbols, root)
