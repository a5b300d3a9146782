"""Co-movement analytics: nearest peers, correlations, clusters and factor loadings.

All four are exact. The first three use the tiled matrix products in ``operators.tiles``.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.returns import compute_minute_returns
from tickloom.functions.clock import MICROS_PER_SECOND, WEEK
from tickloom.functions.market import change_pct_or_zero
from tickloom.functions.numbers import is_finite
from tickloom.marts.sectors import build_sector_lookup
from tickloom.operators.components import connected_components
from tickloom.operators.eigen import leading_eigenvector
from tickloom.operators.keyed import skew_safe_lookup
from tickloom.operators.tiles import (
    DOT_PRODUCT,
    PEARSON_SUMS,
    TILE_SIZE,
    MatrixBlock,
    PreparedVectors,
    prepare_vectors,
    reduce_blocks,
)
from tickloom.storage import materialize

MIN_RETURNS = 20

_WHOLE_MARKET = "market"
_DAYS_PER_CHUNK = 8192


def _to_matrix_entries(
    df: DataFrame, group_key: Column, time_index: Column, value: Column
) -> DataFrame:
    return df.select(group_key, "symbol", time_index, value).toDF(
        "family", "member", "step", "value"
    )


def _build_return_vectors(
    returns: DataFrame, group_key: Column, keep: Column, value: Column
) -> PreparedVectors:
    entries = _to_matrix_entries(
        returns, group_key, F.unix_micros("event_time"), F.col("log_return")
    )
    return prepare_vectors(entries, WEEK * MICROS_PER_SECOND, keep, value)


def _centered_values() -> Column:
    """Shift values towards zero for numerically stable sums, leaving correlations unchanged.

    The mean is a poor offset because one outlier can pull it far from all the other values.
    """
    return F.col("value") - F.col("nearest_zero")


def _top_peers_in_block(block: MatrixBlock, top_k: int) -> pd.DataFrame:
    """Return each symbol's top candidate peers in the block, breaking ties by ascending name."""

    def select_top_peers(
        symbols: np.ndarray, peers: np.ndarray, similarities: np.ndarray
    ) -> pd.DataFrame:
        name_order = np.argsort(peers)
        top_indices = name_order[
            np.argsort(-similarities[:, name_order], axis=1, kind="stable")[
                :, : top_k + 1
            ]
        ]
        rows = np.repeat(np.arange(len(symbols)), top_indices.shape[1])
        columns = top_indices.ravel()
        pairs = pd.DataFrame({"symbol": symbols[rows], "peer": peers[columns]})
        return pairs.assign(similarity=similarities[rows, columns])[
            pairs["symbol"] != pairs["peer"]
        ]

    candidates = [select_top_peers(block.left, block.right, block.sums[0])]
    if not block.diagonal:
        candidates.append(select_top_peers(block.right, block.left, block.sums[0].T))
    return pd.concat(candidates)


def find_nearest_peers(
    bars: DataFrame,
    top_k: int = 5,
    min_returns: int = MIN_RETURNS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find each symbol's ``top_k`` nearest peers by cosine similarity of minute returns."""
    vectors = _build_return_vectors(
        compute_minute_returns(bars),
        F.lit(_WHOLE_MARKET),
        keep=(F.col("count") >= min_returns) & (F.col("length") > 0),
        value=F.col("value") / F.col("length"),
    )
    schema = "symbol STRING, peer STRING, similarity DOUBLE"
    candidates = reduce_blocks(
        vectors,
        DOT_PRODUCT,
        lambda block: _top_peers_in_block(block, top_k),
        schema,
        tile_size,
    )
    rank_window = Window.partitionBy("symbol").orderBy(F.desc("similarity"), "peer")
    ranked_peers = candidates.select(
        "symbol",
        F.row_number().over(rank_window).alias("peer_rank"),
        "peer",
        "similarity",
    )
    return ranked_peers.where(F.col("peer_rank") <= top_k)


def compute_sector_correlations(
    bars: DataFrame,
    symbol_list: DataFrame,
    min_overlap: int = MIN_RETURNS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Compute pairwise minute-return correlations within each sector, over shared timestamps.

    Only symbols in ``symbol_list`` are included, so it bounds the output regardless of data volume.
    """

    def correlate_pairs(block: MatrixBlock) -> pd.DataFrame:
        overlap_counts, correlations = block.correlations()
        rows, columns = np.nonzero(
            block.distinct_pairs() & (overlap_counts >= min_overlap)
        )
        return pd.DataFrame(
            {
                "sector": block.family,
                "symbol_a": np.minimum(block.left[rows], block.right[columns]),
                "symbol_b": np.maximum(block.left[rows], block.right[columns]),
                "shared_returns": overlap_counts[rows, columns],
                "correlation": correlations[rows, columns],
            }
        )

    sectors = build_sector_lookup(symbol_list).where(F.col("sector").isNotNull())
    returns = skew_safe_lookup(
        compute_minute_returns(bars), sectors, ["symbol"], spread_by="event_time"
    )
    vectors = _build_return_vectors(
        returns, F.col("sector"), F.col("count") >= min_overlap, _centered_values()
    )
    schema = "sector STRING, symbol_a STRING, symbol_b STRING, shared_returns BIGINT, correlation DOUBLE"
    return reduce_blocks(vectors, PEARSON_SUMS, correlate_pairs, schema, tile_size)


def _summarise_edges(block: MatrixBlock, adjacency: np.ndarray) -> pd.DataFrame:
    """Reduce a block's edges to each connected symbol's degree and one edge to its component root.

    Symbols connected within the block share a root (``leader``), so the clusters are preserved
    while the output scales with the number of symbols rather than pairs.
    """
    rows, columns = np.nonzero(adjacency)
    symbols = (
        block.left if block.diagonal else np.concatenate([block.left, block.right])
    )
    columns = columns + len(symbols) - len(block.right)
    src = np.concatenate([rows, columns])
    dst = np.concatenate([columns, rows])
    roots = np.arange(len(symbols))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    degrees = np.bincount(src, minlength=len(symbols))
    return pd.DataFrame(
        {"symbol": symbols, "leader": symbols[roots], "links": degrees}
    )[degrees > 0]


def find_correlation_clusters(
    closes: DataFrame,
    min_correlation: float = 0.8,
    min_days: int = 10,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Cluster symbols into connected components, linking those with highly correlated daily changes."""

    def build_edges(block: MatrixBlock) -> pd.DataFrame:
        overlap_counts, correlations = block.correlations()
        is_correlated = (overlap_counts >= min_days) & (correlations >= min_correlation)
        return _summarise_edges(block, block.distinct_pairs() & is_correlated)

    changes = closes.where(is_finite(change_pct_or_zero()))
    entries = _to_matrix_entries(
        changes, F.lit(_WHOLE_MARKET), F.unix_date("trade_day"), change_pct_or_zero()
    )
    vectors = prepare_vectors(
        entries, _DAYS_PER_CHUNK, F.col("count") >= min_days, _centered_values()
    )
    schema = "symbol STRING, leader STRING, links BIGINT"
    edges = materialize(
        reduce_blocks(vectors, PEARSON_SUMS, build_edges, schema, tile_size), "edges"
    )

    components = connected_components(edges, "symbol", "leader").toDF(
        "symbol", "cluster_id"
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return (
        vectors.members.select(F.col("member").alias("symbol"))
        .join(
            skew_safe_lookup(components, cluster_sizes, ["cluster_id"], "symbol"),
            "symbol",
            "left",
        )
        .join(
            edges.groupBy("symbol").agg(F.sum("links").alias("links")), "symbol", "left"
        )
        .withColumn("cluster_id", F.coalesce("cluster_id", "symbol"))
        .fillna({"cluster_size": 1, "links": 0})
    )


def compute_factor_loadings(
    bars: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each symbol's loading on the first principal component of standardised minute returns."""
    vectors = _build_return_vectors(
        compute_minute_returns(bars),
        F.lit(_WHOLE_MARKET),
        keep=(F.col("count") >= min_returns) & F.col("varies"),
        value=(F.col("value") - F.col("mean")) / F.col("centred_length"),
    )
    eigenvalue, loadings = leading_eigenvector(vectors)
    explained_variance_ratio = F.lit(eigenvalue / max(vectors.largest_family, 1))
    return loadings.toDF("symbol", "loading").withColumn(
        "explained_share", explained_variance_ratio
    )
