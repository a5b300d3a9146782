"""Pairwise products of sparse vectors, computed by block matrix multiplication.

A self-join on time would produce a row for every pair of members at every time step. Instead,
members are hash-partitioned into tiles and the time axis is split into chunks. One task multiplies
two tiles over one chunk with BLAS, another sums the partial results, and the caller reduces the
complete block to the rows it needs. Pairs exist only as cells of a block, whose size depends on
the tile size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.keyed import skew_safe_lookup
from tickloom.storage import materialize

TILE_SIZE = 512

# Exponents (p, q) for the sums of x^p * y^q over the steps where both vectors have a value.
DOT_PRODUCT = ((1, 1),)
PEARSON_SUMS = ((0, 0), (1, 0), (0, 1), (2, 0), (0, 2), (1, 1))

_STEPS_PER_PRODUCT = 4096
# A variance below this fraction of the mean square is rounding error, so the vector is constant.
_CONSTANT_TOLERANCE = 1e-13
_BLOCK_KEY = ["family", "left_tile", "right_tile"]
_PARTIAL_BLOCK_SCHEMA = (
    "family STRING, left_tile INT, right_tile INT, "
    "left ARRAY<STRING>, right ARRAY<STRING>, sums BINARY"
)


@dataclass(frozen=True)
class MatrixBlock:
    """Pairwise sums for two tiles: ``sums[k, i, j]`` is sum k for ``left[i]`` and ``right[j]``."""

    family: str
    left: np.ndarray
    right: np.ndarray
    sums: np.ndarray
    diagonal: bool

    def distinct_pairs(self) -> np.ndarray:
        """Return a mask that selects each unordered pair of members once across all blocks."""
        mask = np.ones(self.sums.shape[1:], dtype=bool)
        return np.triu(mask, 1) if self.diagonal else mask

    def correlations(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute shared step counts and Pearson correlations from ``PEARSON_SUMS``.

        The correlation is NaN if either vector is constant.
        """
        count, x, y, xx, yy, xy = self.sums
        scaled_var_x = count * xx - x * x
        scaled_var_y = count * yy - y * y
        has_variance = (scaled_var_x > _CONSTANT_TOLERANCE * count * xx) & (
            scaled_var_y > _CONSTANT_TOLERANCE * count * yy
        )
        denominator = np.sqrt(
            np.where(has_variance, scaled_var_x * scaled_var_y, np.nan)
        )
        return count.astype(np.int64), np.clip(
            (count * xy - x * y) / denominator, -1, 1
        )


@dataclass(frozen=True)
class PreparedVectors:
    """Vectors ready for multiplication, with the size statistics that determine their tiling."""

    cells: DataFrame
    members: DataFrame
    largest_family: int
    single_chunk: bool


def prepare_vectors(
    cells: DataFrame, chunk_steps: int, predicate: Column, value: Column
) -> PreparedVectors:
    """Filter and rescale vectors given as one ``value`` per ``family``, ``member`` and ``step``.

    The ``predicate`` and ``value`` expressions can reference the per-member statistics ``count``,
    ``mean``, ``length`` (L2 norm), ``centred_length``, ``nearest_zero`` and ``varies``.
    """
    cells = materialize(cells, "cells").withColumn(
        "chunk", F.floor(F.col("step") / chunk_steps)
    )
    member_stats = cells.groupBy("family", "member").agg(
        F.count("*").alias("count"),
        F.avg("value").alias("mean"),
        F.min_by("value", F.abs("value")).alias("nearest_zero"),
        F.sqrt(F.sum(F.col("value") ** 2)).alias("length"),
        F.sqrt(F.var_pop("value") * F.count("*")).alias("centred_length"),
        (F.min("value") < F.max("value")).alias("varies"),
        F.min("chunk").alias("first"),
        F.max("chunk").alias("last"),
    )
    members = member_stats.where(predicate)
    family_stats = members.groupBy("family").agg(
        F.count("*").alias("size"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    max_size, first, last = family_stats.agg(
        F.max("size"), F.min("first"), F.max("last")
    ).first()
    sizes = family_stats.select("family", F.col("size").alias("family_size"))
    enriched = materialize(
        skew_safe_lookup(members, sizes, ["family"], spread_by="member"), "members"
    )
    scaled = skew_safe_lookup(
        cells, enriched, ["family", "member"], spread_by="step"
    ).select("family", "family_size", "member", "chunk", "step", value.alias("value"))
    return PreparedVectors(
        scaled, enriched.select("family", "member"), max_size or 0, first == last
    )


def reduce_blocks(
    vectors: PreparedVectors,
    powers: Sequence[tuple[int, int]],
    reducer: Callable[[MatrixBlock], pd.DataFrame],
    schema: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Apply ``reducer`` to the block for each pair of tiles in a family, including self-pairs.

    The number of tiles is computed per family from its member count.
    """
    num_tiles = F.ceil(F.col("family_size") / tile_size).cast("int")
    segments = (
        vectors.cells.groupBy("family", "family_size", "member", "chunk")
        .agg(F.collect_list(F.struct("step", "value")).alias("cells"))
        .withColumn("tile", F.pmod(F.hash("member"), num_tiles))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select(
            "family",
            F.least("tile", "partner").alias("left_tile"),
            F.greatest("tile", "partner").alias("right_tile"),
            "chunk",
            "tile",
            "member",
            F.col("cells.step").alias("steps"),
            F.col("cells.value").alias("entries"),
        )
    )

    def multiply_chunk(key: tuple, chunk: pd.DataFrame) -> pd.DataFrame:
        family, left_tile, right_tile = key[:3]
        left = chunk[chunk["tile"] == left_tile]
        right = chunk[chunk["tile"] == right_tile]
        sums = _multiply_tile_chunks(left, right, powers)
        names = left["member"].tolist(), right["member"].tolist()
        partial = (family, left_tile, right_tile, *names, sums.tobytes())
        return pd.DataFrame([partial], columns=[*_BLOCK_KEY, "left", "right", "sums"])

    def merge_and_reduce(
        key: tuple[Any, ...], partials: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        family, left_tile, right_tile = key
        block = MatrixBlock(
            family,
            *_merge_partial_blocks(partials, len(powers)),
            left_tile == right_tile,
        )
        if block.sums.size:
            yield reducer(block)

    def multiply_and_reduce(
        key: tuple[Any, ...], batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        yield from merge_and_reduce(
            key, iter([multiply_chunk(key, pd.concat(batches))])
        )

    if vectors.single_chunk:
        # A single chunk has no partial blocks to merge, so skip the extra shuffle.
        return segments.groupBy(*_BLOCK_KEY).applyInPandas(multiply_and_reduce, schema)
    partial_blocks = segments.groupBy(*_BLOCK_KEY, "chunk").applyInPandas(
        multiply_chunk, _PARTIAL_BLOCK_SCHEMA
    )
    return partial_blocks.groupBy(*_BLOCK_KEY).applyInPandas(merge_and_reduce, schema)


def _iter_dense_chunks(
    segments: pd.DataFrame, steps: np.ndarray, powers: set[int]
) -> Iterator[dict[int, np.ndarray]]:
    """Yield bounded-width member-by-step matrices, keyed by power, with 0 for missing values."""
    rows = np.repeat(np.arange(len(segments)), segments["steps"].map(len))
    columns = pd.Index(steps).get_indexer(np.concatenate(segments["steps"].tolist()))
    entries = np.concatenate(segments["entries"].tolist())
    for start in range(0, len(steps), _STEPS_PER_PRODUCT):
        end = min(start + _STEPS_PER_PRODUCT, len(steps))
        in_range = (columns >= start) & (columns < end)
        matrices = {power: np.zeros((len(segments), end - start)) for power in powers}
        for power, matrix in matrices.items():
            matrix[rows[in_range], columns[in_range] - start] = (
                entries[in_range] ** power
            )
        yield matrices


def _multiply_tile_chunks(
    left: pd.DataFrame, right: pd.DataFrame, powers: Sequence[tuple[int, int]]
) -> np.ndarray:
    sums = np.zeros((len(powers), len(left), len(right)))
    if left.empty or right.empty:
        return sums
    steps = (
        pd.unique(np.concatenate(side["steps"].tolist())) for side in (left, right)
    )
    shared_steps = np.intersect1d(*steps, assume_unique=True)
    exponents = {power for pair in powers for power in pair}
    for x, y in zip(
        _iter_dense_chunks(left, shared_steps, exponents),
        _iter_dense_chunks(right, shared_steps, exponents),
    ):
        for total, (p, q) in zip(sums, powers):
            total += x[p] @ y[q].T
    return sums


def _merge_partial_blocks(
    partials: Iterator[pd.DataFrame], num_sums: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum partial blocks by member name, since each covers only the members in its own chunk."""
    left_index: dict[str, int] = {}
    right_index: dict[str, int] = {}
    total = np.zeros((num_sums, 0, 0))
    for batch in partials:
        for left, right, sums in zip(batch["left"], batch["right"], batch["sums"]):
            rows = [left_index.setdefault(name, len(left_index)) for name in left]
            columns = [right_index.setdefault(name, len(right_index)) for name in right]
            padding = np.subtract(
                (num_sums, len(left_index), len(right_index)), total.shape
            )
            total = np.pad(total, [(0, width) for width in padding])
            partial_sums = np.frombuffer(sums).reshape(
                num_sums, len(rows), len(columns)
            )
            total[np.ix_(range(num_sums), rows, columns)] += partial_sums
    names = (np.array(list(index), dtype=object) for index in (left_index, right_index))
    return *names, total
