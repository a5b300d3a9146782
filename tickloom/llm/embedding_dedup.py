"""Near-duplicate embedding detection using binary quantisation (Gao and Long, "RaBitQ", 2024).

Each unit vector is randomly rotated and encoded as its sign bits plus a correction factor: the
cosine similarity between those signs and the vector. Dividing the signs by the factor and undoing
the rotation gives the original vector plus an error of known norm and random direction. Each vector
gets two codes from independent rotations, so the inner product of one vector's first code and
another's second is an unbiased estimate of their cosine similarity, with known variance. Full
vectors are fetched and compared in double precision only for pairs whose upper confidence bound
reaches the threshold.

Estimates are computed within random-hyperplane LSH buckets, which is far cheaper than an all-pairs
comparison. Only the codes are shuffled to the buckets, not the vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import linking
from tickloom.llm.arrays import to_byte_matrix
from tickloom.llm.frames import make_batch_udf
from tickloom.storage import materialize

_SKETCH_TYPE = pa.struct(
    {"dimension": pa.int32(), "code": pa.binary(), "signs": pa.list_(pa.int64())}
)
_VECTOR_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SearchConfig:
    """Settings for linking vectors with a cosine similarity of at least ``threshold``.

    A code has ``code_bits`` sign bits per rotation, or one per dimension if that is larger.
    Confidence bounds are ``confidence`` standard errors from the estimate. LSH buckets hold about
    ``bucket_items`` vectors, and enough hash tables are used that a pair at the threshold collides
    with probability ``recall``; more similar pairs are more likely to collide. ``block_items``
    limits the work per task.
    """

    threshold: float = 0.9
    recall: float = 0.999
    code_bits: int = 256
    confidence: float = 4.5
    bucket_items: int = 512
    block_items: int = linking.BLOCK_ITEMS
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must be between 0 and 1")

    def layout(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of LSH tables and hyperplanes per table for ``n_vectors`` vectors."""
        n_planes = max(4, (n_vectors // self.bucket_items).bit_length())
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** n_planes
        return (
            math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob)),
            n_planes,
        )


class Quantiser:
    """Encodes fixed-dimension unit vectors as packed signs and a correction factor per rotation."""

    def __init__(self, dimension: int, config: SearchConfig):
        self._search, self._dimension = config, dimension
        self._bits = -(-max(dimension, config.code_bits) // 8) * 8
        rng = np.random.default_rng([config.seed, dimension, 0])
        rotations, r_factors = np.linalg.qr(
            rng.standard_normal((2, self._bits, dimension))
        )
        signs = np.sign(np.diagonal(r_factors, axis1=1, axis2=2))
        self._rotations = (rotations * signs[:, None]).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bytes."""
        parts = []
        for rotation in self._rotations:
            rotated = unit_vectors @ rotation.T
            factors = np.abs(rotated).sum(axis=1, keepdims=True) / math.sqrt(self._bits)
            parts += np.packbits(rotated > 0, axis=1), factors.astype("<f4").view(
                np.uint8
            )
        return np.hstack(parts)

    def _decode(
        self, codes: np.ndarray, rotation_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unbiased estimates of the vectors and their per-direction error variance."""
        rotation_codes = np.hsplit(codes, 2)[rotation_index]
        factors = rotation_codes[:, -4:].copy().view("<f4")
        signs = np.unpackbits(rotation_codes[:, :-4], axis=1) * np.float32(2) - 1
        estimates = (
            signs @ self._rotations[rotation_index] / (factors * math.sqrt(self._bits))
        )
        return estimates, (1 / factors[:, 0] ** 2 - 1) / (self._bits - 1)

    def estimate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate pairwise cosine similarities and their standard errors at the threshold."""
        (left_vectors, left_var), (right_vectors, right_var) = self._decode(
            left, 0
        ), self._decode(right, 1)
        linear_var = (1 - self._search.threshold**2) * (left_var[:, None] + right_var)
        interaction_var = np.outer(left_var * (self._dimension - 1), right_var)
        return left_vectors @ right_vectors.T, np.sqrt(linear_var + interaction_var)

    def may_link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose upper confidence bound reaches the threshold."""
        similarities, std_errors = self.estimate(left, right)
        return (
            similarities + self._search.confidence * std_errors
            >= self._search.threshold
        )


class _QuantiserCache(dict):
    """Per-task cache of quantisers by dimension, rebuilt from the seed instead of serialized."""

    def __init__(self, config: SearchConfig):
        super().__init__()
        self._search = config

    def __missing__(self, dimension: int) -> Quantiser:
        self[dimension] = Quantiser(dimension, self._search)
        return self[dimension]

    def may_link(self, left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
        codes = (to_byte_matrix(side.field("code")) for side in (left, right))
        return self[left.field("dimension")[0].as_py()].may_link(*codes)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squaring cannot overflow."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _valid_embedding_or_null(embedding: Column) -> Column:
    """Cast to doubles; return null if empty, all zero, or any component is null or non-finite."""
    vector = embedding.cast("array<double>")
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    # Spark orders NaN above infinity.
    return F.when(has_no_nulls & (max_abs > 0) & (max_abs < math.inf), vector)


def _compute_sketch(config: SearchConfig, n_tables: int, n_planes: int) -> Column:
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        quantisers = _QuantiserCache(config)
        for vectors in batches:
            dimensions = pc.list_value_length(vectors).fill_null(0).to_numpy()
            sketches = [None] * len(vectors)
            for dimension in np.unique(dimensions[dimensions > 0]).tolist():
                rng = np.random.default_rng([config.seed, dimension, 1])
                normals = rng.standard_normal((dimension, n_tables * n_planes))
                indices = np.flatnonzero(dimensions == dimension)
                for chunk in np.array_split(
                    indices, math.ceil(len(indices) / _VECTOR_BATCH_SIZE)
                ):
                    unit_vectors = _to_scaled_matrix(vectors.take(chunk))
                    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
                    sign_bits = (unit_vectors @ normals > 0).reshape(
                        len(chunk), n_tables, n_planes
                    )
                    codes = quantisers[dimension].encode(unit_vectors)
                    for index, code, signatures in zip(
                        chunk, codes, sign_bits @ (1 << np.arange(n_planes))
                    ):
                        sketches[index] = dimension, code.tobytes(), signatures
            yield pa.array(sketches, _SKETCH_TYPE)

    return make_batch_udf("dimension int, code binary, signs array<long>", encode)(
        F.col("content")
    )


def _assign_buckets(items_df: DataFrame, *extra_cols: str) -> DataFrame:
    signatures_df = items_df.select(
        "*", F.posexplode("sketch.signs").alias("table", "signs")
    )
    bucket = F.xxhash64("sketch.dimension", "table", "signs").alias("bucket")
    return signatures_df.select(
        bucket, "item", "sketch.dimension", "sketch.code", *extra_cols
    )


def cluster_embeddings(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster near-duplicate ``embedding`` vectors into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. ``n_links``
    counts the other rows found at or above the threshold, including exact duplicates; pairs below
    the threshold are never linked. ``component_id`` is the lowest id in the row's component, and
    ``kept`` is true if that is the row's own id.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked.
    Neither are vectors of different dimensions. Null ids sort last. Rows with duplicate ids are
    treated as separate vectors. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    quantisers = _QuantiserCache(config)

    def find_candidates(sides: list[pa.StructArray]) -> list[tuple]:
        """Return (source, target, mask) per side, marking the pairs not pruned by their codes."""
        candidate_mask = quantisers.may_link(sides[0], sides[-1])
        if len(sides) > 1:
            return [(*sides, candidate_mask), (*reversed(sides), candidate_mask.T)]
        np.fill_diagonal(candidate_mask, False)
        return [(*sides * 2, candidate_mask | candidate_mask.T)]

    def find_min_neighbors(
        sides: list[pa.StructArray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for source, target, candidate_mask in find_candidates(sides):
            indices = np.flatnonzero(candidate_mask.any(axis=1))
            item_ids = source.field("item").to_numpy()[indices]
            neighbor_ids = np.where(
                candidate_mask[indices],
                target.field("item").to_numpy(),
                item_ids[:, None],
            )
            yield item_ids, np.minimum(item_ids, neighbor_ids.min(axis=1))

    def find_neighbor_blocks(
        sides: list[pa.StructArray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for source, target, candidate_mask in find_candidates(sides):
            source_blocks, target_blocks = (
                side.field("block").to_numpy() for side in (source, target)
            )
            candidate_mask = candidate_mask & (source_blocks[:, None] != target_blocks)
            for block in np.unique(target_blocks[candidate_mask.any(axis=0)]):
                item_ids = source.field("item").to_numpy()[
                    candidate_mask[:, target_blocks == block].any(axis=1)
                ]
                yield item_ids, np.full(len(item_ids), block)

    def verify_pairs(
        block_table: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        sketches = block_table["sketch"].combine_chunks()
        vectors = _to_scaled_matrix(block_table["content"])
        links = quantisers.may_link(sketches.take(left), sketches.take(right))
        row_mask = links.any(axis=1)
        col_mask = links.any(axis=0)
        left_vectors = vectors[left[row_mask]]
        right_vectors = vectors[right[col_mask]]
        norm_products = np.outer(
            np.linalg.norm(left_vectors, axis=1), np.linalg.norm(right_vectors, axis=1)
        )
        links[np.ix_(row_mask, col_mask)] &= (
            left_vectors @ right_vectors.T / norm_products >= config.threshold
        )
        return links

    content = _valid_embedding_or_null(F.col("embedding")).alias("content")
    vectors_df = embeddings.select(F.col("vec_id").alias("id"), content)
    items_df = linking.deduplicate_items(
        vectors_df, _compute_sketch(config, *config.layout(embeddings.count()))
    )
    neighbors_df = linking.search_tiles(
        _assign_buckets(items_df), find_min_neighbors, config.block_items
    )
    anchors_df = neighbors_df.groupBy("item").agg(
        F.min("found").alias("anchor"), F.lit(1).alias("load")
    )
    blocks_df = linking.assign_blocks(
        materialize(anchors_df, "anchors"), config.block_items
    )
    candidates_df = _assign_buckets(items_df.join(blocks_df, "item"), "block")
    neighbor_blocks_df = linking.search_tiles(
        candidates_df, find_neighbor_blocks, config.block_items
    )
    return linking.cluster_linked_rows(
        vectors_df, items_df, blocks_df, neighbor_blocks_df, verify_pairs
    ).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("class_id")).alias("kept"),
    )
