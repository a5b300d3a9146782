"""Jaccard self-join on word n-grams using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

A document's MinHash signature defines a path in each of several prefix tries. Two documents with
similarity s share a prefix of length d with probability s ** d. The required prefix starts at full
depth and is shortened until even pairs exactly at the threshold are found with the target recall,
so whether two documents match does not depend on the rest of the corpus. The subtree below a
shared prefix is stored as a sorted array, which each query scans outwards from its longest prefix
match until it finds a candidate or exhausts the array.

Signatures are only used for candidate generation. Every match is verified with the exact Jaccard
similarity of the two n-gram sets, with n-grams represented as 64-bit hashes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import linking
from tickloom.llm.arrays import (
    to_byte_matrix,
    concat_ranges,
    to_struct_array,
    run_starts,
    splitmix64_mix,
    count_by_key,
    hash_words,
)
from tickloom.llm.frames import (
    make_batch_udf,
    broadcast_if_small,
    row_key,
    compute_salt,
    salted,
    collect_salts,
    sanitize_text,
    unique_column_name,
)
from tickloom.storage import materialize

# When sizing blocks, a document counts as one item per this many shingles.
_SHINGLES_PER_ITEM = 1000
_SHINGLES_PER_CHUNK = 512
_CELLS_PER_CHUNK = 2**21


@dataclass(frozen=True)
class LSHForestConfig:
    """Settings for matching documents whose Jaccard similarity is at least ``threshold``.

    Shingles are ``ngram`` words long, and the forest has ``trees`` tries of ``depth`` levels. Every
    document is indexed and queried. ``recall`` is the minimum probability of finding any given
    matching pair. ``block_items`` limits the work per task.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.9999
    trees: int = 32
    depth: int = 8
    block_items: int = linking.BLOCK_ITEMS
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.recall_at(self.threshold, 1) < self.recall
        ):
            raise ValueError(
                "threshold must be in (0, 1], with enough trees to reach the recall"
            )

    @property
    def hashes(self) -> int:
        """The number of hashes in a MinHash signature."""
        return self.trees * self.depth

    @property
    def margin(self) -> float:
        """Five standard errors of the MinHash similarity estimate at the threshold."""
        return 5 * math.sqrt(self.threshold * (1 - self.threshold) / self.hashes)

    def recall_at(
        self, similarity: float | np.ndarray, prefix_len: int
    ) -> float | np.ndarray:
        """Return the probability that two documents share a prefix of this length in any trie."""
        return 1 - (1 - similarity**prefix_len) ** self.trees


def hash_shingles(text: str, ngram_size: int) -> np.ndarray:
    """Hash the lowercased word n-grams. A text with too few words yields one shorter shingle."""
    word_hashes = hash_words(text.lower().encode().split())
    num_shingles = max(len(word_hashes) - ngram_size + 1, 1)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(ngram_size, len(word_hashes))):
        hashes = (
            hashes * 0x9E3779B97F4A7C15 + word_hashes[offset : offset + num_shingles]
        )
    return hashes


def _minhash_sketch(config: LSHForestConfig) -> Column:
    """Build a struct of the shingle count and two bytes per MinHash, as ``path`` and ``check``."""
    rng = np.random.default_rng(config.seed)
    multipliers = rng.integers(2**32, size=config.hashes, dtype=np.uint32) | 1

    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            minhashes = np.full((len(texts), config.hashes), 2**32 - 1, np.uint32)
            sizes = np.zeros(len(texts), np.int64)
            for row, text in enumerate(texts):
                shingles = (hash_shingles(text.as_py(), config.ngram) >> 32).astype(
                    np.uint32
                ) | 1
                sizes[row] = len(shingles)
                for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
                    permuted = (
                        shingles[start : start + _SHINGLES_PER_CHUNK, None]
                        * multipliers
                    )
                    np.minimum(minhashes[row], permuted.min(axis=0), out=minhashes[row])
            mixed = minhashes * 0x9E3779B1
            path, check = (
                list(map(bytes, (mixed >> bits).astype(np.uint8))) for bits in (24, 16)
            )
            sketches = to_struct_array(
                size=sizes, path=pa.array(path), check=pa.array(check)
            )
            yield sketches.take(pa.array(np.arange(len(texts)), mask=sizes == 0))

    return make_batch_udf("size long, path binary, check binary", compute_sketches)(
        F.col("content")
    )


def _estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of matching signature positions."""
    matches = left == right
    return (
        np.add.reduce(matches.view(np.uint8), axis=-1, dtype=np.uint16)
        / matches.shape[-1]
    )


def choose_prefix_length(
    min_similarities: Sequence[float], config: LSHForestConfig
) -> int:
    """Return the longest prefix length that meets the target recall at these similarity estimates.

    Each estimate is reduced by its margin of error, and one pair exactly at the threshold is added,
    so that a few highly similar pairs cannot end the search early.
    """
    similarities = np.maximum(
        np.array([*min_similarities, 0]) - config.margin, config.threshold
    )
    prefix_len = config.depth
    while (
        prefix_len > 1
        and config.recall_at(similarities, prefix_len).mean() < config.recall
    ):
        prefix_len -= 1
    return prefix_len


def _find_shared_nodes(
    items: DataFrame, prefix_len: int, config: LSHForestConfig
) -> DataFrame:
    """Materialize the members of each multi-item trie node, with its minimum item as ``least``."""
    start = F.col("tree") * config.depth + 1
    prefixes = (
        F.substring(f"sketch.{name}", start, prefix_len) for name in ("path", "check")
    )
    trees = F.explode(F.sequence(F.lit(0), F.lit(config.trees - 1)))
    members = items.withColumn("tree", trees).select(
        F.xxhash64("tree", *prefixes).alias("bucket"),
        "tree",
        "item",
        compute_salt("item"),
    )
    nodes = members.groupBy("bucket").agg(
        F.count("*").alias("count"), F.min("item").alias("least"), collect_salts()
    )
    shared_nodes = salted(nodes.filter("count > 1").drop("count"))
    return materialize(members.join(shared_nodes, ["bucket", "salt"]), "trie-nodes")


def _search_trie(
    queries: np.ndarray, targets: np.ndarray, tree: int, config: LSHForestConfig
) -> Iterator[np.ndarray]:
    """Yield the indices of the queries that have a candidate match among the targets.

    Targets are sorted in trie order. Each query starts at its insertion point, next to its longest
    prefix match, and scans outwards to shorter matches.
    """
    levels = slice(tree * config.depth, (tree + 1) * config.depth)
    query_keys, trie = (
        rows[:, levels].copy().view(f"S{config.depth}")[:, 0]
        for rows in (queries, targets)
    )
    order = np.argsort(trie)
    starts = np.searchsorted(trie[order], query_keys)
    pending = np.arange(len(queries))
    scanned = 0
    while len(pending) and scanned < len(targets):
        steps = np.arange(scanned, min(scanned + np.clip(scanned, 2, 16), len(targets)))
        offsets = np.where(steps % 2, -1 - steps // 2, steps // 2)
        probed = targets[order.take(starts[pending, None] + offsets, mode="wrap")]
        hits = (
            _estimate_similarity(queries[pending, None], probed)
            >= config.threshold - config.margin
        )
        yield pending[hits.any(axis=1)]
        pending = pending[~hits.any(axis=1)]
        scanned = scanned + len(steps)


def _find_candidate_blocks(
    nodes: DataFrame, items: DataFrame, blocks: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """For each item, find the blocks other than its own that contain a candidate match."""

    def search_tile(
        sides: list[pa.StructArray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        tree = sides[0].field("tree")[0].as_py()
        for left, right in permutations(sides) if len(sides) > 1 else [sides * 2]:
            query_ids = left.field("item").to_numpy()
            query_blocks, target_blocks = (
                side.field("block").to_numpy() for side in (left, right)
            )
            queries, targets = (
                to_byte_matrix(side.field("path")) for side in (left, right)
            )
            for block in np.unique(target_blocks):
                external = np.flatnonzero(query_blocks != block)
                for hits in _search_trie(
                    queries[external], targets[target_blocks == block], tree, config
                ):
                    yield query_ids[external[hits]], np.full(len(hits), block)

    node_blocks = nodes.join(blocks, "item")
    spans_blocks = (F.min("block") != F.max("block")).alias("spans")
    cross_block = (
        node_blocks.groupBy("bucket").agg(spans_blocks, collect_salts()).filter("spans")
    )
    members = node_blocks.join(
        salted(cross_block), ["bucket", "salt"], "left_semi"
    ).join(items, "item")
    members = members.select("bucket", "tree", "item", "block", "sketch.path")
    return linking.search_tiles(
        materialize(members, "mixed-nodes"), search_tile, config.block_items
    )


def compute_jaccard_similarities(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise Jaccard similarities between the sets at indices ``left`` and ``right``.

    Elements that occur in exactly the same sets are merged into one weighted column, which keeps
    the membership matrix narrow even for long texts. Intersection sizes are then a matrix product.
    """
    sizes = np.array(list(map(len, sets)))
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    starts = run_starts(elements[order])
    set_counts = np.diff(starts, append=len(set_ids))
    shared = np.flatnonzero(set_counts > 1)
    set_hashes = splitmix64_mix(
        np.arange(1, len(sets) + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    membership_hashes = np.add.reduceat(set_hashes[set_ids], starts)[shared]
    _, unique_indices, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )
    intersections = np.zeros((len(left), len(right)))
    width = max(1, _CELLS_PER_CHUNK // len(sets))
    for offset in range(0, len(unique_indices), width):
        columns = shared[unique_indices[offset : offset + width]]
        membership = np.zeros((len(sets), len(columns)))
        rows = set_ids[concat_ranges(starts[columns], set_counts[columns])]
        membership[rows, np.repeat(np.arange(len(columns)), set_counts[columns])] = 1
        intersections += (
            membership[left] * weights[offset : offset + width]
        ) @ membership[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)


def _cluster_documents(docs: DataFrame, config: LSHForestConfig) -> DataFrame:
    rows = docs.select(
        F.col("doc_id").alias("id"), sanitize_text("text").alias("content")
    )
    items = linking.deduplicate_items(rows, _minhash_sketch(config))
    nodes = _find_shared_nodes(
        items, choose_prefix_length([config.threshold], config), config
    )
    weights = items.select(
        "item", F.ceil(F.col("sketch.size") / _SHINGLES_PER_ITEM).alias("load")
    )
    anchors = (
        nodes.groupBy("item").agg(F.min("least").alias("anchor")).join(weights, "item")
    )
    blocks = linking.assign_blocks(anchors, config.block_items)

    def verify_pairs(
        group: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        sets = [
            count_by_key(hash_shingles(text.as_py(), config.ngram))[0]
            for text in group["content"]
        ]
        return compute_jaccard_similarities(sets, left, right) >= config.threshold

    candidates = _find_candidate_blocks(nodes, items, blocks, config)
    return linking.cluster_linked_rows(
        rows, items.drop("sketch"), blocks, candidates, verify_pairs
    )


def cluster_by_jaccard(
    docs: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their full ``text``.

    Returns ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each input row. ``n_links`` counts
    the other rows that match it, including exact duplicates. ``class_id`` is the minimum id in its
    connected component, and ``kept`` flags the row with that id.

    Text is lowercased and split on ASCII whitespace. Null or blank text matches nothing. Text with
    fewer than ``ngram`` words matches only the same word sequence. The threshold is inclusive, and
    null ids sort last. Rows sharing an id are treated as separate documents, and identical rows get
    identical results. Other columns are ignored. Empty input produces empty output.
    """
    return _cluster_documents(docs, config).select(
        F.col("id").alias("doc_id"), "class_id", "n_links", F.col("leads").alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_jaccard`` cluster, preserving the input columns."""
    join_key = unique_column_name(docs, "row")
    matched = (
        _cluster_documents(docs, config)
        .filter("n_links > 0")
        .groupBy("row", "leads")
        .count()
    )
    duplicates = materialize(matched.filter("count > 1 or not leads"), "duplicates")
    duplicate_keys, canonical_keys = (
        broadcast_if_small(df.select(F.col("row").alias(join_key)), "duplicate-rows")
        for df in (duplicates, duplicates.filter("leads"))
    )
    keyed_docs = docs.withColumn(
        join_key, row_key(F.col("doc_id"), sanitize_text("text"))
    )
    deduplicated = keyed_docs.join(
        canonical_keys, join_key, "left_semi"
    ).dropDuplicates([join_key])
    return (
        keyed_docs.join(duplicate_keys, join_key, "left_anti")
        .union(deduplicated)
        .drop(join_key)
    )
