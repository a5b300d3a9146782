"""Cluster near-duplicate candidates without materializing a row per pair.

Both similarity joins take rows of ``id`` and ``content`` and follow the same steps.

1. Rows with identical content are deduplicated into one *item* with a copy count.
2. Items that are likely to be similar are grouped into *blocks* of bounded size.
3. The index determines which other blocks each item must probe. Its buckets are searched in *tiles*
   of bounded size, so a skewed bucket is neither truncated nor processed by a single task.
4. Candidates are grouped by *block pair*, including each block with itself, and each group's links
   are verified exactly as one matrix. Two items share at most one group, so link counts can be summed.
5. The groups return link counts and a spanning forest, whose connected components are the clusters.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    broadcast_if_small,
    digest,
    row_key,
    compute_salt,
    salted,
    collect_salts,
)
from tickloom.operators.components import connected_components
from tickloom.storage import materialize

# Approximate maximum number of items per block and per side of a tile.
BLOCK_ITEMS = 1024

# Takes the one or two sides of a tile, and yields items with one long value each.
TileSearch = Callable[[list[pa.StructArray]], Iterable[tuple[np.ndarray, np.ndarray]]]

# Takes a block pair's rows and two arrays of row indices, and returns a boolean matrix of links.
LinkTest = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def deduplicate_items(df: DataFrame, sketch: Column) -> DataFrame:
    """Materialize one row per distinct content, with ``copies`` and ``first_id``.

    Rows with a null ``sketch`` are dropped. The 128-bit ``digest`` identifies the content. The
    shorter ``item`` hash is only used to find candidates, where a rare collision just costs an
    extra comparison.
    """
    sketched = df.select(
        "id",
        digest(F.col("content")).alias("digest"),
        sketch.alias("sketch"),
        compute_salt("id"),
    )
    groups = sketched.filter(F.col("sketch").isNotNull()).groupBy("digest")
    items = groups.agg(
        F.first("sketch").alias("sketch"),
        F.count("*").alias("copies"),
        F.min("id").alias("first_id"),
        collect_salts(),
    )
    return materialize(items.withColumn("item", F.xxhash64("digest")), "items")


def assign_blocks(anchored_items: DataFrame, items_per_block: int) -> DataFrame:
    """Materialize a ``block`` for each ``item``, using as few blocks per ``anchor`` as possible.

    ``load`` is an item's weight relative to an item of typical size.
    """
    rows = anchored_items.select("*", compute_salt("item"))
    n_slices = F.ceil(F.sum("load") / items_per_block).alias("slices")
    slice_counts = salted(rows.groupBy("anchor").agg(n_slices, collect_salts()))
    block = F.xxhash64("anchor", F.pmod("item", "slices")).alias("block")
    return materialize(
        rows.join(slice_counts, ["anchor", "salt"]).select("item", block), "blocks"
    )


def search_tiles(
    members: DataFrame, search_fn: TileSearch, items_per_side: int
) -> DataFrame:
    """Run ``search_fn`` on tiles covering all row pairs per ``bucket``; return ``item`` and ``found``.

    A skewed bucket is split by ``item`` into sub-buckets (``lane``). Each sub-bucket and each pair
    of sub-buckets forms a tile.
    """
    rows = members.select(
        "bucket", F.struct("*").dropFields("bucket").alias("row"), "item"
    )
    rows = rows.select("*", compute_salt("item"))
    n_sub_buckets = F.ceil(F.count("*") / items_per_side).alias("lanes")
    skewed_buckets = salted(
        rows.groupBy("bucket").agg(n_sub_buckets, collect_salts()).filter("lanes > 1")
    )
    skewed_buckets = broadcast_if_small(skewed_buckets, "crowded-buckets")

    small_buckets = rows.join(skewed_buckets, ["bucket", "salt"], "left_anti").groupBy(
        "bucket"
    )
    unsplit_tiles = small_buckets.agg(F.array(F.collect_list("row")).alias("sides"))
    skewed_rows = rows.join(skewed_buckets, ["bucket", "salt"]).withColumn(
        "lane", F.pmod("item", "lanes")
    )
    sides = skewed_rows.groupBy("bucket", "lanes", "lane").agg(
        F.collect_list("row").alias("side")
    )
    replicated = sides.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    split_tiles = replicated.groupBy(
        "bucket", F.least("lane", "other"), F.greatest("lane", "other")
    ).agg(F.collect_list("side").alias("sides"))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = ([side.values for side in tile.values] for tile in batch["sides"])
            if matches := [part for tile in tiles for part in search_fn(tile)]:
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*matches))), ["item", "found"]
                )

    return (
        unsplit_tiles.select("sides")
        .union(split_tiles.select("sides"))
        .mapInArrow(search_partition, "item long, found long")
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index reachable from each node of an undirected graph, or -1 if isolated."""
    roots = np.full(len(adjacency), -1)
    for start in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _expand_to_block_pairs(
    df: DataFrame, items: DataFrame, blocks: DataFrame, probes: DataFrame
) -> DataFrame:
    """Return each item with its content, once per block pair (``low``, ``high``) it belongs to."""
    self_probes = blocks.select("item", F.col("block").alias("found"))
    block_pairs = probes.union(self_probes).join(blocks, "item").distinct()
    candidates = items.join(blocks, "item", "left_semi")
    first_row_keys = candidates.select(
        row_key(F.col("first_id"), F.col("digest")).alias("first")
    )
    hashed = df.withColumn("digest", digest(F.col("content")))
    is_first = row_key(F.col("id"), F.col("digest")) == F.col("first")
    contents = hashed.join(
        broadcast_if_small(first_row_keys, "first-rows"), is_first, "left_semi"
    )
    replicated_items = candidates.drop("salts").join(block_pairs, "item")
    return (
        contents.select("digest", "content")
        .dropDuplicates(["digest"])
        .join(replicated_items, "digest")
        .withColumns(
            {"low": F.least("block", "found"), "high": F.greatest("block", "found")}
        )
    )


def _node_key(id_col: str, digest_col: str) -> Column:
    """Build an item's graph node key, which sorts by its minimum id with nulls last."""
    return F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        F.col(digest_col).alias("digest"),
    )


def cluster_linked_rows(
    df: DataFrame,
    items: DataFrame,
    blocks: DataFrame,
    probes: DataFrame,
    link_test: LinkTest,
) -> DataFrame:
    """Return each row's ``id``, ``row`` key, ``n_links``, ``class_id`` and ``leads`` flag.

    ``probes`` has one row per ``item`` and candidate block (``found``), in both directions.
    ``leads`` marks the cluster representative: the row with the lowest id, then the lowest digest.
    """

    def verify_block_pair(group: pa.Table) -> pa.Table:
        group = group.sort_by([("first_id", "ascending"), ("digest", "ascending")])
        block, low, high = (group[name].to_numpy() for name in ("block", "low", "high"))
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        adjacency = np.zeros((len(block), len(block)), bool)
        adjacency[np.ix_(left, right)] = link_test(group, left, right)
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        roots = _find_component_roots(adjacency)
        linked = np.flatnonzero(roots >= 0)
        node_keys = group.select(["first_id", "digest"])
        link_counts = adjacency[linked] @ group["copies"].to_numpy()
        return pa.table(
            [
                *node_keys.take(linked).columns,
                *node_keys.take(roots[linked]).columns,
                link_counts,
            ],
            names=["first_id", "digest", "root_id", "root_digest", "links"],
        )

    id_type = df.schema["id"].dataType.simpleString()
    schema = f"first_id {id_type}, digest binary, root_id {id_type}, root_digest binary, links long"
    block_pairs = _expand_to_block_pairs(df, items, blocks, probes).groupBy(
        "low", "high"
    )
    verified = materialize(
        block_pairs.applyInArrow(verify_block_pair, schema), "meetings"
    )
    forest = verified.select(
        _node_key("first_id", "digest").alias("leaf"),
        _node_key("root_id", "root_digest").alias("root"),
    )
    components = connected_components(forest, "leaf", "root").select(
        "node.digest", "component"
    )
    linked = (
        verified.groupBy("digest")
        .agg(F.sum("links").alias("links"))
        .join(components, "digest")
    )
    clusters = items.join(linked, "digest", "left").select(
        "digest",
        "salts",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", _node_key("first_id", "digest")).alias("leader"),
    )
    keyed = df.select(
        "id",
        row_key(F.col("id"), F.col("content")).alias("row"),
        digest(F.col("content")).alias("digest"),
        compute_salt("id"),
    )
    representative = F.coalesce("leader", _node_key("id", "digest"))
    return keyed.join(
        salted(clusters.filter("n_links > 0")), ["digest", "salt"], "left"
    ).select(
        "id",
        "row",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        representative["id"].alias("class_id"),
        (representative == _node_key("id", "digest")).alias("leads"),
    )
