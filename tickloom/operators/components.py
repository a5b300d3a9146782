"""Connected components of a graph stored as a DataFrame of edges.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It converges in a logarithmic number of iterations even
on long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.storage import iterate

_NUM_SALTS = 1024


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` that has a neighbour with the smallest node of its ``component``."""
    links = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    links = iterate(links.distinct(), flatten_once, _is_star_forest, "links")
    roots = links.select(F.col("parent").alias("node"), "parent").distinct()
    return links.unionByName(roots).withColumnRenamed("parent", "component")


def flatten_once(links: DataFrame) -> DataFrame:
    """Run one large-star/small-star iteration, preserving the connected components.

    Each edge must point from a ``node`` to a smaller ``parent``.
    """
    return _small_star(_large_star(links))


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.union(links.select("parent", "node"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    by_node = _symmetrize_edges(links).groupBy("node")
    degrees = by_node.agg(F.count("*").alias("degree"), F.min("parent").alias("least"))
    return degrees.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _with_min_parent(links: DataFrame, endpoint: str) -> DataFrame:
    """Add ``least``, the minimum parent of each edge's ``endpoint``, or null if it has no parent.

    A large component converges to a single star, which skews the join, so the edges are salted. A
    node's minimum parent is replicated only for the salts that occur on its edges.
    """
    min_parents = links.groupBy("node").agg(F.min("parent")).toDF(endpoint, "least")
    salted = links.withColumn(
        "salt", F.pmod(F.xxhash64("node", "parent"), F.lit(_NUM_SALTS))
    )
    replicated = salted.select(endpoint, "salt").distinct().join(min_parents, endpoint)
    return salted.join(replicated, [endpoint, "salt"], "left")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_parent = _with_min_parent(links, "parent")
    return with_min_parent.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    with_min_parent = _with_min_parent(links, "node")
    return with_min_parent.select(
        child.alias("node"), F.col("least").alias("parent")
    ).distinct()
