"""Distributed union-find on DataFrames using large-star/small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.storage import ScratchSpace

# Up to this many edges, running an iteration in one task costs less than the shuffle startup time.
FEW_LINKS = 250_000


def find_roots(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` of the edges (``node``, ``root``) to the minimum node in its component.

    Edges are undirected. A component's minimum node, its ``root``, gets no row. Each iteration
    links nodes to their minimum neighbour, which also compresses paths. The edge count never grows,
    and the number of iterations is logarithmic in component size. A node's neighbours are reduced
    to their minimum before the shuffle, and adaptive execution splits joins skewed by hot nodes.
    """
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    distinct_edges = edges.filter("node != root").select(*endpoints).distinct()
    forest, num_edges = scratch.store_measured(distinct_edges, F.count("*"))
    is_small_graph = num_edges <= FEW_LINKS
    while not _is_flat(current := forest.coalesce(1) if is_small_graph else forest):
        updated = _small_star(_large_star(current, is_small_graph), is_small_graph)
        previous, forest = forest, scratch.store(updated)
        scratch.release(previous)
    return forest


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself."""
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _min_roots(edges: DataFrame, is_small_graph: bool) -> DataFrame:
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    # The rebalance lets adaptive execution split the join that follows, which it will not do
    # directly above an aggregation.
    return F.broadcast(min_roots) if is_small_graph else min_roots.hint("rebalance")


def _large_star(edges: DataFrame, is_small_graph: bool) -> DataFrame:
    """Link each node's larger neighbours to the minimum of its neighbours and itself."""
    joined = edges.join(
        _min_roots(edges, is_small_graph).toDF("root", "least"), "root", "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, is_small_graph: bool) -> DataFrame:
    """Link each node and its smaller neighbours to their minimum."""
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_roots(edges, is_small_graph), "node")
    return joined.select(child.alias("node"), F.col("least").alias("root")).distinct()


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a parent."""
    roles = forest.selectExpr("stack(2, node, 1, root, 0) AS (node, is_child)")
    degrees = roles.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").count() == 0
