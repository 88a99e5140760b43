"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.storage import ScratchSpace


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected edges (``node``, ``other``) with its ``component``.

    The label is one of the component's nodes. Each iteration merges a node into the lowest-hashed
    node connected to it within any task. This shrinks any graph, including long chains, by at least
    a constant factor on average, so the number of iterations is logarithmic in its size.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges, num_edges = scratch.store_measured(_normalise_edges(edges), F.count("*"))
        labels = edges.select("node", F.col("node").alias("component"))
        for iteration in count():
            if num_edges == 0:
                return scratch.keep(labels)
            representatives = scratch.store(_find_representatives(edges, iteration))
            if iteration == 0:
                labels = representatives.toDF("node", "component")
            else:
                labels = _relabel_nodes(labels, "component", representatives)
            previous, contracted = edges, _relabel_nodes(
                _relabel_nodes(edges, "node", representatives), "other", representatives
            )
            edges, num_edges = scratch.store_measured(
                _normalise_edges(contracted), F.count("*")
            )
            scratch.release(previous)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _find_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-hashed node connected to it within any single batch of edges."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = (
                batch[name].flatten().to_numpy() for name in ("ids", "hashes")
            )
            nodes, first_indices, endpoints = np.unique(
                ids, return_index=True, return_inverse=True
            )
            hash_order = np.argsort(hashes[first_indices])
            endpoints = np.argsort(hash_order)[endpoints].reshape(-1, 2)
            root = np.arange(len(nodes))
            while np.ptp(root[endpoints], axis=1).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=1), root[endpoints].min(axis=1)
                )
                while (root != root[root]).any():
                    root = root[root]
            nodes = nodes[hash_order]
            hashes = hashes[first_indices][hash_order]
            yield pa.record_batch(
                {"node": nodes, "leader": nodes[root], "hash": hashes[root]}
            )

    hashes = [F.xxhash64(F.lit(iteration), endpoint) for endpoint in ("node", "other")]
    return (
        edges.select(
            F.array("node", "other").alias("ids"), F.array(hashes).alias("hashes")
        )
        .mapInArrow(find_local_roots, "node long, leader long, hash long")
        .groupBy("node")
        .agg(F.min_by("leader", "hash").alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their representatives; isolated nodes are unchanged."""
    joined = lookup(df, representatives.toDF(column, "leader"), column)
    return joined.withColumn(column, F.coalesce("leader", column)).select(df.columns)
