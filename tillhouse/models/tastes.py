"""Propagate product embeddings over purchase histories, without shuffling a vector per purchase.

Customers are hash-partitioned into blocks. A product's embedding is sent once to each block that
contains a buyer, and the block returns one partial sum. Customer embeddings stay local to the task.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.draws import draw_uniform
from tillhouse.operators.joins import HotKeys, lookup
from tillhouse.session import parallelism
from tillhouse.sizing import fits_broadcast
from tillhouse.storage import ScratchSpace

EMBEDDING_COLUMNS = [f"axis_{i}" for i in range(24)]
# Added to the denominator of each average to shrink those based on few purchases towards zero.
SHRINKAGE = 8
PURCHASES_PER_BLOCK = 5_000_000


def make_propagation_step(
    history: DataFrame, scratch: ScratchSpace
) -> Callable[[DataFrame | None], DataFrame]:
    """Return a function that updates product embeddings, starting from random ones if given None.

    A customer's embedding is the average embedding of their purchases, and a product's updated
    embedding is the average embedding of its ``buyers``.
    """
    if fits_broadcast(history):
        return lambda embeddings: _average_embeddings(
            _with_customer_embeddings(history, embeddings, scratch), "product_id"
        )

    # Hot customers would skew a block, so their purchases stay distributed across all tasks.
    is_hot = F.xxhash64("customer_id").isin(
        list(HotKeys.find(history, "customer_id").salts)
    )
    hot_purchases = scratch.store(history.filter(is_hot))
    num_blocks = max(
        parallelism(history.sparkSession), history.count() // PURCHASES_PER_BLOCK + 1
    )
    block_purchases = history.filter(~is_hot).withColumn(
        "block", F.pmod(F.xxhash64("customer_id"), num_blocks)
    )
    product_blocks = scratch.store(
        block_purchases.select("product_id", "block").distinct()
    )

    def propagate(embeddings: DataFrame | None) -> DataFrame:
        block_embeddings = _with_product_embeddings(product_blocks, embeddings).select(
            *product_blocks.columns, _pack_embedding()
        )
        hot_contributions = _with_customer_embeddings(
            hot_purchases, embeddings, scratch
        ).select("product_id", F.lit(1), _pack_embedding())
        means = [
            F.expr(f"sum(point[{i}]) / (sum(buyers) + {SHRINKAGE}) AS {dim}")
            for i, dim in enumerate(EMBEDDING_COLUMNS)
        ]
        # Repartition before aggregating, as map-side partial sums would be shuffled unpacked.
        sums = (
            _sum_embeddings_by_block(block_purchases, block_embeddings)
            .union(hot_contributions)
            .repartition("product_id")
        )
        return sums.groupBy("product_id").agg(F.sum("buyers").alias("buyers"), *means)

    return propagate


def _with_product_embeddings(df: DataFrame, embeddings: DataFrame | None) -> DataFrame:
    if embeddings is None:
        return df.withColumns(
            {dim: draw_uniform(0, dim, "product_id") - 0.5 for dim in EMBEDDING_COLUMNS}
        )
    return lookup(df, embeddings, "product_id")


def _with_customer_embeddings(
    purchases: DataFrame, product_embeddings: DataFrame | None, scratch: ScratchSpace
) -> DataFrame:
    customer_embeddings = _average_embeddings(
        _with_product_embeddings(purchases, product_embeddings), "customer_id"
    ).drop("buyers")
    return lookup(purchases, scratch.store(customer_embeddings), "customer_id")


def _average_embeddings(purchases: DataFrame, key: str) -> DataFrame:
    means = [
        F.expr(f"sum({dim}) / (count(*) + {SHRINKAGE}) AS {dim}")
        for dim in EMBEDDING_COLUMNS
    ]
    return purchases.groupBy(key).agg(F.count("*").alias("buyers"), *means)


def _pack_embedding() -> Column:
    """Pack the embedding into a float array for shuffling. All sums use double precision."""
    return F.array(*[F.col(dim).cast("float") for dim in EMBEDDING_COLUMNS]).alias(
        "point"
    )


def _sum_embeddings_by_block(
    block_purchases: DataFrame, block_embeddings: DataFrame
) -> DataFrame:
    """Count the ``buyers`` and sum their embeddings for each block and product."""

    def aggregate_block(purchases: pa.Table, embeddings: pa.Table) -> pa.Table:
        _, customer_idx = np.unique(
            purchases["customer_id"].to_numpy(), return_inverse=True
        )
        product_ids, product_idx = np.unique(
            purchases["product_id"].to_numpy(), return_inverse=True
        )
        vectors = (
            embeddings["point"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(EMBEDDING_COLUMNS))
        )
        matrix = vectors[np.argsort(embeddings["product_id"].to_numpy())]
        divisors = np.bincount(customer_idx) + SHRINKAGE
        for dim_values in matrix.T:
            customer_means = (
                np.bincount(customer_idx, dim_values.astype(float)[product_idx])
                / divisors
            )
            dim_values[:] = np.bincount(product_idx, customer_means[customer_idx])
        sums = pa.ListArray.from_arrays(
            np.arange(len(product_ids) + 1) * len(EMBEDDING_COLUMNS), matrix.ravel()
        )
        return pa.table(
            {
                "product_id": product_ids,
                "buyers": np.bincount(product_idx),
                "point": sums,
            }
        )

    blocks = block_purchases.groupBy("block").cogroup(block_embeddings.groupBy("block"))
    return blocks.applyInArrow(
        aggregate_block, "product_id long, buyers long, point array<float>"
    )
