"""PageRank over the item co-occurrence graph, without enumerating item pairs.

Item contributions are summed per basket (a ``pool``). Each item receives the sums of its baskets
minus its own contributions, so an iteration is linear in the basket rows regardless of basket size.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.columns import coalesce_zero
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.joins import HotKeys, lookup
from tillhouse.sizing import fits_broadcast, shuffle_partition_settings
from tillhouse.storage import cached, materialize

ITERATIONS_PER_CHECKPOINT = 5


def page_rank(
    baskets: Baskets, nodes: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item`` in ``baskets`` or ``nodes``.

    Scores start uniform, and each link is weighted by the number of baskets its two items share.
    Dangling nodes redistribute their score uniformly and get only the base score that every item
    receives.
    """
    # Assign pool IDs once and materialize them. A single integer is the cheapest group and join key.
    row_id = F.monotonically_increasing_id()
    basket_sizes = materialize(
        baskets.sizes.filter(F.col("size") > 1).withColumn("pool", row_id)
    )
    basket_items = lookup(
        baskets.members.select("basket", "item"), basket_sizes, "basket", "inner"
    )
    pool_items = materialize(basket_items.drop("basket"))
    degrees = materialize(
        _compute_weighted_degrees(pool_items, nodes).withColumn("own_pool", -1 - row_id)
    )
    links = materialize(_build_transition_weights(pool_items, degrees))
    num_items, num_dangling = degrees.agg(
        F.count("*"), F.count_if(F.col("strength") == 0)
    ).first()
    base_score = 1 / max(num_items, 1)
    scores = degrees.select("item", F.lit(base_score).alias("score"))

    hot_pools = HotKeys.find(links, "pool")
    pool_keys = hot_pools.join_keys
    # Sort by pool for CPU cache locality: consecutive links look up the same pool sum.
    partitioned_links = (
        hot_pools.spread(links).repartition(*pool_keys).sortWithinPartitions("pool")
    )
    contribution_sum = F.sum(F.col("score") * F.col("part")).alias("paid")
    with (
        shuffle_partition_settings(links),
        cached(partitioned_links) as links_by_pool,
        _prepare_item_join(links_by_pool, fits_broadcast(scores)) as join_links,
    ):
        for iteration in range(1, iterations + 1):
            base_score = (1 - damping + damping * num_dangling * base_score) / max(
                num_items, 1
            )
            pool_sums = join_links(scores).groupBy("pool").agg(contribution_sum)
            scores = (
                links_by_pool.join(
                    hot_pools.replicate(pool_sums).hint("shuffle_hash"), pool_keys
                )
                .groupBy("item")
                .agg((base_score + damping * F.sum("paid")).alias("score"))
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    return scores


@contextmanager
def _prepare_item_join(
    links: DataFrame, items_fit_broadcast: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that joins item scores to links, shuffling links at most once."""
    links = links.select("item", "pool", "part")
    if items_fit_broadcast:
        yield lambda scores: links.join(F.broadcast(scores), "item")
        return
    hot_items = HotKeys.find(links, "item")
    partitioned_links = (
        hot_items.spread(links)
        .repartition(*hot_items.join_keys)
        .sortWithinPartitions("item")
    )
    with cached(partitioned_links) as links_by_item:
        yield lambda scores: links_by_item.join(
            hot_items.replicate(scores).hint("shuffle_hash"), hot_items.join_keys
        )


def _compute_weighted_degrees(pool_items: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each item's count of multi-item ``baskets`` and weighted degree (``strength``)."""
    return (
        union_all([pool_items, nodes.select("item")])
        .groupBy("item")
        .agg(
            F.count("pool").alias("baskets"),
            coalesce_zero(F.sum(F.col("size") - 1)).alias("strength"),
        )
    )


def _build_transition_weights(pool_items: DataFrame, degrees: DataFrame) -> DataFrame:
    """Compute the fraction (``part``) of its score that each item contributes to each pool.

    An item belongs to one pool per multi-item basket, plus a private pool whose negative weight
    cancels the item's contributions to itself.
    """
    weight = 1 / F.greatest("strength", F.lit(1))
    basket_links = lookup(
        pool_items.select("item", "pool"), degrees.select("item", "strength"), "item"
    )
    self_links = degrees.select("item", "own_pool", -F.col("baskets") * weight)
    return basket_links.select("item", "pool", weight.alias("part")).union(self_links)
