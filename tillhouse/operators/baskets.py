"""Exact co-occurrence measures over baskets, some of which may hold most of the catalogue.

Baskets stay as (basket, item) rows and are never collected into arrays. Each of the largest baskets
becomes one bit in a per-item bitmask, so co-occurrence in them is a bitwise AND rather than a list
of pairs. Every large basket is also split into tiles, according to its size, for separate tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.columns import set_bit_positions, single_bit
from tillhouse.operators.joins import lookup
from tillhouse.sizing import small_task_settings
from tillhouse.storage import materialize, materialize_with_count

MASK_BITS = 63
TILE_ITEMS = 256


class Baskets:
    """Baskets given as (``basket``, ``item``) rows. Duplicate rows and nulls are ignored.

    Attributes:
        sizes: each basket's ``size``.
        members: the distinct rows, each with its basket's number of ``tiles`` and its ``bit``,
            which is lower for larger baskets and 0 for all but the ``MASK_BITS`` largest.
        items: each item's ``support`` and the ``mask`` of its baskets' bits.
    """

    def __init__(self, rows: DataFrame):
        with small_task_settings(rows):
            members = materialize(rows.select("basket", "item").dropna().distinct())
        self.sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
        with small_task_settings(members):
            largest = dict(self.sizes.orderBy(F.desc("size"), "basket").take(MASK_BITS))
        if max(largest.values(), default=0) > TILE_ITEMS:
            tile_counts = self.sizes.select(
                "basket", F.ceil(F.col("size") / TILE_ITEMS).alias("tiles")
            )
            with small_task_settings(members):
                tiled_baskets = materialize(tile_counts.filter("tiles > 1"))
            members = lookup(members, tiled_baskets, "basket").fillna(1)
        else:
            members = members.withColumn("tiles", F.lit(1))
        size_rank = F.array_position(
            F.lit(list(largest)).cast("array<long>"), F.col("basket")
        )
        self.members = members.withColumn(
            "bit", F.when(size_rank > 0, single_bit(size_rank - 1)).otherwise(0)
        )
        self.items = materialize(
            self.members.groupBy("item").agg(
                F.count("*").alias("support"), F.bit_or("bit").alias("mask")
            )
        )

    def frequent_sets(self, min_support: int, max_size: int | None = None) -> DataFrame:
        """Return all itemsets of two or more ``items`` with ``support`` at least ``min_support``.

        Uses Apriori (Agrawal and Srikant, 1994): candidates join two frequent itemsets that differ
        in their last item and share a basket. A large basket generates only candidates that are
        also in ``min_support - 1`` larger ones: any other frequent itemset is generated elsewhere.
        """
        is_frequent = F.col("support") >= min_support
        frequent_items = self.items.filter(is_frequent)
        is_candidate = (F.col("bit") == 0) | (
            F.bit_count(_larger_baskets_mask()) >= min_support - 1
        )
        occurrences = (
            lookup(self.members, frequent_items, "item", "inner")
            .filter(is_candidate)
            .select("basket", "tiles", "bit", "mask", F.array("item").alias("items"))
        )
        support = F.count_if(F.col("bit") == 0) + F.bit_count(F.max("mask"))
        levels = []
        with small_task_settings(self.members):
            while True:
                size = len(levels) + 2
                candidates = _extend_itemsets(occurrences, size).filter(is_candidate)
                support_counts = candidates.groupBy("items").agg(
                    support.alias("support")
                )
                frequent, num_frequent = materialize_with_count(
                    support_counts.filter(is_frequent)
                )
                levels.append(frequent)
                if size == max_size or num_frequent <= size:
                    return union_all(levels)
                frequent_occurrences = lookup(
                    candidates, frequent.select("items"), "items", "inner"
                )
                occurrences = materialize(frequent_occurrences)

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct ``neighbours`` of each ``item`` that co-occurs with another."""
        small_basket_members = lookup(
            self.members.filter("bit = 0"), self.items.select("item", "mask"), "item"
        )
        small_basket_counts = (
            _with_later_items(small_basket_members)
            .filter(F.col("mask") == 0)
            .select("item", "later")
            .distinct()
            .select(
                F.explode(F.array("item", "later")).alias("item"),
                F.lit(1).alias("neighbours"),
            )
        )
        large_basket_counts = lookup(
            self.items, materialize(self._reach_of_masks()), "mask", "inner"
        )
        return (
            small_basket_counts.unionByName(
                large_basket_counts.select("item", "neighbours")
            )
            .groupBy("item")
            .agg(F.sum("neighbours").alias("neighbours"))
        )

    def _reach_of_masks(self) -> DataFrame:
        """Count the other items in the large baskets of each ``mask``.

        A neighbour is counted in the largest basket containing both items. Within a basket, items
        that are in the same larger baskets are handled as one equivalence class.
        """
        memberships = (
            self.items.groupBy("mask")
            .count()
            .withColumn(
                "bit", F.explode(F.transform(set_bit_positions("mask"), single_bit))
            )
            .withColumn("larger", _larger_baskets_mask())
        )
        classes = memberships.groupBy("bit", "larger").agg(F.sum("count").alias("size"))
        classes = materialize(classes)
        tile_counts = classes.groupBy("bit").agg(
            F.ceil(F.count("*") / TILE_ITEMS).alias("tiles")
        )
        classes = classes.join(F.broadcast(tile_counts), "bit")
        replicated = classes.select(
            "bit", _explode_tiles(), F.col("larger").alias("theirs"), "size"
        )
        new_neighbour_counts = (
            classes.select(
                "bit", F.pmod(F.xxhash64("larger"), "tiles").alias("tile"), "larger"
            )
            .join(replicated, ["bit", "tile"])
            .filter(F.col("larger").bitwiseAND(F.col("theirs")) == 0)
            .groupBy("bit", "larger")
            .agg(F.sum("size").alias("gain"))
        )
        return (
            memberships.join(new_neighbour_counts, ["bit", "larger"])
            .groupBy("mask")
            .agg((F.sum("gain") - 1).alias("neighbours"))
        )


def _larger_baskets_mask() -> Column:
    """Return the bits of ``mask`` for baskets larger than the one identified by ``bit``."""
    return F.col("mask").bitwiseAND(F.col("bit") - 1)


def _explode_tiles() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")


def _with_later_items(members: DataFrame, *keys: str) -> DataFrame:
    """Self-join on basket and keys into pairs with ``item < later``, intersecting their masks."""
    replicated = members.select(
        "basket",
        *keys,
        _explode_tiles(),
        F.col("item").alias("later"),
        F.col("mask").alias("later_mask"),
    )
    return (
        members.withColumn("tile", F.pmod(F.xxhash64("item"), "tiles"))
        .join(replicated, ["basket", *keys, "tile"])
        .filter(F.col("item") < F.col("later"))
        .withColumn("mask", F.col("mask").bitwiseAND(F.col("later_mask")))
    )


def _extend_itemsets(occurrences: DataFrame, size: int) -> DataFrame:
    """Join a basket's itemsets that differ only in their last item into sets of ``size`` items."""
    with_prefix = occurrences.withColumns(
        {"prefix": F.slice("items", 1, size - 2), "item": F.element_at("items", -1)}
    )
    return (
        _with_later_items(with_prefix, "prefix")
        .withColumn("items", F.concat("items", F.array("later")))
        .select(occurrences.columns)
    )
