"""Link similar members within groups of any size, without enumerating all pairs.

Each group is hash-partitioned into blocks of bounded size. A few pivot members (``is_guide``) are
replicated to every block, so the blocks of a large group of near-duplicates connect through them in
one linear pass. Only members left outside the group's largest component (``core``) are then
compared with the other blocks. Each task returns a spanning forest, which preserves connectivity.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import RaggedArray, run_start_mask
from tillhouse.session import shuffle_partitions
from tillhouse.storage import ScratchSpace

NUM_PIVOTS = 16

# Takes a tile's values and returns a predicate that compares one member with others, by index.
Matcher = Callable[[RaggedArray], Callable[[int, np.ndarray], np.ndarray]]


def link_within_groups(
    members: DataFrame, matcher: Matcher, values_per_block: int, scratch: ScratchSpace
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connectivity as the within-group matches.

    ``members`` has ``group``, ``node`` and the array ``values`` that the matcher compares. A block
    holds about ``values_per_block`` values, excluding its pivots.
    """
    members = scratch.store(members)
    sizes = _group_sizes(members, "blocks", values_per_block)
    sizes, max_blocks = scratch.store_measured(sizes, F.max("blocks"))
    members = members.join(sizes, "group").withColumn("block", _hash_bucket("blocks"))

    is_pivot = (F.col("blocks") > 1) & (_hash_bucket("members", "guide") < NUM_PIVOTS)
    block_ids = F.when(F.col("is_guide"), _index_sequence("blocks")).otherwise(
        F.array("block")
    )
    blocks = members.withColumn("is_guide", is_pivot).withColumn(
        "block", F.explode(block_ids)
    )
    blocks = blocks.withColumns({"root": F.col("node"), "probes": F.lit(True)})
    first_pass = scratch.store(
        _build_spanning_forests(blocks, ["block"], F.desc("is_guide"), matcher)
    )
    if max_blocks <= 1:
        return first_pass.select("node", "root")

    roots = first_pass.groupBy("group", "node").agg(F.min("root").alias("root"))
    large_groups = members.filter("blocks > 1").join(roots, ["group", "node"])
    cores = large_groups.groupBy("group", "root").count().groupBy("group")
    cores = cores.agg(F.max(F.struct("count", "root")).root.alias("core")).hint(
        "rebalance"
    )
    large_groups = scratch.store(large_groups.join(cores, "group"))
    tiles = _build_non_core_tiles(large_groups, values_per_block)
    second_pass = _build_spanning_forests(
        tiles, ["block", "stray_block"], F.desc("probes"), matcher
    )
    return first_pass.unionByName(second_pass).select("node", "root")


def _group_sizes(
    members: DataFrame, blocks_col: str, values_per_block: int
) -> DataFrame:
    num_blocks = F.least(
        F.ceil(F.sum(F.size("values")) / values_per_block), F.count("*")
    )
    return members.groupBy("group").agg(
        F.count("*").alias("members"), num_blocks.alias(blocks_col)
    )


def _hash_bucket(count_col: str, salt: str = "block") -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "group", "node"), F.col(count_col))


def _index_sequence(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _build_non_core_tiles(members: DataFrame, values_per_block: int) -> DataFrame:
    """Build tiles by pairing each block of a group with each block of its non-core members."""
    non_core = members.filter("root != core")
    counts = (
        _group_sizes(non_core, "stray_blocks", values_per_block)
        .drop("members")
        .hint("rebalance")
    )
    probes = non_core.join(counts, "group").withColumn(
        "block", F.explode(_index_sequence("blocks"))
    )
    probes = probes.withColumns(
        {"stray_block": _hash_bucket("stray_blocks"), "probes": F.lit(True)}
    )
    targets = members.join(counts, "group").withColumn("probes", F.lit(False))
    return probes.unionByName(
        targets.withColumn("stray_block", F.explode(_index_sequence("stray_blocks")))
    )


def _build_spanning_forests(
    tiles: DataFrame, keys: list[str], order_by: Column, matcher: Matcher
) -> DataFrame:
    """Map each ``root`` in a tile, output as ``node``, to the first ``root`` connected to it."""

    def merge_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            tile_ids = batch["tile"].to_numpy()
            roots = batch["root"].to_numpy()
            is_probe = batch["probes"].to_numpy(zero_copy_only=False)
            values, offsets = RaggedArray.of_lists(batch["values"])
            merged = np.empty_like(roots)
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(tile_ids)), len(tile_ids)]
            ):
                tile_values = RaggedArray(
                    values[offsets[start] : offsets[end]],
                    offsets[start : end + 1] - offsets[start],
                )
                merged[start:end] = _union_matches(
                    roots[start:end], is_probe[start:end], matcher(tile_values)
                )
            yield pa.record_batch(
                {"group": batch["group"], "node": roots, "root": merged}
            )

    return (
        tiles.withColumn("tile", F.xxhash64("group", *keys))
        .repartition(shuffle_partitions(tiles.sparkSession), "tile")
        .sortWithinPartitions("tile", order_by, "node")
        .select("tile", "group", "root", "probes", "values")
        .mapInArrow(merge_components, "group long, node long, root long")
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by ``tile`` so that no tile spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        pending = [batch[last_tile_start:]]
        yield batch[:last_tile_start]
    yield from pending


def _union_matches(
    roots: np.ndarray, is_probe: np.ndarray, is_match: Callable
) -> np.ndarray:
    """Compare each probe with later members of other components, and merge those that match."""
    _, first_indices, inverse = np.unique(roots, return_index=True, return_inverse=True)
    labels = first_indices[inverse]
    for i in np.flatnonzero(is_probe[:-1]):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        if len(candidates) and len(matches := candidates[is_match(i, candidates)]):
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[labels[matches]] = merge_mask[labels[i]] = True
            labels[merge_mask[labels]] = merge_mask.argmax()
    return roots[labels]
