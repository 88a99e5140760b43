"""Cluster similar documents into shards of near-equal byte size, using the leaves of a k-d tree.

Each node represents a range of shard ids. It is split along its widest dimension at the
byte-weighted median, or at the proportional quantile if its shard count is odd. The exact medians
of a level are computed together by iterative histogram refinement, so building the tree does not
sort or shuffle any rows. Ties are broken by hash, so a source that dominates the corpus is spread
over as many shards as it fills.
"""

import json
import math
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType

from tillhouse.functions.columns import (
    ColumnOrName,
    as_column,
    coalesce_zero,
    integer_divide,
)
from tillhouse.llm.corpus import coalesce_empty, spread, version
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import with_running_aggregates
from tillhouse.storage import ScratchSpace

# Bytes that a stored document needs for its id, in addition to its text.
ROW_OVERHEAD_BYTES = 8
# Limits on the tree and the per-level histograms, which are collected to the driver.
MAX_SHARDS = 1 << 17
MAX_BINS = 1 << 10
HISTOGRAM_CELLS = 1 << 20
COORDINATE_BITS, TIE_BITS = 24, 38


def stored_size(text: ColumnOrName) -> Column:
    return F.octet_length(coalesce_empty(text)).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame,
    size: ColumnOrName,
    dimensions: Sequence[ColumnOrName],
    group_key: ColumnOrName,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` within it, both contiguous from 0 given enough rows.

    ``df`` should contain only metadata, since all columns are passed through; existing ``shard``
    or ``slot`` columns are replaced. Specify either the number of ``shards`` or ``target_bytes``,
    the maximum mean shard size. Rows with the same ``group_key`` are co-located unless they would
    overflow a shard. Slots are in pseudorandom order. A shard's size deviates from the mean by
    little more than the size of the largest co-located group.

    Dimensions may be numbers, dates, timestamps or strings. Strings are encoded by their rank among
    the column's distinct values. Each dimension's width is normalized by its width over the whole
    table. Nulls sort first, and a null size counts as 0. Duplicate rows get separate slots, and
    empty input returns no rows.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    sized = df.select(
        F.struct("*").alias("row"),
        coalesce_zero(size).cast("long").alias("size"),
        *[
            as_column(dimension).alias(axis)
            for dimension, axis in zip(dimensions, axes, strict=True)
        ],
        F.xxhash64(group_key).alias("group"),
        F.monotonically_increasing_id().alias("number"),
    )
    with ScratchSpace(df.sparkSession) as scratch:
        sized, total_bytes = scratch.store_measured(sized, F.sum("size"))
        shards = (
            max(math.ceil(total_bytes / target_bytes), 1) if shards is None else shards
        )
        if not 0 < shards <= MAX_SHARDS:
            raise ValueError(f"cannot make {shards} shards")
        units = _with_assignment_units(
            _with_coordinates(sized, axes, scratch), total_bytes / shards
        )
        assigned = _assign_leaf_shards(scratch.store(units), len(axes), shards)
        slot_counts = assigned.select(
            "row", "shard", "turn", "number", F.lit(1).alias("slot")
        )
        with_slots = with_running_aggregates(
            slot_counts, ["shard"], ["turn", "number"], sums=["slot"]
        )
        passthrough_cols = [
            F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
        ]
        return scratch.keep(
            with_slots.select(
                *passthrough_cols, "shard", F.col("slot_before").alias("slot")
            )
        )


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[str] = ("source", "lang"),
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` to the documents, clustering by ``dimensions`` and size.

    Identical texts are co-located. The tree is built from metadata, so the texts are shuffled only
    once. Rows with the same id, text and dimensions all take their other columns from one of them.
    """
    join_key = F.struct("doc_id", version(), F.struct(*dimensions).alias("dimensions"))
    metadata = spread(docs).select(
        join_key.alias("identity"),
        stored_size("text").alias("size"),
        F.xxhash64("text").alias("text_key"),
    )
    axes = [*(F.col("identity.dimensions")[name] for name in dimensions), F.log("size")]
    assignments = assign_shards(
        metadata, "size", axes, "text_key", shards, target_bytes
    )
    keyed_docs = docs.select(join_key.alias("identity"), F.struct("*").alias("row"))
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    joined = assignments.join(keyed_docs.dropDuplicates(["identity"]), "identity")
    return joined.select(*passthrough_cols, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one Parquet file, sorted by slot, in a new directory ``path/shard=N``."""
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def _with_coordinates(
    df: DataFrame, axes: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Replace the axis columns with a ``point`` array, encoding strings by rank."""
    ranked = df
    for axis in axes:
        if isinstance(df.schema[axis].dataType, StringType):
            distinct = df.select(axis).dropna().distinct().withColumn("rank", F.lit(1))
            ranks = with_running_aggregates(distinct, [], [axis], sums=["rank"]).select(
                axis, "rank_before"
            )
            ranked = lookup(ranked, scratch.store(ranks), axis)
            ranked = ranked.drop(axis).withColumnRenamed("rank_before", axis)
    point = F.array(
        [_to_coordinate(F.col(axis), ranked.schema[axis].dataType) for axis in axes]
    )
    return ranked.withColumn("point", point).drop(*axes)


def _to_coordinate(value: Column, data_type: DataType) -> Column:
    """Convert to an order-preserving double, or null if the value is null or not finite."""
    number = (F.unix_date(value) if isinstance(data_type, DateType) else value).cast(
        "double"
    )
    return F.when(F.abs(number) < math.inf, number)


def _with_assignment_units(df: DataFrame, shard_bytes: float) -> DataFrame:
    """Add the ``unit`` of assignment: the row's group if it fits in a shard, otherwise the row."""
    groups = df.groupBy("group").agg(
        F.sum("size").alias("total"), F.min("point").alias("least")
    )
    fits_in_shard = F.col("total") <= shard_bytes
    row_hash = F.xxhash64(F.col("row").cast("string"))
    return df.join(groups.hint("rebalance"), "group").select(
        "row",
        "size",
        "number",
        row_hash.alias("turn"),
        F.when(fits_in_shard, F.col("least")).otherwise(F.col("point")).alias("point"),
        F.when(fits_in_shard, F.col("group")).otherwise(row_hash).alias("unit"),
    )


def _assign_leaf_shards(
    units: DataFrame, num_dimensions: int, shards: int
) -> DataFrame:
    """Build the k-d tree and assign each row a ``shard`` from its ``point`` and ``unit``.

    Nodes are numbered from 0 within each level, and a node's children are adjacent on the next
    level. A leaf is carried down as its own right child.
    """
    nodes = units.withColumn("node", F.lit(0))
    shard_counts = np.array([shards])
    scales = None
    while shard_counts.max() > 1:
        lows, widths, sizes = _compute_bounding_boxes(
            nodes, len(shard_counts), num_dimensions
        )
        scales = np.where(widths > 0, widths, 1) if scales is None else scales
        widest = np.arange(len(shard_counts)), (widths / scales).argmax(axis=1)
        keyed = nodes.withColumn(
            "key", _sort_key(widest[1], lows[widest], widths[widest])
        )
        split_keys = _weighted_quantiles(
            keyed, sizes * (shard_counts // 2) / shard_counts
        )
        child = 2 * F.col("node") + (
            F.col("key") >= _lookup_by_node(split_keys, "long")
        ).cast("int")
        # explode blocks predicate pushdown, which would repeatedly inline all earlier levels.
        nodes = keyed.withColumn("node", F.explode(F.array(child)))
        shard_counts = np.column_stack(
            [shard_counts // 2, shard_counts - shard_counts // 2]
        ).ravel()
    return nodes.withColumn(
        "shard", _lookup_by_node(np.cumsum(shard_counts) - shard_counts, "int")
    )


def _lookup_by_node(values: np.ndarray, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values.tolist())), f"array<{element_type}>")[
        F.col("node")
    ]


def _compute_bounding_boxes(
    nodes: DataFrame, num_nodes: int, num_dimensions: int
) -> tuple[np.ndarray, ...]:
    """Return the minimum coordinates, widths and total bytes of each node."""
    coordinates = [F.get("point", axis) for axis in range(num_dimensions)]
    corners = [
        F.array([coalesce_zero(agg_fn(coord)) for coord in coordinates])
        for agg_fn in (F.min, F.max)
    ]
    (lows, highs), sizes = np.zeros((2, num_nodes, num_dimensions)), np.zeros(num_nodes)
    for node, *box in nodes.groupBy("node").agg(*corners, F.sum("size")).collect():
        lows[node], highs[node], sizes[node] = box
    return lows, highs - lows, sizes


def _sort_key(axes: np.ndarray, lows: np.ndarray, widths: np.ndarray) -> Column:
    """Build an integer key that sorts by the node's split coordinate, nulls first, then by hash."""
    scales = ((1 << COORDINATE_BITS) - 2) / np.where(widths > 0, widths, 1)
    offset = F.get("point", _lookup_by_node(axes, "int")) - _lookup_by_node(
        lows, "double"
    )
    quantized = coalesce_zero(F.floor(offset * _lookup_by_node(scales, "double")) + 1)
    return F.shiftleft(quantized, TIE_BITS) + F.shiftrightunsigned(
        "unit", 64 - TIE_BITS
    )


def _weighted_quantiles(nodes: DataFrame, target_sizes: np.ndarray) -> np.ndarray:
    """Return, for each node, the ``key`` below which total bytes are closest to its target size.

    Each pass sums bytes over equal-width bins of the remaining key range, then narrows the range to
    the bin where the cumulative sum reaches the target, until a single key remains.
    """
    num_bins = min(MAX_BINS, HISTOGRAM_CELLS // len(target_sizes))
    low = np.zeros(len(target_sizes), np.int64)
    high = np.where(target_sizes > 0, 1 << 62, -1)
    target_sizes = target_sizes.copy()
    while (high > low).any():
        min_key = _lookup_by_node(low, "long")
        bin_widths = np.maximum(high - low, 0) // num_bins + 1
        histograms = (
            nodes.filter(F.col("key").between(min_key, _lookup_by_node(high, "long")))
            .groupBy(
                "node",
                integer_divide(
                    F.col("key") - min_key, _lookup_by_node(bin_widths, "long")
                ),
            )
            .agg(F.sum("size"), F.min("key"), F.max("key"))
        )
        for node, bins in groupby(sorted(histograms.collect()), itemgetter(0)):
            for _, _, size, low[node], high[node] in bins:
                if target_sizes[node] <= size:
                    break
                target_sizes[node] -= size
            if low[node] == high[node]:
                low[node], high[node] = low[node] + (2 * target_sizes[node] > size), -1
    return low
