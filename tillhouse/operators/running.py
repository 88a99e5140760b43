"""Running aggregates over ordered groups of any size.

A standard window sorts each group in a single task. This module range-partitions groups into
slices, in proportion to their size, using sampled boundaries. Each slice is windowed separately
and combined with the aggregates of the group's preceding slices. Sampling affects only the slice
boundaries, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.draws import draw_uniform
from tillhouse.session import parallelism
from tillhouse.storage import materialize_with_count

ROWS_PER_SLICE = 1_000_000
SLICES_PER_TASK = 16
# Caps both broadcasts: this many boundaries, and twice as many rows of slice aggregates.
MAX_SLICE_BOUNDARIES = 200_000


def with_running_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group.

    For each column in ``sums``, ``<column>_before`` is its sum over the preceding rows (0 for the
    first) and ``<column>_total`` is its sum over the group. For each column in ``maxima``,
    ``<column>_before`` is its maximum over the preceding rows (null for the first). ``order_by``
    is ascending and must have no ties within a group. If ``partition_by`` is empty, all rows form
    one group.
    """
    group_key = F.struct(*partition_by) if partition_by else F.lit(0)
    materialized_df, row_count = materialize_with_count(
        df.withColumn("_group", group_key)
    )
    sliced_df = _with_slices(materialized_df, row_count, order_by)

    group_window = Window.partitionBy("_group")
    preceding_slices = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_aggregates = (
        sliced_df.filter("_is_cut")
        .groupBy("_group", "_slice")
        .agg(
            *[F.sum(name).alias(name) for name in sums],
            *[F.max(name).alias(name) for name in maxima],
        )
        .select(
            "_group",
            "_slice",
            *[
                F.sum(name).over(preceding_slices).alias(f"_carried_{name}")
                for name in sums
            ],
            *[F.sum(name).over(group_window).alias(f"_whole_{name}") for name in sums],
            *[
                F.max(name).over(preceding_slices).alias(f"_carried_{name}")
                for name in maxima
            ],
        )
    )

    slice_window = Window.partitionBy(*partition_by, "_slice")
    preceding_rows = slice_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    agg_exprs = {}
    for name in sums:
        running_sum = F.sum(name).over(preceding_rows)
        agg_exprs[f"{name}_before"] = coalesce_zero(f"_carried_{name}") + coalesce_zero(
            running_sum
        )
        agg_exprs[f"{name}_total"] = F.coalesce(
            f"_whole_{name}", F.sum(name).over(slice_window)
        )
    for name in maxima:
        agg_exprs[f"{name}_before"] = F.greatest(
            f"_carried_{name}", F.max(name).over(preceding_rows)
        )
    joined_df = sliced_df.join(
        F.broadcast(slice_aggregates), ["_group", "_slice"], "left"
    )
    return joined_df.select(
        *df.columns, *[expr.alias(name) for name, expr in agg_exprs.items()]
    )


def _with_slices(df: DataFrame, row_count: int, order_by: Sequence[str]) -> DataFrame:
    """Add ``_slice``, non-decreasing in each group's order, and flag split groups as ``_is_cut``."""
    num_boundaries = max(
        row_count // ROWS_PER_SLICE, SLICES_PER_TASK * parallelism(df.sparkSession)
    )
    num_boundaries = min(num_boundaries, MAX_SLICE_BOUNDARIES)
    sort_key = F.struct(*order_by)
    boundaries = (
        df.select("_group", sort_key.alias("cut"))
        .withColumn("draw", draw_uniform(0, "cut", F.struct("_group", "cut")))
        .filter(F.col("draw") < num_boundaries / max(row_count, 1))
        .orderBy("draw", "_group", "cut")
        .limit(num_boundaries)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("cut")).alias("_cuts"))
    )
    sliced_df = df.join(F.broadcast(boundaries), "_group", "left").withColumn(
        "_slice", F.lit(0)
    )
    # Binary search the group's boundaries, with one projection per step so that codegen applies.
    for step in (2**power for power in reversed(range(num_boundaries.bit_length()))):
        exceeds_boundary = F.get("_cuts", F.col("_slice") + (step - 1)) < sort_key
        sliced_df = sliced_df.withColumn(
            "_slice", F.col("_slice") + F.when(exceeds_boundary, step).otherwise(0)
        )
    return sliced_df.withColumn("_is_cut", F.col("_cuts").isNotNull()).drop("_cuts")
