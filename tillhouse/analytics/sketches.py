"""Approximate analytics using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.measures import revenue
from tillhouse.functions.dates import month_start
from tillhouse.operators.dedupe import distinct_sales, with_valid_date
from tillhouse.operators.joins import with_attributes
from tillhouse.storage import materialize, materialize_with_count

# 2^14 entries per sketch, for a standard error of about 0.8%.
SKETCH_PRECISION = 14
# Two blocks of sketches take about 50 MB.
STORES_PER_BLOCK = 128
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# Indexed by the grouping id of a cube over store and month.
_BUYER_LEVELS = ["store_month", "store", "month", "total"]


def build_daily_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``buyers`` per store and date, to persist and merge later."""
    return (
        with_valid_date(sales.dropna(subset=["customer_id", "store_id"]))
        .groupBy("store_id", "date")
        .agg(F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("buyers"))
    )


def estimate_distinct_buyers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per store and month, per store, per month and overall."""
    monthly_sketches = daily_sketches.groupBy(
        "store_id", month_start("date").alias("month")
    ).agg(F.hll_union_agg("buyers").alias("buyers"))
    return (
        monthly_sketches.cube("store_id", "month")
        .agg(
            F.lit(_BUYER_LEVELS)[F.grouping_id().cast("int")].alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
        )
        .select("level", "store_id", "month", "customers")
    )


def estimate_order_value_quantiles(
    sales: DataFrame,
    dim_store: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Return the exact order count and approximate order value quantiles per store country."""
    order_lines = distinct_sales(
        sales.filter(F.isnotnull("order_id")), "order_id", "store_id", "total_amount"
    )
    quantiles = F.percentile_approx(
        "revenue_cents",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        with_attributes(order_lines, dim_store, "country")
        .groupBy("country", "order_id")
        .agg(revenue())
        .groupBy("country")
        .agg(
            F.count("*").alias("orders"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select(
            "country", "orders", F.explode("quantiles").alias("percent", "value_cents")
        )
        .select("country", "percent", "orders", "value_cents")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Return the non-null values in each column that occur in at least ``min_share`` of the rows.

    The first pass keeps ``2 / min_share`` counters per column (Karp, Shenker and Papadimitriou,
    2003) and has no false negatives. The second pass counts only those candidates.
    """
    candidates = materialize(
        df.freqItems(list(columns), min_share / 2)
        .toDF(*columns)
        .unpivot([], list(columns), "column_name", "values")
        .select("column_name", F.explode("values").alias("key_value"))
    )
    return (
        df.unpivot([], list(columns), "column_name", "key_value")
        .join(F.broadcast(candidates), ["column_name", "key_value"], "left_semi")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .filter(F.col("estimated_rows") / df.agg(F.count("*")).scalar() >= min_share)
    )


def estimate_store_overlap(sales: DataFrame) -> DataFrame:
    """Estimate customer intersection and union sizes for each store pair using theta sketches.

    Only the per-store sketches are joined, so the join scales with store count, not sales volume.
    The self-join is blocked, so each sketch is shuffled once per block instead of once per pair.
    """
    sketches, num_stores = materialize_with_count(
        sales.dropna(subset=["store_id", "customer_id"])
        .groupBy("store_id")
        .agg(F.theta_sketch_agg("customer_id", SKETCH_PRECISION).alias("buyers"))
    )
    num_blocks = num_stores // STORES_PER_BLOCK + 1
    block_id = F.pmod(F.hash("store_id"), num_blocks)
    paired_block_id = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    left_sketches = sketches.select(
        "*", block_id.alias("row"), paired_block_id.alias("column")
    )
    right_sketches = left_sketches.toDF("store_b", "buyers_b", "column", "row")
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("buyers", "buyers_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("buyers", "buyers_b", SKETCH_PRECISION)
    )
    return (
        left_sketches.join(right_sketches, ["row", "column"])
        .filter(F.col("store_id") < F.col("store_b"))
        .withColumn("either_customers", union_size)
        .select(
            F.col("store_id").alias("store_a"),
            "store_b",
            F.least(intersection_size, "either_customers").alias("shared_customers"),
            "either_customers",
        )
    )
