"""Sales by payment method, device and day type."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import domains
from tillhouse.analytics.measures import revenue, sale_count, sum_measure
from tillhouse.frames import union_all
from tillhouse.functions.columns import (
    coalesce_zero,
    integer_divide,
    set_bit_positions,
    single_bit,
)
from tillhouse.functions.text import choice_index
from tillhouse.operators.dedupe import distinct_sales
from tillhouse.operators.joins import with_attributes

CHANNEL_LABELS = {
    "payment": ["Other", *domains.PAYMENT_METHODS],
    "device": ["Other", *domains.DEVICE_TYPES],
    "day_type": ["Other", "Weekday", "Weekend"],
}


def build_channel_cube(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate sales, exact order counts and revenue by channel, labelling subtotals ``All``.

    A plain cube would shuffle each order eight times to count it. There are only 36 channels, so
    each order is reduced to a bitmask of its channels, and the cube is computed over the masks.
    """
    channel_sales = _with_channel(sales, dim_date)
    cube_cols = list(CHANNEL_LABELS)
    grouping_sets = [
        list(subset)
        for size in range(len(cube_cols) + 1)
        for subset in combinations(cube_cols, size)
    ]

    totals = _with_channel_labels(
        channel_sales.groupBy("channel").agg(sale_count(), revenue())
    )
    totals = totals.cube(*cube_cols).agg(
        sum_measure("sales"), sum_measure("revenue_cents")
    )

    mask_counts = (
        channel_sales.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(F.bit_or(single_bit(F.col("channel"))).alias("mask"))
        .groupBy("mask")
        .agg(F.count("*").alias("orders"))
        .withColumn("channel", F.explode(set_bit_positions("mask")))
    )
    order_counts = (
        _with_channel_labels(mask_counts)
        .groupingSets(
            [["mask", *subset] for subset in grouping_sets], "mask", *cube_cols
        )
        .agg(F.max("orders").alias("orders"))
    )
    return (
        union_all([totals, order_counts])
        .fillna("All", cube_cols)
        .groupBy(*cube_cols)
        .agg(
            sum_measure("sales"),
            coalesce_zero(F.sum("orders")).alias("orders"),
            sum_measure("revenue_cents"),
        )
    )


def _with_channel(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Deduplicate sales and encode their three labels as a mixed-radix ``channel`` code."""
    encoded_sales = distinct_sales(
        sales,
        "order_id",
        "date_id",
        "total_amount",
        choice_index("payment_method", domains.PAYMENT_METHODS).alias("payment"),
        choice_index("device_type", domains.DEVICE_TYPES).alias("device"),
    )
    encoded_sales = with_attributes(encoded_sales, dim_date, "is_weekend")
    encoded_sales = encoded_sales.withColumn(
        "day_type", coalesce_zero(F.col("is_weekend").cast("int") + 1)
    )
    channel_code = F.lit(0)
    for name, labels in CHANNEL_LABELS.items():
        channel_code = channel_code * len(labels) + F.col(name)
    return encoded_sales.select(
        "order_id", "total_amount", channel_code.alias("channel")
    )


def _with_channel_labels(df: DataFrame) -> DataFrame:
    channel_code, label_cols = F.col("channel"), {}
    for name, labels in reversed(CHANNEL_LABELS.items()):
        label_cols[name] = F.lit(labels)[(channel_code % len(labels)).cast("int")]
        channel_code = integer_divide(channel_code, len(labels))
    return df.withColumns(label_cols)
