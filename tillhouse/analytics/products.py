"""Product rankings and slow-moving inventory."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.measures import revenue, units
from tillhouse.days import to_day_key
from tillhouse.operators.dedupe import dated_sales, distinct_sales, with_valid_date
from tillhouse.operators.joins import with_attributes
from tillhouse.operators.running import with_running_aggregates


def top_products_per_country(
    sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, top: int = 10
) -> DataFrame:
    """Return the top products by revenue for each customer country and quarter.

    Ties are broken by lowest product id. Each task keeps only its local ``top`` rows per group
    before the ranking shuffle.
    """
    product_sales = dated_sales(
        sales.filter(F.isnotnull("product_id")),
        "product_id",
        "customer_id",
        "quantity",
        "total_amount",
    )
    group_cols = ["country", "year", "quarter"]
    ranked_products = (
        with_attributes(product_sales, dim_customer, "country")
        .withColumns({"year": F.year("date"), "quarter": F.quarter("date")})
        .groupBy(*group_cols, "product_id")
        .agg(units(), revenue())
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(group_cols).orderBy(
                    F.desc("revenue_cents"), "product_id"
                )
            ),
        )
        .filter(F.col("rank") <= top)
    )
    return ranked_products.join(dim_product, "product_id", "left").select(
        *group_cols, "rank", "product_id", "product_name", "units", "revenue_cents"
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes.

    A product's class is based on the cumulative revenue share of the products ranked above it.
    """
    product_revenue = (
        distinct_sales(
            sales.filter(F.isnotnull("product_id")), "product_id", "total_amount"
        )
        .groupBy("product_id")
        .agg(revenue())
        .filter(F.col("revenue_cents") > 0)
        .withColumns({"descending": -F.col("revenue_cents"), "products": F.lit(1)})
    )
    preceding_revenue, total_revenue = (
        F.col(f"revenue_cents_{suffix}").cast("decimal(25, 0)")
        for suffix in ("before", "total")
    )
    abc_class = (
        F.when(preceding_revenue * 100 < total_revenue * a_percent, "A")
        .when(preceding_revenue * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    running_totals = with_running_aggregates(
        product_revenue,
        [],
        ["descending", "product_id"],
        sums=["products", "revenue_cents"],
    )
    return running_totals.select(
        "product_id",
        "revenue_cents",
        (F.col("products_before") + 1).alias("rank"),
        (F.col("revenue_cents_before") + F.col("revenue_cents")).alias(
            "cumulative_cents"
        ),
        abc_class.alias("abc_class"),
    )


def find_slow_movers(
    sales: DataFrame, dim_product: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each catalogue product's selling-day count and longest sales gap in a date range."""
    in_range = F.col("date_id").between(to_day_key(start_date), to_day_key(end_date))
    selling_days = (
        with_valid_date(sales.filter(in_range)).select("product_id", "date").distinct()
    )
    # A sentinel row on the day after the range closes the final gap and flags catalogue products.
    sentinel_rows = dim_product.select(
        "product_id", F.date_add(F.lit(end_date), 1).alias("date")
    )

    previous_date = F.lag("date").over(Window.partitionBy("product_id").orderBy("date"))
    sale_date = F.when(F.col("date") <= end_date, F.col("date"))
    gap_start = F.when(F.col("idle_days") > 0, F.col("idle_from"))
    gap_sort_key = F.struct(-F.col("idle_days"), "idle_from")
    return (
        selling_days.union(sentinel_rows)
        .withColumn(
            "idle_from", F.coalesce(F.date_add(previous_date, 1), F.lit(start_date))
        )
        .withColumn("idle_days", F.datediff("date", "idle_from"))
        .groupBy("product_id")
        .agg(
            F.count(sale_date).cast("int").alias("selling_days"),
            F.max(sale_date).alias("last_sold"),
            F.max("idle_days").alias("idle_days"),
            F.min_by(gap_start, gap_sort_key).alias("idle_from"),
            F.bool_or(sale_date.isNull()).alias("is_listed"),
        )
        .filter("is_listed")
        .drop("is_listed")
    )
