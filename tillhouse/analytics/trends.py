"""Sales trends over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.measures import (
    customer_count,
    order_count,
    revenue,
    sale_count,
    units,
)
from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.dates import month_start
from tillhouse.operators.dedupe import dated_sales, distinct_sales
from tillhouse.operators.joins import with_attributes


def compute_monthly_revenue(processed_sales: DataFrame) -> DataFrame:
    """Aggregate row count, units and revenue by month from the processed table."""
    return processed_sales.groupBy("year", "month").agg(
        sale_count(), units(), revenue()
    )


def compute_daily_kpis(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute zero-filled KPIs per calendar day, with rolling 7-day and year-to-date revenue."""
    daily_totals = (
        distinct_sales(
            sales, "date_id", "order_id", "customer_id", "quantity", "total_amount"
        )
        .groupBy("date_id")
        .agg(sale_count(), order_count(), customer_count(), units(), revenue())
    )
    # These windows process only one row per calendar day.
    rolling_7d_window = Window.orderBy(F.unix_date("full_date")).rangeBetween(-6, 0)
    ytd_window = Window.partitionBy(F.year("full_date")).orderBy("full_date")
    return (
        dim_date.select("date_id", "full_date")
        .join(daily_totals, "date_id", "left")
        .fillna(0)
        .withColumn("revenue_7d_cents", F.sum("revenue_cents").over(rolling_7d_window))
        .withColumn("revenue_ytd_cents", F.sum("revenue_cents").over(ytd_window))
    )


def compute_subcategory_growth(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Compute monthly revenue, month-over-month growth and revenue share per subcategory."""
    monthly_totals = (
        with_attributes(
            dated_sales(sales, "product_id", "total_amount"), dim_product, "subcategory"
        )
        .groupBy(month_start("date").alias("month"), "subcategory")
        .agg(revenue())
    )
    month_index = F.year("month") * 12 + F.month("month")
    previous_month_window = (
        Window.partitionBy("subcategory").orderBy(month_index).rangeBetween(-1, -1)
    )
    current = F.col("revenue_cents")
    previous = F.col("previous_cents")
    return (
        monthly_totals.withColumn(
            "previous_cents", coalesce_zero(F.sum(current).over(previous_month_window))
        )
        .withColumn("growth", F.try_divide(current - previous, previous))
        .withColumn(
            "month_share",
            F.try_divide(current, F.sum(current).over(Window.partitionBy("month"))),
        )
    )
