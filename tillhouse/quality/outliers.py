"""Outlier detection for product prices and daily store sales."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.stores import count_daily_store_sales
from tillhouse.functions.columns import integer_divide
from tillhouse.functions.money import is_finite
from tillhouse.operators.dedupe import distinct_sales
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import with_running_aggregates
from tillhouse.storage import materialize


def price_outliers(
    sales: DataFrame, factor: float = 3, min_sales: int = 5
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's median.

    Uses the exact lower median. Products with fewer than ``min_sales`` priced sales or a
    non-positive median are excluded.
    """
    price = F.col("unit_price")
    median = F.col("median_price")
    priced_sales = distinct_sales(
        sales.filter(F.isnotnull("product_id") & is_finite(price)), "product_id", price
    )
    price_counts = priced_sales.groupBy("product_id", "unit_price").agg(
        F.count("*").alias("sales")
    )
    median_rank = integer_divide(F.col("sales_total") + 1, 2)
    medians = materialize(
        with_running_aggregates(
            price_counts, ["product_id"], ["unit_price"], sums=["sales"]
        )
        .filter((median_rank - F.col("sales_before")).between(1, F.col("sales")))
        .filter((F.col("sales_total") >= min_sales) & (price > 0))
        .select("product_id", price.alias("median_price"))
    )
    direction = F.when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    return (
        lookup(priced_sales, medians, "product_id", "inner")
        .select("sale_id", "product_id", price, median, direction.alias("side"))
        .filter(F.isnotnull("side"))
    )


def store_day_anomalies(
    sales: DataFrame, first_day: date, last_day: date, lookback_weeks: int = 8
) -> DataFrame:
    """Score each store's daily sales against the same weekday in the prior ``lookback_weeks``.

    ``score`` is a z-score with the standard deviation floored at one sale. Scoring starts
    ``lookback_weeks`` weeks after ``first_day``. Missing loads and store closures produce
    large negative scores.
    """
    lookback_window = (
        Window.partitionBy("store_id", F.weekday("date"))
        .orderBy("date")
        .rowsBetween(-lookback_weeks, -1)
    )
    stddev = F.greatest(F.stddev_pop("sales").over(lookback_window), F.lit(1.0))
    expected = F.avg("sales").over(lookback_window)
    return (
        count_daily_store_sales(sales, first_day, last_day)
        .withColumns(
            {"expected": expected, "score": (F.col("sales") - expected) / stddev}
        )
        .filter(F.col("date") >= first_day + timedelta(weeks=lookback_weeks))
    )
