"""Sketch-based estimates and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import sketches
from tillhouse.models import demand, recommend, repeat_purchase, segments
from tillhouse.operators.cleaning import with_month_partitions
from tillhouse.plans.workspace import SALES_YEAR, Workspace
from tillhouse.sinks.processed_zone import MONTH_PARTITION_COLUMNS
from tillhouse.sources.tables import read_table, read_tables

# Models are trained on the first three quarters and evaluated on the fourth.
CUTOFF = date(SALES_YEAR, 9, 30)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per store and day, then estimate distinct buyers at four rollup levels."""
    workspace = Workspace(spark, data_dir)
    daily_sketches = with_month_partitions(
        sketches.build_daily_buyer_sketches(workspace.table("fact_sales"))
    )
    sketch_table = workspace.processed.table(
        "buyer_sketches", daily_sketches.schema, MONTH_PARTITION_COLUMNS
    )
    sketch_table.overwrite(daily_sketches)
    return sketches.estimate_distinct_buyers(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper quantiles of order value per store country."""
    return sketches.estimate_order_value_quantiles(
        *read_tables(spark, data_dir, "fact_sales", "dim_store")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products, stores and orders that account for at least 0.2% of rows."""
    columns = ["customer_id", "product_id", "store_id", "order_id"]
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "fact_sales"), columns
    )


def approx_store_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of stores."""
    return sketches.estimate_store_overlap(read_table(spark, data_dir, "fact_sales"))


def forecast_store_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's daily sales for the four weeks after the cutoff."""
    return demand.forecast_store_demand(
        read_table(spark, data_dir, "fact_sales"), date(SALES_YEAR, 1, 1), CUTOFF
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model quantity sold as a function of discount for each subcategory."""
    return demand.fit_discount_response(
        *read_tables(spark, data_dir, "fact_sales", "dim_product")
    )


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's repeat purchase probability for the quarter after the cutoff."""
    return repeat_purchase.predict_repeat_purchases(
        read_table(spark, data_dir, "fact_sales"), CUTOFF
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, excluding those they had purchased by the cutoff."""
    return recommend.recommend_products(
        read_table(spark, data_dir, "fact_sales"), CUTOFF
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by activity, discount usage, device and payment method."""
    return segments.segment_customers(read_table(spark, data_dir, "fact_sales"))
