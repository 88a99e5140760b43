"""Reports on sales, products, customers and orders."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    channels,
    customers,
    margins,
    orders,
    products,
    stores,
    trends,
)
from tillhouse.days import year_bounds
from tillhouse.plans.workspace import SALES_YEAR
from tillhouse.sources.bundles import parse_dimension_snapshots
from tillhouse.sources.tables import read_table, read_tables


def daily_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every calendar day, with rolling 7-day and year-to-date revenue."""
    return trends.compute_daily_kpis(
        *read_tables(spark, data_dir, "fact_sales", "dim_date")
    )


def monthly_subcategory_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, month-over-month growth and revenue share per subcategory."""
    return trends.compute_subcategory_growth(
        *read_tables(spark, data_dir, "fact_sales", "dim_product")
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, distinct customers and revenue by store, city, state and country."""
    return stores.build_geography_rollup(
        *read_tables(spark, data_dir, "fact_sales", "dim_store")
    )


def cross_border_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and distinct customers by customer country and store country."""
    return stores.aggregate_cross_border_sales(
        *read_tables(spark, data_dir, "fact_sales", "dim_customer", "dim_store")
    )


def channel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sales, orders and revenue by payment method, device and weekday/weekend."""
    return channels.build_channel_cube(
        *read_tables(spark, data_dir, "fact_sales", "dim_date")
    )


def brand_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin and loss-making sales per brand and subcategory at stored unit costs."""
    return margins.brand_margin(
        *read_tables(spark, data_dir, "fact_sales", "dim_product")
    )


def margin_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's margin using the product cost as of the sale date."""
    sales, dim_product, pages = read_tables(
        spark, data_dir, "fact_sales", "dim_product", "dimension_bundles"
    )
    return margins.margin_at_historic_cost(
        sales, dim_product, parse_dimension_snapshots(pages, "dim_product")
    )


def discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, quantity and discount amount by subcategory and discount band."""
    return margins.aggregate_by_discount_band(
        *read_tables(spark, data_dir, "fact_sales", "dim_product")
    )


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each customer country and quarter."""
    return products.top_products_per_country(
        *read_tables(spark, data_dir, "fact_sales", "dim_customer", "dim_product")
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products using an 80/15/5 split of cumulative revenue."""
    return products.assign_abc_classes(read_table(spark, data_dir, "fact_sales"))


def slow_moving_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's selling days and longest period without a sale in the year."""
    return products.find_slow_movers(
        *read_tables(spark, data_dir, "fact_sales", "dim_product"),
        *year_bounds(SALES_YEAR)
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(read_table(spark, data_dir, "fact_sales"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts grouped by first purchase month."""
    return customers.compute_cohort_retention(read_table(spark, data_dir, "fact_sales"))


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's sales chronologically and compute their cumulative spend."""
    return customers.compute_running_spend(read_table(spark, data_dir, "fact_sales"))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact new, daily, 7-day and 28-day active customer counts for each day of the year."""
    return customers.count_active_customers(
        read_table(spark, data_dir, "fact_sales"), *year_bounds(SALES_YEAR)
    )


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, flagging orders that span multiple days, customers or stores."""
    return orders.summarize_orders(read_table(spark, data_dir, "fact_sales"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with confidence and lift."""
    return orders.products_bought_together(read_table(spark, data_dir, "fact_sales"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products that appear in at least twenty orders."""
    return orders.frequent_product_sets(read_table(spark, data_dir, "fact_sales"))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return orders.compute_product_centrality(read_table(spark, data_dir, "fact_sales"))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked by shared order IDs; deduplicating by order conflates their sales."""
    return orders.find_linked_customer_groups(read_table(spark, data_dir, "fact_sales"))
