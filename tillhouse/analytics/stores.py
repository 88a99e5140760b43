"""Sales by store and geography."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.measures import (
    customer_count,
    revenue,
    sale_count,
    sum_measure,
)
from tillhouse.days import day_count, to_day_key
from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.text import folded
from tillhouse.operators.dedupe import dated_sales, distinct_sales
from tillhouse.operators.joins import with_attributes

# Indexed by the number of geography columns that have been rolled up.
GEOGRAPHY_LEVELS = ["store", "city", "state", "country", "total"]


def count_daily_store_sales(
    sales: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count daily sales for each store with a sale in the range, zero-filling missing dates."""
    in_range = F.col("date_id").between(to_day_key(start_date), to_day_key(end_date))
    sales_by_date = F.map_from_entries(F.collect_list(F.struct("date", "sales")))
    offsets = F.sequence(F.lit(0), F.lit(day_count(start_date, end_date) - 1))
    return (
        dated_sales(sales.filter(in_range & F.isnotnull("store_id")), "store_id")
        .groupBy("store_id", "date")
        .agg(sale_count())
        .groupBy("store_id")
        .agg(sales_by_date.alias("by_day"))
        .withColumn("offset", F.explode(offsets))
        .withColumn("date", F.date_add(F.lit(start_date), "offset"))
        .select(
            "store_id",
            "date",
            coalesce_zero(F.col("by_day")[F.col("date")]).alias("sales"),
        )
    )


def build_geography_rollup(sales: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Roll up sales, exact customer counts and revenue from store ``level`` to the grand total."""
    store_customer_totals = (
        distinct_sales(sales, "store_id", "customer_id", "total_amount")
        .groupBy("store_id", "customer_id")
        .agg(sale_count(), revenue())
    )
    geo_cols = ["country", "state", "city"]
    level = F.lit(GEOGRAPHY_LEVELS)[F.bit_count(F.grouping_id())]
    return (
        with_attributes(store_customer_totals, dim_store, *geo_cols)
        .rollup(*geo_cols, "store_id")
        .agg(
            level.alias("level"),
            sum_measure("sales"),
            customer_count(),
            sum_measure("revenue_cents"),
        )
        .select("level", *geo_cols, "store_id", "sales", "customers", "revenue_cents")
    )


def aggregate_cross_border_sales(
    sales: DataFrame, dim_customer: DataFrame, dim_store: DataFrame
) -> DataFrame:
    """Aggregate sales by customer and store country, ignoring case and surrounding whitespace."""

    def normalize_country(dimension: DataFrame) -> DataFrame:
        return dimension.withColumn("country", F.nullif(folded("country"), F.lit("")))

    enriched_sales = distinct_sales(sales, "customer_id", "store_id", "total_amount")
    enriched_sales = with_attributes(
        enriched_sales, normalize_country(dim_customer), customer_country="country"
    )
    enriched_sales = with_attributes(
        enriched_sales, normalize_country(dim_store), store_country="country"
    )
    is_cross_border = F.col("customer_country") != F.col("store_country")
    country_total = F.sum("revenue_cents").over(Window.partitionBy("store_country"))
    return (
        enriched_sales.groupBy(
            "customer_country",
            "store_country",
            is_cross_border.alias("is_cross_border"),
        )
        .agg(sale_count(), customer_count(), revenue())
        .withColumn("store_country_share", F.try_divide("revenue_cents", country_total))
    )
