"""Margin and discount reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.measures import sale_count
from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import is_finite, to_cents
from tillhouse.operators.dedupe import dated_sales, distinct_sales, keep_last
from tillhouse.operators.joins import lookup, with_attributes
from tillhouse.storage import materialize


def _cost_cents() -> Column:
    return F.col("quantity") * to_cents("unit_cost")


def _margin_cents() -> Column:
    return to_cents("total_amount") - _cost_cents()


def brand_margin(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Compute gross margin by brand and subcategory over sales with a known amount and cost."""
    deduped_sales = distinct_sales(sales, "product_id", "quantity", "total_amount")
    margin = F.col("margin")

    def sum_if_margin_known(cents: Column) -> Column:
        return coalesce_zero(F.sum(F.when(margin.isNotNull(), cents)))

    return (
        with_attributes(deduped_sales, dim_product, "brand", "subcategory", "unit_cost")
        .withColumn("margin", _margin_cents())
        .groupBy("brand", "subcategory")
        .agg(
            sale_count(),
            F.count(margin).alias("costed_sales"),
            sum_if_margin_known(to_cents("total_amount")).alias("revenue_cents"),
            sum_if_margin_known(_cost_cents()).alias("cost_cents"),
            F.count_if(margin < 0).alias("loss_sales"),
        )
        .withColumn(
            "margin_rate",
            F.try_divide(F.col("revenue_cents") - F.col("cost_cents"), "revenue_cents"),
        )
    )


def margin_at_historic_cost(
    sales: DataFrame, dim_product: DataFrame, fetched_products: DataFrame
) -> DataFrame:
    """Compute each sale's margin using the latest cost fetched on or before the sale date.

    Falls back to the cost in ``dim_product`` and excludes sales without a valid date.

    The as-of join is a plain lookup: each product's cost history is collected into one array with
    at most one entry per day, which avoids fanning out sales by the number of fetches.
    """
    fetched_costs = fetched_products.select(
        "product_id",
        utc_date("fetched_at").alias("known_from"),
        "fetched_at",
        "unit_cost",
    )
    daily_costs = keep_last(fetched_costs, ["product_id", "known_from"], ["fetched_at"])
    cost_entry = F.struct("known_from", "fetched_at", "unit_cost")
    cost_history = materialize(
        daily_costs.unionByName(
            dim_product.select("product_id", "unit_cost"), allowMissingColumns=True
        )
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list(cost_entry), asc=False).alias("newest_first"))
    )
    costs_as_of_sale = F.filter(
        "newest_first",
        lambda cost: cost.known_from.isNull() | (cost.known_from <= F.col("date")),
    )
    return (
        lookup(
            dated_sales(sales, "product_id", "quantity", "total_amount"),
            cost_history,
            "product_id",
        )
        .withColumn("cost", F.get(costs_as_of_sale, 0))
        .withColumn("unit_cost", F.col("cost.unit_cost"))
        .select(
            "sale_id",
            F.col("cost.fetched_at").alias("cost_fetched_at"),
            "unit_cost",
            _margin_cents().alias("margin_cents"),
        )
    )


def aggregate_by_discount_band(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Aggregate sales, mean quantity, list and discount amounts by subcategory and discount band."""
    quantity = F.col("quantity")
    price = F.col("unit_price")
    discount = F.col("discount")
    valid_sales = sales.filter(
        (quantity > 0) & (price > 0) & is_finite(price) & discount.between(0, 1)
    )
    band = (
        F.when(discount == 0, "none")
        .when(discount <= 0.1, "low")
        .when(discount <= 0.2, "medium")
        .otherwise("high")
    )
    return (
        with_attributes(
            distinct_sales(valid_sales, "product_id", quantity, price, discount),
            dim_product,
            "subcategory",
        )
        .groupBy("subcategory", band.alias("band"))
        .agg(
            sale_count(),
            F.avg(quantity).alias("mean_quantity"),
            F.sum(quantity * price).alias("list_amount"),
            F.sum(quantity * price * discount).alias("discount_amount"),
        )
    )
