"""Order summaries, market basket analysis and customer groups linked by shared order ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.measures import customer_count, revenue, sale_count, units
from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.dates import key_to_date
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedupe import distinct_sales
from tillhouse.operators.joins import lookup
from tillhouse.operators.page_rank import page_rank
from tillhouse.sizing import small_task_settings
from tillhouse.storage import materialize


def summarize_orders(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per order, including its total revenue.

    ``is_mixed`` flags orders that span multiple dates, customers or stores. ``product_ids`` is
    deduplicated, so its size is bounded by the product catalogue.
    """
    order_lines = sales.filter(F.isnotnull("order_id"))
    order_totals = (
        distinct_sales(
            order_lines,
            "order_id",
            "customer_id",
            "store_id",
            "quantity",
            "total_amount",
            key_to_date("date_id").alias("date"),
        )
        .groupBy("order_id")
        .agg(
            sale_count(),
            units(),
            revenue(),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            customer_count(),
            F.count_distinct("store_id").alias("stores"),
        )
    )
    order_products = order_lines.groupBy("order_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("product_ids")
    )
    spans_days = ~F.col("first_date").eqNullSafe(F.col("last_date"))
    is_mixed = spans_days | (F.greatest("customers", "stores") > 1)
    summaries = order_totals.join(order_products, "order_id").select(
        "order_id",
        "sales",
        "units",
        "revenue_cents",
        "product_ids",
        "first_date",
        "last_date",
        "customers",
        "stores",
        is_mixed.alias("is_mixed"),
    )
    with small_task_settings(sales):
        return materialize(summaries)


def _build_product_baskets(sales: DataFrame) -> Baskets:
    return Baskets(sales.select("order_id", "product_id").toDF("basket", "item"))


def products_bought_together(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders, with confidence and lift."""
    baskets = _build_product_baskets(sales)
    pairs = baskets.frequent_sets(min_orders, max_size=2).select(
        F.col("items")[0].alias("product_a"),
        F.col("items")[1].alias("product_b"),
        F.col("support").alias("orders_both"),
    )
    for side in "ab":
        item_support = baskets.items.select("item", "support").toDF(
            f"product_{side}", f"orders_{side}"
        )
        pairs = lookup(pairs, item_support, f"product_{side}")
    confidence = F.col("orders_both") / F.col("orders_a")
    total_orders = baskets.sizes.agg(F.count("*")).scalar()
    return pairs.select(
        "product_a",
        "product_b",
        "orders_both",
        "orders_a",
        "orders_b",
        confidence.alias("confidence"),
        (confidence * total_orders / F.col("orders_b")).alias("lift"),
    )


def frequent_product_sets(sales: DataFrame, min_orders: int = 20) -> DataFrame:
    """Return all itemsets of two or more products found in at least ``min_orders`` orders."""
    return (
        _build_product_baskets(sales)
        .frequent_sets(min_orders)
        .select(
            F.array_join(F.col("items").cast("array<string>"), ",").alias(
                "product_ids"
            ),
            F.size("items").alias("set_size"),
            F.col("support").alias("orders"),
        )
    )


def compute_product_centrality(
    sales: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each product's neighbour count and weighted PageRank in the co-purchase graph."""
    baskets = _build_product_baskets(sales)
    products = sales.select(F.col("product_id").alias("item")).dropna().distinct()
    return (
        page_rank(baskets, products, damping, iterations)
        .join(baskets.neighbour_counts(), "item", "left")
        .select(
            F.col("item").alias("product_id"),
            coalesce_zero("neighbours").alias("neighbours"),
            "score",
        )
    )


def find_linked_customer_groups(sales: DataFrame) -> DataFrame:
    """Find connected components of customers linked by shared order ids.

    Each group is identified by its minimum customer id. Within an order, customers are linked only
    to the minimum customer id, which avoids generating an edge for every pair.
    """
    order_customers = sales.select("order_id", "customer_id").dropna().distinct()
    shared_orders = materialize(
        sales.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .filter(F.col("lowest") < F.col("highest"))
    )
    edges = lookup(order_customers, shared_orders, "order_id", "inner").select(
        "lowest", "customer_id"
    )
    components = materialize(connected_components(edges.toDF("node", "other")))
    groups = materialize(
        components.groupBy("component").agg(
            F.min("node").alias("group_id"), F.count("*").alias("group_size")
        )
    )
    members = lookup(components, groups, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return (
        sales.select("customer_id")
        .dropna()
        .distinct()
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
