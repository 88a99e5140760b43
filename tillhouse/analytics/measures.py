"""Aggregate expressions shared across reports, aliased to their standard column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.money import sale_cents


def sale_count() -> Column:
    return F.count("*").alias("sales")


def units() -> Column:
    return coalesce_zero(F.sum("quantity")).alias("units")


def revenue() -> Column:
    return F.sum(sale_cents()).alias("revenue_cents")


def order_count() -> Column:
    return F.count_distinct("order_id").alias("orders")


def customer_count() -> Column:
    return F.count_distinct("customer_id").alias("customers")


def sum_measure(name: str) -> Column:
    """Sum a measure that was pre-aggregated at a finer grain, keeping its column name."""
    return F.sum(name).alias(name)
