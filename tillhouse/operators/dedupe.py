"""Deduplication by key.

These use aggregations rather than windows: with map-side partial aggregation, a key with billions
of rows shuffles only one row per task. Null keys are treated as equal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName
from tillhouse.functions.dates import key_to_date


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values per key, preferring non-null values."""
    sort_key = F.struct(
        [part for name in order_by for part in (F.isnull(name), F.col(name))]
    )
    return _keep_one_per_key(df, keys, F.min_by, sort_key)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key, preferring non-null values."""
    return _keep_one_per_key(df, keys, F.max_by, F.struct(*order_by))


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    sort_key: Column,
) -> DataFrame:
    payload = F.struct([name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(agg_func(payload, sort_key).alias("kept"))
    return deduplicated.select(*keys, "kept.*").select(df.columns)


def dedupe(
    sales: DataFrame,
    keys: Sequence[str] = ("order_id",),
    order_by: Sequence[str] | None = ("sale_id",),
) -> DataFrame:
    """Deduplicate sales, by default keeping the row with the lowest sale id in each order.

    This drops the other lines of an order; ``keys=("sale_id",)`` drops only exact duplicates. With
    ``order_by=None`` an arbitrary row is kept for each key.
    """
    if order_by is None:
        return sales.dropDuplicates(list(keys))
    return keep_first(sales, keys, order_by)


def distinct_sales(sales: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return distinct sales with ``sale_id`` and the given columns, or all columns by default.

    Feed rows that share a sale id are exact duplicates, so only the selected columns are shuffled.
    """
    return (sales.select("sale_id", *columns) if columns else sales).distinct()


def with_valid_date(sales: DataFrame) -> DataFrame:
    """Parse the date key into a ``date`` column and drop rows where it is invalid."""
    return sales.withColumn("date", key_to_date("date_id")).filter(
        F.col("date").isNotNull()
    )


def dated_sales(sales: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``sale_id``, ``date`` and the given columns for distinct sales with a valid date."""
    return distinct_sales(with_valid_date(sales), "date", *columns)
