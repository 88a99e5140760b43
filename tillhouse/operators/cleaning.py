"""Row-level transformations that turn feed records into rows of the processed table."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import key_to_date, today_key
from tillhouse.functions.money import finite_or_null, round_money
from tillhouse.operators.dedupe import dedupe

_LONG_VALUES = range(-(2**63), 2**63)


def _parse_date_key(raw_key: int | str | None, today: date | None) -> Column:
    if raw_key is None or raw_key == "":
        return today_key(today)
    key = int(str(raw_key))
    return F.lit(key if key in _LONG_VALUES else None).cast("long")


def sales_for_date(
    sales: DataFrame, date_id: int | str | None = None, today: date | None = None
) -> DataFrame:
    """Filter sales to one date key, defaulting to today's.

    The key is not validated as a calendar date, but a non-integer key raises ``ValueError``.
    """
    return sales.filter(F.col("date_id") == _parse_date_key(date_id, today))


def sales_for_requests(
    sales: DataFrame, requests: Sequence[str | None], today: date | None = None
) -> DataFrame:
    """Apply :func:`sales_for_date` to several requests in one scan, tagging rows by ``request``."""
    keys = [_parse_date_key(request, today) for request in requests]
    request_structs = [
        F.struct(
            F.lit(request).cast("string").alias("request"), key.alias("requested_key")
        )
        for request, key in zip(requests, keys, strict=True)
    ]
    return (
        sales.filter(F.col("date_id").isin(keys))
        .select(F.inline(F.array(request_structs)), "*")
        .filter(F.col("date_id") == F.col("requested_key"))
        .drop("requested_key")
    )


def unwrap_records(df: DataFrame, column: str = "array") -> DataFrame:
    """Explode a wrapper column into one row per element; a no-op if the column is absent."""
    return df.select(F.inline(column)) if column in df.columns else df


def with_processed_timestamp(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add ``processed_timestamp``, set to ``at`` or, by default, the query start time."""
    return df.withColumn(
        "processed_timestamp", F.current_timestamp() if at is None else F.lit(at)
    )


def with_month_partitions(df: DataFrame) -> DataFrame:
    """Add the partition columns ``year`` and ``month``, derived from ``date``."""
    return df.withColumns({"year": F.year("date"), "month": F.month("date")})


def with_date_partitions(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Replace ``date_id`` with ``date``, ``year`` and ``month``, all null for an invalid key."""
    return with_month_partitions(
        sales.withColumn("date", key_to_date("date_id", strict))
    ).drop("date_id")


def to_processed_sales(sales: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add date partitions and the processing timestamp, keeping bad keys in ``invalid_date_id``."""
    parsed = with_date_partitions(sales.withColumn("invalid_date_id", F.col("date_id")))
    invalid_key = F.when(F.col("date").isNull(), F.col("invalid_date_id"))
    return with_processed_timestamp(
        parsed.withColumn("invalid_date_id", invalid_key), at
    )


def clean_sales(
    records: DataFrame, at: datetime | None = None, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Clean one batch: unwrap, deduplicate by key, parse dates and add the processing timestamp."""
    return to_processed_sales(dedupe(unwrap_records(records), keys), at)


def with_total_amount(sales: DataFrame, column: str = "total_amount") -> DataFrame:
    """Set ``column`` to the discounted line total, matching point-of-sale rounding."""
    unrounded = F.col("quantity") * F.col("unit_price") * (1 - F.col("discount"))
    return sales.withColumn(column, finite_or_null(unrounded)).withColumn(
        column, round_money(column)
    )


def count_batch_records(records: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count the ``records`` in each batch, including duplicates."""
    return records.groupBy(*group_by).agg(F.count("*").alias("records"))
