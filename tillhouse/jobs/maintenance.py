"""Upsert, reprocess and compact the processed fact table. Interrupted jobs are safe to rerun."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.days import day_keys
from tillhouse.frames import union_all
from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.money import sale_cents
from tillhouse.operators.cleaning import to_processed_sales, clean_sales
from tillhouse.operators.joins import lookup
from tillhouse.operators.sieve import KeyBitmapFilter
from tillhouse.schemas import DATED_SALES
from tillhouse.sinks.merge import upsert
from tillhouse.sinks.processed_zone import (
    MONTH_PARTITION_COLUMNS,
    VERSION_ORDER,
    ProcessedZone,
    month_partitions,
)
from tillhouse.sources.documents import last_landed, parse_raw_records
from tillhouse.sources.feed import SalesSource, fetch_days
from tillhouse.sizing import fits_broadcast
from tillhouse.storage import ScratchSpace, materialize

# About 100 MB of Parquet.
ROWS_PER_FILE = 4_000_000


def upsert_sales(
    raw_objects: DataFrame, processed_root: str, at: datetime | None = None
) -> DataFrame:
    """Upsert raw objects into the processed table, keeping each sale's latest landed version.

    Only month partitions with changes are rewritten, and a sale whose date moves to another month
    is removed from its old partition. A version that landed before a stored or previously merged
    version is ignored, so files may be merged in any order. Returns each merged ``sale_id`` with
    its ``action``: inserted, updated or unchanged.
    """
    processed = ProcessedZone(raw_objects.sparkSession, processed_root)
    table = processed.sales.recover()
    version_log = processed.merged_versions
    incoming = materialize(
        to_processed_sales(last_landed(parse_raw_records(raw_objects)), at)
    )
    existing = table.read()
    with ScratchSpace(processed.spark) as scratch:
        if not fits_broadcast(existing):
            existing, _ = KeyBitmapFilter(incoming, ["sale_id"], scratch).split(
                existing
            )
        classified = materialize(
            _with_upsert_actions(incoming, existing, version_log.read())
        )
    # A newer version with unchanged values triggers no partition rewrite, so track it in the
    # separate version log.
    version_log.append(
        classified.filter(F.col("is_same") & (_landing_version() > F.col("newest")))
    )
    upsert(table, classified.filter(F.col("action") != "unchanged"), ["sale_id"])
    return classified.select("sale_id", "action")


def _landing_version() -> Column:
    return F.struct("landed_at", "file_id")


def _with_upsert_actions(
    incoming: DataFrame, existing: DataFrame, version_log: DataFrame
) -> DataFrame:
    """Add ``is_same`` (matches stored values), ``newest`` (latest known version) and ``action``."""
    values = F.struct(*DATED_SALES.names, "invalid_date_id")
    is_same = F.when(F.isnotnull("stored"), F.col("stored").eqNullSafe(F.col("landed")))
    matched = (
        union_all(
            [existing.select(*version_log.columns, values.alias("stored")), version_log]
        )
        .join(incoming.select("sale_id", values.alias("landed")), "sale_id")
        .groupBy("sale_id")
        .agg(
            F.bool_and(is_same).alias("is_same"),
            F.max(_landing_version()).alias("newest"),
        )
    )
    action = (
        F.when(F.col("is_same") | (_landing_version() < F.col("newest")), "unchanged")
        .when(~F.col("is_same"), "updated")
        .otherwise("inserted")
    )
    return incoming.join(matched, "sale_id", "left").withColumn("action", action)


def reprocess_days(
    spark: SparkSession,
    source: SalesSource,
    processed_root: str,
    first_day: date,
    last_day: date,
    at: datetime | None = None,
) -> None:
    """Replace the stored rows in a date range with a fresh, cleaned load of each day.

    The table is partitioned by month, so the other days in the affected partitions are carried
    over. Files in other partitions are not modified.
    """
    table = ProcessedZone(spark, processed_root).sales.recover()
    months = month_partitions(first_day, last_day)
    date_keys = day_keys(first_day, last_day)
    # Drop records dated outside the range; otherwise every rerun would append them again.
    fetched = fetch_days(spark, source, date_keys).filter(
        F.col("date_id").isin(date_keys)
    )
    reloaded = clean_sales(fetched, at, keys=["day_key", "order_id"])
    other_days = table.read(months).filter(~F.col("date").between(first_day, last_day))
    table.replace(other_days.unionByName(reloaded, allowMissingColumns=True), months)


def compact_sales(
    spark: SparkSession,
    processed_root: str,
    months: Sequence[str] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Deduplicate sales and compact each month partition, never increasing its file count.

    Rows are duplicates if they match on every source field, and the earliest is kept. Corrections
    are not duplicates and are retained, as are all rows without a sale ID. For a corrected sale,
    the latest duplicate is kept instead to preserve version order.

    ``months`` limits the job to the given partitions. Returns each month's row and file counts
    before and after compaction, and its revenue afterwards.
    """
    table = ProcessedZone(spark, processed_root).sales.recover()
    stats_before = materialize(_compute_partition_stats(table.read(months)))
    target_file_count = F.least("files", F.ceil(F.col("rows") / rows_per_file)).alias(
        "wanted_files"
    )
    other_months = (
        [] if months is None else sorted(set(table.partitions()).difference(months))
    )
    deduplicated = _deduplicate_stored_sales(
        table.read(months), table.read(other_months)
    )
    with_file_counts = lookup(
        deduplicated.withColumn("period", F.struct(*MONTH_PARTITION_COLUMNS)),
        stats_before.select("period", target_file_count),
        "period",
    )
    nonempty_months = table.partitions_of(stats_before.select("period.*"))
    table.replace(
        with_file_counts,
        nonempty_months,
        file_number=F.pmod(F.xxhash64("sale_id", "order_id"), "wanted_files"),
    )

    stats_after = _compute_partition_stats(table.read(months))
    return stats_before.join(stats_after, "period", "left").select(
        "period.*",
        stats_before.rows.alias("rows_before"),
        coalesce_zero(stats_after.rows).alias("rows_after"),
        coalesce_zero(stats_after.revenue_cents).alias("revenue_cents"),
        stats_before.files.alias("files_before"),
        coalesce_zero(stats_after.files).alias("files_after"),
    )


def _deduplicate_stored_sales(
    sales: DataFrame, other_month_sales: DataFrame
) -> DataFrame:
    audit_cols = [name for name in VERSION_ORDER if name not in DATED_SALES.names]
    data_cols = [name for name in sales.columns if name not in audit_cols]
    audit_aggs = F.min(F.struct(audit_cols)).alias("earliest"), F.max(
        F.struct(audit_cols)
    ).alias("latest")
    versions = sales.dropna(subset="sale_id").groupBy(data_cols).agg(*audit_aggs)
    is_corrected = F.count("*").over(Window.partitionBy("sale_id")) > 1
    return (
        union_all([versions, other_month_sales.select("sale_id").dropna().distinct()])
        .withColumn(
            "origin", F.when(is_corrected, F.col("latest")).otherwise(F.col("earliest"))
        )
        .dropna(subset="origin")
        .select(*data_cols, "origin.*")
        .unionByName(sales.filter(F.isnull("sale_id")))
    )


def _compute_partition_stats(sales: DataFrame) -> DataFrame:
    file_stats = sales.groupBy(*MONTH_PARTITION_COLUMNS, F.input_file_name()).agg(
        F.count("*").alias("rows"), F.sum(sale_cents()).alias("revenue_cents")
    )
    return file_stats.groupBy(F.struct(*MONTH_PARTITION_COLUMNS).alias("period")).agg(
        F.count("*").alias("files"),
        F.sum("rows").alias("rows"),
        F.sum("revenue_cents").alias("revenue_cents"),
    )
