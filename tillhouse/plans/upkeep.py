"""Maintenance plans for the processed table: reruns, corrections and schema evolution."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.measures import revenue, sale_count
from tillhouse.frames import union_all
from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.money import sale_cents
from tillhouse.jobs import erasure, maintenance
from tillhouse.jobs.process import CleaningSettings, process_objects
from tillhouse.jobs.summary import MonthlySummary
from tillhouse.operators.cleaning import to_processed_sales
from tillhouse.plans.workspace import Workspace
from tillhouse.schemas import DATED_SALES, STRING, struct_of
from tillhouse.sinks.snapshots import snapshot_parquet
from tillhouse.sources.documents import explode_records, parse_fields


def append_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new sales from the raw files, skipping duplicates, and return the stored sales."""
    workspace = Workspace(spark, data_dir)
    workspace.store_sales()
    process_objects(
        workspace.table("raw_files"),
        workspace.processed.root,
        cleaning=CleaningSettings(mode="append_new"),
    )
    return workspace.processed.sales.read().select(*DATED_SALES.names, "file_id")


def upsert_corrected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sale's latest raw version and return the stored sales with their merge action."""
    workspace = Workspace(spark, data_dir)
    workspace.store_sales()
    actions = maintenance.upsert_sales(
        workspace.table("raw_files"), workspace.processed.root
    )
    stored = workspace.processed.sales.read()
    # Every row written by the merge has a raw file position, so other rows can skip the join.
    merged = stored.filter(F.isnotnull("position")).join(actions, "sale_id", "left")
    sales = union_all([merged, stored.filter(F.isnull("position"))])
    return sales.select(*DATED_SALES.names, "action").fillna({"action": "unchanged"})


def reprocess_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the raw files, reload two weeks spanning a month end, and return daily totals."""
    workspace = Workspace(spark, data_dir)
    reload_range = date(2025, 1, 25), date(2025, 2, 7)
    process_objects(workspace.table("raw_files"), workspace.processed.root)
    maintenance.reprocess_days(
        spark, workspace.table("fact_sales"), workspace.processed.root, *reload_range
    )
    totals = (
        workspace.processed.sales.read().groupBy("date").agg(sale_count(), revenue())
    )
    return totals.withColumn(
        "reloaded", F.col("date").between(*reload_range).eqNullSafe(True)
    )


def compact_processed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all rows, including duplicates, in three batches, then compact and report by month."""
    workspace = Workspace(spark, data_dir)
    for batch_df in workspace.deliveries("fact_sales", 3):
        workspace.processed.sales.append(to_processed_sales(batch_df))
    return maintenance.compact_sales(spark, workspace.processed.root)


def append_with_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed table, adding ``coupon_code`` for files landed from September onward."""
    workspace = Workspace(spark, data_dir)
    objects = workspace.table("raw_files")
    before_cutoff = F.col("landed_at") < datetime(2025, 9, 1, tzinfo=timezone.utc)
    coupon_settings = CleaningSettings(new_fields=struct_of(coupon_code=STRING))
    process_objects(objects.filter(before_cutoff), workspace.processed.root)
    process_objects(
        objects.filter(~before_cutoff),
        workspace.processed.root,
        cleaning=coupon_settings,
    )
    return workspace.processed.sales.read().select(
        "file_id", *DATED_SALES.names, "coupon_code"
    )


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly store summary with new sales from the raw files and return it."""
    workspace = Workspace(spark, data_dir)
    summary = MonthlySummary(spark, workspace.path("monthly_summary"))
    summary.load(workspace.table("fact_sales"))
    summary.refresh(workspace.table("raw_files"))
    return summary.read()


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers in Sweden and summarise the data remaining in both zones per customer ID."""
    workspace = Workspace(spark, data_dir)
    workspace.restore_raw_files()
    workspace.store_sales()
    customers = workspace.table("dim_customer")
    snapshot_parquet(customers, workspace.processed.root, "dim_customer")
    erasure.erase_customers(
        customers.filter("country = 'Sweden'"),
        workspace.raw_root,
        workspace.processed.root,
    )

    raw = explode_records(
        parse_fields(workspace.raw.objects("", unfinished=True), "customer_id")
    )
    customer_references = [
        workspace.processed.dimension("dim_customer")
        .read()
        .select("customer_id", F.lit(1).alias("member")),
        raw.select("customer_id", "position"),
        workspace.processed.sales.read().select(
            "customer_id", sale_cents().alias("cents")
        ),
    ]
    return (
        union_all(customer_references)
        .groupBy("customer_id")
        .agg(
            (F.count("member") > 0).alias("in_dimension"),
            F.count("position").alias("raw_records"),
            F.count("cents").alias("sales"),
            coalesce_zero(F.sum("cents")).alias("revenue_cents"),
        )
    )
