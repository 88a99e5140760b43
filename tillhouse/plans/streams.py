"""Streaming job plans. Each replays a full table out of order, with a restart between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.trends import compute_monthly_revenue
from tillhouse.jobs.ingest import land_days
from tillhouse.operators.dedupe import with_valid_date
from tillhouse.plans.loading import STAMPED_SALES
from tillhouse.plans.workspace import Workspace
from tillhouse.schemas import DATED_SALES
from tillhouse.sinks.landing import restore_objects
from tillhouse.streaming import live_tables, notifications
from tillhouse.streaming.raw_files import reject_empty_files, stream_process
from tillhouse.streaming.uploads import get_version_log, track_uploads


def stream_process_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each raw file as it arrives and return the processed table."""
    workspace = Workspace(spark, data_dir)
    for objects in workspace.deliveries("raw_files"):
        restore_objects(objects, workspace.raw)
        stream_process(
            spark, workspace.raw_root, workspace.processed.root, workspace.progress
        )
    reject_empty_files(spark, workspace.raw_root, workspace.processed.root)
    return workspace.processed.sales.read().select("file_id", *STAMPED_SALES)


def stream_landed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and stream-process all days with sales in two batches, then return monthly revenue."""
    workspace = Workspace(spark, data_dir)
    days = with_valid_date(workspace.table("fact_sales").select("date_id").distinct())
    date_ids = sorted(day.date_id for day in days.collect())
    for batch_date_ids in (
        date_ids[: len(date_ids) // 2],
        date_ids[len(date_ids) // 2 :],
    ):
        land_days(workspace.table("fact_sales"), workspace.raw, batch_date_ids)
        stream_process(
            spark, workspace.raw_root, workspace.processed.root, workspace.progress
        )
    return compute_monthly_revenue(workspace.processed.sales.read())


def stream_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each folder's uploads as versions of one object and return the processed table."""
    workspace = Workspace(spark, data_dir)
    folder = F.regexp_extract("object_key", r"(?s)\A(.*/)?", 1)
    workspace.replay(
        lambda files: track_uploads(
            files, workspace.processed.root, workspace.progress, folder
        ),
        "raw_files",
    )
    version_log = get_version_log(spark, workspace.processed.root).read()
    latest = version_log.groupBy(F.col("object_key").alias("folder")).agg(
        F.max(F.struct("landed_at", "file_id")).file_id.alias("file_id"),
        F.count("*").alias("versions"),
    )
    sales = workspace.processed.sales.read().join(
        latest.hint("rebalance"), "file_id", "left"
    )
    return sales.select(*latest.columns, *DATED_SALES.names)


def process_notified_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job for each file notification and return the run log."""
    workspace = Workspace(spark, data_dir)
    archive_lookup = notifications.make_archive_lookup(workspace.table("raw_files"))
    workspace.replay(
        lambda events: notifications.process_notified(
            events, archive_lookup, workspace.processed.root, workspace.progress
        ),
        "file_events",
    )
    return notifications.run_log(spark, workspace.processed.root).read()


def stream_match_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join landed files to on-time notifications, keeping unmatched rows from both sides."""
    workspace = Workspace(spark, data_dir)
    workspace.replay(
        lambda files, events: notifications.match_notifications(
            files, events, workspace.root, workspace.progress
        ),
        "raw_files",
        "file_events",
    )
    return notifications.write_match_outcomes(spark, workspace.root)


def stream_daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales and return the live table of daily revenue per store."""
    workspace = Workspace(spark, data_dir)
    workspace.replay(
        lambda sales: live_tables.track_store_revenue(
            sales, workspace.root, workspace.progress
        ),
        "fact_sales",
    )
    return live_tables.STORE_REVENUE.read(spark, workspace.root)


def stream_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales and return seven-day sliding-window demand per subcategory and store country."""
    workspace = Workspace(spark, data_dir)
    dimensions = workspace.table("dim_product"), workspace.table("dim_store")
    workspace.replay(
        lambda sales: live_tables.track_weekly_demand(
            sales, *dimensions, workspace.root, workspace.progress
        ),
        "fact_sales",
    )
    return live_tables.WEEKLY_DEMAND.read(spark, workspace.root).drop("last_batch")


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales and return the live table of customer profiles."""
    workspace = Workspace(spark, data_dir)
    workspace.replay(
        lambda sales: live_tables.track_customer_profiles(
            sales, workspace.root, workspace.progress
        ),
        "fact_sales",
    )
    return live_tables.CUSTOMER_PROFILES.read(spark, workspace.root)


def stream_corrected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw files and return daily revenue based on the latest version of each sale."""
    workspace = Workspace(spark, data_dir)
    workspace.replay(
        lambda files: live_tables.track_corrected_revenue(
            files, workspace.root, workspace.progress
        ),
        "raw_files",
    )
    return live_tables.CORRECTED_REVENUE.read(spark, workspace.root)


def stream_product_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all dimension bundle pages and return the live product table."""
    workspace = Workspace(spark, data_dir)
    workspace.replay(
        lambda pages: live_tables.track_products(
            pages, workspace.table("dim_product"), workspace.root, workspace.progress
        ),
        "dimension_bundles",
    )
    return live_tables.CURRENT_PRODUCTS.read(spark, workspace.root).drop(
        "bundle_id", "position"
    )
