"""Daily and historical loads from the feed through the raw zone to the processed table."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import day_keys, year_bounds
from tillhouse.jobs import ingest, process
from tillhouse.operators import cleaning
from tillhouse.plans.workspace import SALES_YEAR, Workspace
from tillhouse.schemas import DATED_SALES, FACT_SALES, OTHER_FIELDS, STRING
from tillhouse.sinks.exports import publish_feed
from tillhouse.sources import feed
from tillhouse.sources.documents import (
    parse_document_elements,
    parse_raw_records,
    read_json_records,
)
from tillhouse.sources.tables import read_table
from tillhouse.storage import join_path

STAMPED_SALES = [*DATED_SALES.names, "processed_timestamp"]


def historical_load_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the year as raw JSON, process it as one batch and report stored revenue by month."""
    workspace = Workspace(spark, data_dir)
    return process.historical_load(
        spark,
        workspace.table("fact_sales"),
        workspace.raw_root,
        workspace.processed.root,
        SALES_YEAR,
    )


def daily_load_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a year of daily loads, cleaning one batch per day, and return the processed table."""
    workspace = Workspace(spark, data_dir)
    process.daily_load(
        spark,
        workspace.table("fact_sales"),
        workspace.raw_root,
        workspace.processed.root,
        *year_bounds(SALES_YEAR),
    )
    return workspace.processed.sales.read().select(STAMPED_SALES)


def ingest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records ingested by a daily run late on 29 November, replaying the sales year."""
    workspace = Workspace(spark, data_dir)
    now = datetime(2026, 11, 29, 23, 30, tzinfo=timezone.utc)
    report = ingest.ingest_day(
        spark, workspace.table("fact_sales"), workspace.raw_root, now, SALES_YEAR
    )
    return workspace.raw.landed_days([report.date_id]).select(
        *FACT_SALES.names,
        F.lit(report.raw_path).alias("raw_path"),
        F.lit(report.records).cast("long").alias("records"),
    )


def backfill_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every day of the year and return a manifest built by reading the raw zone back."""
    workspace = Workspace(spark, data_dir)
    sales = workspace.table("fact_sales")
    return ingest.backfill_raw(
        spark, sales, workspace.raw_root, *year_bounds(SALES_YEAR)
    )


def land_array_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the year as JSON arrays, read them in multiline mode and count records per day."""
    workspace = Workspace(spark, data_dir)
    date_keys = day_keys(*year_bounds(SALES_YEAR))
    ingest.land_days(
        workspace.table("fact_sales"), workspace.raw, date_keys, layout="array"
    )
    records = read_json_records(spark, workspace.raw.root, FACT_SALES, multi_line=True)
    return cleaning.count_batch_records(records, ["date_id"])


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived raw files, resume the year's backfill and return each day's action."""
    workspace = Workspace(spark, data_dir)
    workspace.restore_raw_files()
    return ingest.resume_backfill(
        spark,
        workspace.table("fact_sales"),
        workspace.raw_root,
        *year_bounds(SALES_YEAR),
    )


def process_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each raw file as a separate batch and return the processed table."""
    workspace = Workspace(spark, data_dir)
    workspace.restore_raw_files()
    process.process_raw(spark, workspace.raw.root, workspace.processed.root)
    return workspace.processed.sales.read().select("file_id", *STAMPED_SALES)


def land_feed_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived feed responses and left join each raw record to its processed row."""
    workspace = Workspace(spark, data_dir)
    process.load_responses(
        workspace.table("raw_files"), workspace.raw_root, workspace.processed.root
    )
    elements = F.posexplode_outer(parse_document_elements("body", STRING)).alias(
        "position", "record"
    )
    raw_records = (
        workspace.raw.objects("").select("file_id", elements).dropna(subset="position")
    )
    coupon = F.try_variant_get(F.parse_json(OTHER_FIELDS), "$.coupon_code", "variant")
    processed_sales = workspace.processed.sales.read().withColumn("kept", F.lit(True))
    return raw_records.join(processed_sales, ["file_id", "position"], "left").select(
        *raw_records.columns,
        F.isnotnull("kept").alias("kept"),
        *["sale_id", "order_id", "quantity", "total_amount", "payment_method"],
        F.when(F.schema_of_variant(coupon) == "STRING", coupon.cast("string")).alias(
            "coupon_code"
        ),
        F.when(
            F.col("kept"),
            F.sort_array(F.json_object_keys(F.coalesce(OTHER_FIELDS, F.lit("{}")))),
        ).alias("new_fields"),
    )


def backfill_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the year's ``.json`` files as one batch and return the processed table."""
    workspace = Workspace(spark, data_dir)
    workspace.restore_raw_files()
    process.backfill_processed(
        spark,
        join_path(workspace.raw.root, f"year={SALES_YEAR}"),
        workspace.processed.root,
    )
    return workspace.processed.sales.read().select(STAMPED_SALES)


def clean_sales_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the whole fact table as one batch with a fixed processing timestamp."""
    processed_at = datetime(2026, 1, 10, tzinfo=timezone.utc)
    cleaned = cleaning.clean_sales(
        read_table(spark, data_dir, "fact_sales"), processed_at
    )
    return cleaned.select(*STAMPED_SALES, "invalid_date_id")


def unwrap_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw records into typed rows with source metadata, regardless of file layout."""
    records = parse_raw_records(read_table(spark, data_dir, "raw_files"))
    return records.select("file_id", "position", "wrapped", *FACT_SALES.names)


def read_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales as a file-based feed and read fourteen months from it, day by day."""
    workspace = Workspace(spark, data_dir)
    publish_feed(workspace.table("fact_sales"), workspace.path("feed"))
    return feed.read_daily_feed(
        spark, workspace.path("feed"), date(2024, 12, 1), date(2026, 1, 31)
    )
