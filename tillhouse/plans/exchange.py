"""Data exports and imports for external systems and analysts."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.frames import union_tables, union_dimensions, union_all
from tillhouse.jobs.imports import import_sales
from tillhouse.jobs.marts import build_wide_sales
from tillhouse.operators.cleaning import sales_for_requests, to_processed_sales
from tillhouse.operators.dedupe import distinct_sales
from tillhouse.operators.payloads import bundle_tables, to_json_records
from tillhouse.plans.workspace import SALES_YEAR, Workspace
from tillhouse.schemas import DATED_SALES, FACT_SALES, STAR_TABLES
from tillhouse.sinks.catalog import register_tables
from tillhouse.sinks.exports import export_csv, publish_bundle
from tillhouse.sinks.snapshots import snapshot_parquet
from tillhouse.sources.bundles import read_table_bundle
from tillhouse.sources.csv_files import read_csv_table
from tillhouse.sources.tables import read_dimensions, read_table

FEED_PAGE_RECORDS = 500

# Query for one dashboard panel. Pre-aggregate to one row per key and month to avoid join skew.
_PANEL = """
    SELECT totals.year, totals.month, '{table}.{label}' AS panel,
           CAST(members.{label} AS STRING) AS label,
           sum(sales) AS sales, sum(cents) AS revenue_cents
    FROM (SELECT year, month, {key}, count(*) AS sales,
                 sum(coalesce(try_cast(round(total_amount * 100) AS BIGINT), 0)) AS cents
          FROM {database}.fact_sales GROUP BY ALL) AS totals
    LEFT JOIN {database}.{table} AS members ON members.{member_key} = totals.{key}
    GROUP BY ALL
"""
_PANELS = [
    ("dim_date", "date", "full_date", "is_weekend"),
    ("dim_product", "product_id", "product_id", "subcategory"),
    ("dim_store", "store_id", "store_id", "country"),
    ("dim_customer", "customer_id", "customer_id", "language"),
]


def export_star_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five star schema tables as CSV, read them back and return their union."""
    workspace = Workspace(spark, data_dir)
    export_csv(
        {name: workspace.table(name) for name in STAR_TABLES}, workspace.path("csv")
    )
    return union_tables(
        {
            name: read_csv_table(
                spark, workspace.path("csv", name), schema, line_end="\n"
            )
            for name, schema in STAR_TABLES.items()
        }
    )


def import_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exported CSV lines and return each line's status and, if valid, typed fields."""
    workspace = Workspace(spark, data_dir)
    sales, quarantine = import_sales(
        workspace.table("export_lines"), workspace.path("import")
    )
    lines = union_all([sales.withColumn("status", F.lit("ok")), quarantine])
    return lines.select("line_id", "status", *FACT_SALES.names)


def sales_for_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up sales for a regular day, an invalid date, a holiday and the default (today)."""
    requests = ["20250131", "20250229", "20251225", ""]
    return sales_for_requests(
        read_table(spark, data_dir, "fact_sales"), requests, today=date(2026, 1, 5)
    )


def publish_sales_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize sales as one JSON array per day and store."""
    return to_json_records(
        read_table(spark, data_dir, "fact_sales"),
        ["date_id", "store_id"],
        page_records=None,
    )


def publish_paged_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each day's sales into JSON arrays of at most 500 records."""
    return to_json_records(
        read_table(spark, data_dir, "fact_sales"),
        ["date_id"],
        page_records=FEED_PAGE_RECORDS,
    )


def publish_dimension_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimensions as bundle pages and return every record as a JSON string."""
    dimensions = read_dimensions(spark, data_dir)
    publish_bundle(dimensions, Workspace(spark, data_dir).path("bundle"))
    return bundle_tables(dimensions)


def reload_published_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dimensions as bundle pages, read them back and return their union."""
    path = Workspace(spark, data_dir).path("bundle")
    publish_bundle(read_dimensions(spark, data_dir), path)
    return union_dimensions(read_table_bundle(spark, path))


def read_processed_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sales, then read a date range around New Year, pruned to two monthly partitions."""
    workspace = Workspace(spark, data_dir)
    workspace.store_sales()
    sales = workspace.processed.sales_between(date(2025, 12, 20), date(2026, 1, 5))
    return sales.select(DATED_SALES.names)


def wide_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the denormalized sales table with all dimension attributes."""
    workspace = Workspace(spark, data_dir)
    return build_wide_sales(
        workspace.table("fact_sales"),
        read_dimensions(spark, data_dir),
        workspace.path("wide_sales"),
    )


def sql_over_processed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query monthly revenue by dimension with SQL over incrementally loaded catalog tables."""
    workspace = Workspace(spark, data_dir)
    for name, dimension in read_dimensions(spark, data_dir).items():
        snapshot_parquet(dimension, workspace.processed.root, name)
    sales = to_processed_sales(distinct_sales(workspace.table("fact_sales")))
    is_recent = (F.col("year") > SALES_YEAR).eqNullSafe(True)
    database = f"sales_{uuid.uuid4().hex}"
    for batch in (sales.filter(~is_recent), sales.filter(is_recent)):
        workspace.processed.sales.append(batch)
        register_tables(workspace.processed, database)
    panel_queries = [
        _PANEL.format(
            database=database,
            table=table,
            key=fact_key,
            member_key=dim_key,
            label=label,
        )
        for table, fact_key, dim_key, label in _PANELS
    ]
    return spark.sql("UNION ALL".join(panel_queries))
