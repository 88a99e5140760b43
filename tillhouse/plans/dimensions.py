"""Dimension loading and change tracking."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.builders.calendar import build_dim_date
from tillhouse.frames import union_dimensions
from tillhouse.jobs import dimensions
from tillhouse.operators.dedupe import with_valid_date
from tillhouse.plans.workspace import Workspace
from tillhouse.schemas import DIMENSIONS
from tillhouse.sinks.snapshots import snapshot_parquet
from tillhouse.sources.tables import read_table


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest fetch into both zones and return the union of the four Parquet snapshots."""
    workspace = Workspace(spark, data_dir)
    dimensions.load_dimensions(
        spark,
        workspace.table("dimension_bundles"),
        workspace.raw_root,
        workspace.processed.root,
    )
    return union_dimensions(
        {name: workspace.processed.dimension(name).read() for name in DIMENSIONS}
    )


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest fetch into ``dim_customer`` and return each row with its merge action."""
    workspace = Workspace(spark, data_dir)
    snapshot_parquet(
        workspace.table("dim_customer"), workspace.processed.root, "dim_customer"
    )
    merge_actions = dimensions.merge_dimension(
        workspace.table("dimension_bundles"), workspace.processed.root, "dim_customer"
    )
    return (
        workspace.processed.dimension("dim_customer")
        .read()
        .join(merge_actions, "customer_id")
    )


def add_missing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill products, stores and customers referenced by sales, then union those dimensions."""
    workspace = Workspace(spark, data_dir)
    for name in dimensions.MEMBER_TABLES:
        snapshot_parquet(workspace.table(name), workspace.processed.root, name)
    dimensions.add_missing_members(
        workspace.table("fact_sales"),
        workspace.table("dimension_bundles"),
        workspace.processed.root,
    )
    stored_dims = {
        name: workspace.processed.dimension(name).read()
        for name in dimensions.MEMBER_TABLES
    }
    members = union_dimensions(stored_dims)
    leading_cols = ["table_name", "member_id", "origin"]
    return members.select(*leading_cols, *members.drop(*leading_cols).columns).fillna(
        {"origin": "stored"}
    )


def dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored product, store and customer dimensions against the latest fetch."""
    stored_dims = {
        name: read_table(spark, data_dir, name) for name in dimensions.MEMBER_TABLES
    }
    return dimensions.dimension_changes(
        stored_dims, read_table(spark, data_dir, "dimension_bundles")
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 product history across all fetches, one row per version."""
    workspace = Workspace(spark, data_dir)
    dimensions.update_history(
        workspace.table("dimension_bundles"), workspace.processed.root, "dim_product"
    )
    return dimensions.get_history_table(
        spark, workspace.processed.root, "dim_product"
    ).read()


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored date dimension to every year with sales and return the added dates."""
    workspace = Workspace(spark, data_dir)
    snapshot_parquet(workspace.table("dim_date"), workspace.processed.root, "dim_date")
    return dimensions.extend_calendar(
        workspace.table("fact_sales"), workspace.processed.root
    )


def build_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension spanning the earliest to the latest sale date."""
    dated_sales = with_valid_date(read_table(spark, data_dir, "fact_sales"))
    start_date, end_date = dated_sales.agg(F.min("date"), F.max("date")).first()
    return build_dim_date(spark, start_date or date.max, end_date or date.min)
