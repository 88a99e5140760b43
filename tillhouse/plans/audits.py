"""Data quality checks on the fact table and the raw zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import year_bounds
from tillhouse.frames import union_all
from tillhouse.plans.workspace import SALES_YEAR, Workspace
from tillhouse.quality import inference, outliers, profiling, raw_audit, validation
from tillhouse.sources.tables import read_dimensions, read_table, read_tables

AUDITED_PATHS = (
    "",
    "year=2025/",
    "year=2025/month=1",
    "year=2025/month=11",
    "year=2025/month=11/day=29/",
    "year=2025/month=11/day=29/sales_2025-11-29.json",
)


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sales into valid and quarantined records and return the stored validation results."""
    workspace = Workspace(spark, data_dir)
    validated_df = union_all(
        validation.split_valid_sales(
            workspace.table("fact_sales"), workspace.path("validated")
        )
    )
    return validated_df.select(
        "sale_id", F.isnull("reasons").alias("is_valid"), "reasons", "copies"
    )


def recompute_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's total with the amount recomputed from quantity, price and discount."""
    return validation.check_amounts(read_table(spark, data_dir, "fact_sales"))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching dimension row and summarise the affected sales."""
    return validation.find_orphan_keys(
        read_table(spark, data_dir, "fact_sales"), read_dimensions(spark, data_dir)
    )


def dedupe_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and revenue removed per month by each candidate deduplication key."""
    return profiling.measure_dedupe_losses(read_table(spark, data_dir, "fact_sales"))


def profile_sales_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality, skew and range of every fact column."""
    return profiling.profile_columns(read_table(spark, data_dir, "fact_sales"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced above three times, or below a third of, the product's median price."""
    return outliers.price_outliers(read_table(spark, data_dir, "fact_sales"))


def store_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each store's daily sales against the same weekday in the previous eight weeks."""
    return outliers.store_day_anomalies(
        read_table(spark, data_dir, "fact_sales"), *year_bounds(SALES_YEAR)
    )


def raw_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw file with its status, record count and date range."""
    return raw_audit.build_file_manifest(read_table(spark, data_dir, "raw_files"))


def read_raw_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw zone's contents at each path depth, from the root to a single file."""
    workspace = Workspace(spark, data_dir)
    workspace.restore_raw_files()
    return raw_audit.summarise_paths(workspace.raw, AUDITED_PATHS)


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each raw zone field and count how often it is missing or null."""
    return inference.infer_fields(read_table(spark, data_dir, "raw_files"))


def reconcile_raw_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, mismatched and missing sales per day between the source and the raw zone."""
    return raw_audit.reconcile(*read_tables(spark, data_dir, "fact_sales", "raw_files"))


def raw_zone_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in the sales year with no raw records, and count their source sales."""
    return raw_audit.find_coverage_gaps(
        *read_tables(spark, data_dir, "raw_files", "fact_sales"),
        *year_bounds(SALES_YEAR)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and how many late-arriving records belong to an earlier month."""
    return raw_audit.summarise_late_arrivals(read_table(spark, data_dir, "raw_files"))
