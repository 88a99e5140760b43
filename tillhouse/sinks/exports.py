"""Exports for downstream systems: CSV tables, bundle pages and a file-based sales feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_text import KEEP_NULLS_OPTIONS
from tillhouse.operators.payloads import PAGE_RECORDS, bundle_pages
from tillhouse.sizing import balanced_write_settings
from tillhouse.sources.csv_files import CSV_DIALECT
from tillhouse.sources.feed import SALES_RESOURCE
from tillhouse.storage import join_path

# Multiline CSV is not splittable on read, so keep files to about 100 MB.
CSV_FILE_RECORDS = 1_000_000


def write_csv_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files that round-trip through ``read_csv_table``."""
    writer = df.write.options(maxRecordsPerFile=CSV_FILE_RECORDS, **CSV_DIALECT)
    writer.csv(path, mode="overwrite", header=True, lineSep="\n")


def export_csv(tables: Mapping[str, DataFrame], root: str) -> None:
    """Write one CSV folder per table."""
    for name, df in tables.items():
        write_csv_table(df, join_path(root, name))


def publish_bundle(
    tables: Mapping[str, DataFrame], path: str, page_records: int = PAGE_RECORDS
) -> None:
    """Overwrite ``path`` with a bundle of the tables for the dimension loader, one page per file."""
    pages_df = bundle_pages(tables, page_records)
    pages_df.write.options(maxRecordsPerFile=1, **KEEP_NULLS_OPTIONS).json(
        path, mode="overwrite"
    )


def publish_feed(sales_df: DataFrame, feed_root: str) -> None:
    """Write sales partitioned by date key, so the folder can be read as a feed without a server.

    Keys that are not valid dates are included. Sales with a null key are dropped because they
    cannot be requested.
    """
    keyed_df = sales_df.dropna(subset="date_id").withColumn("date", F.col("date_id"))
    writer = keyed_df.hint("rebalance", "date").write.partitionBy("date")
    writer = writer.options(partitionOverwriteMode="static", **KEEP_NULLS_OPTIONS)
    with balanced_write_settings(sales_df):
        writer.json(join_path(feed_root, SALES_RESOURCE), mode="overwrite")
