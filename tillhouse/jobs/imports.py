"""Import sales from external systems' CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import (
    BIGINT,
    EXPORT_LINES,
    FACT_SALES,
    STRING,
    merge_schemas,
    struct_of,
)
from tillhouse.sinks.table import ParquetTable
from tillhouse.sources.csv_files import parse_export_lines
from tillhouse.storage import cached, join_path

IMPORTED_SALES_SCHEMA = merge_schemas(struct_of(line_id=BIGINT), FACT_SALES)
QUARANTINED_LINES_SCHEMA = merge_schemas(EXPORT_LINES, struct_of(status=STRING))


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read export files as lines, with ``file_name`` and a ``line_id`` unique within this read."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name"),
        F.col("value").alias("line_text"),
    )


def import_sales(lines_df: DataFrame, output_root: str) -> tuple[DataFrame, DataFrame]:
    """Write valid lines to ``sales`` as typed rows and the rest, unmodified, to ``quarantine``.

    Returns the sales and quarantine DataFrames. A rerun overwrites both tables.
    """
    spark = lines_df.sparkSession
    sales_table = ParquetTable(
        spark, join_path(output_root, "sales"), IMPORTED_SALES_SCHEMA
    )
    quarantine_table = ParquetTable(
        spark, join_path(output_root, "quarantine"), QUARANTINED_LINES_SCHEMA
    )
    with cached(parse_export_lines(lines_df)) as parsed_df:
        sales_table.overwrite(parsed_df.filter(F.col("status") == "ok"))
        quarantine_table.overwrite(parsed_df.filter(F.col("status") != "ok"))
    return sales_table.read(), quarantine_table.read()
