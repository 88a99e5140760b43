"""Read source tables from a folder containing one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import DIMENSIONS, TABLES
from tillhouse.storage import join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLES[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four dimension tables, keyed by name in bundle order."""
    return {name: read_table(spark, data_dir, name) for name in DIMENSIONS}
