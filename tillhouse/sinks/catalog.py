"""Register the processed tables for use in Spark SQL."""

from tillhouse.sinks.processed_zone import ProcessedZone
from tillhouse.sinks.table import ParquetTable
from tillhouse.storage import StoragePath


def register_views(zone: ProcessedZone) -> None:
    """Register the current fact and dimension data as session-scoped temporary views."""
    for name, table in zone.star().items():
        table.read().createOrReplaceTempView(name)


def register_tables(zone: ProcessedZone, database: str) -> None:
    """Register the facts and dimensions as external tables in the session's catalog.

    No data is copied. Rerun after a load to pick up new month partitions, files and columns. With a
    shared metastore, the tables are also visible to analysts and dashboards.
    """
    location = _quote_path(StoragePath(zone.spark, zone.root) / "analyst_tables")
    zone.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {location}")
    for name, table in zone.star().items():
        _register_table(table, f"`{database}`.{name}")


def _register_table(table: ParquetTable, name: str) -> None:
    spark = table.spark
    column_defs = {
        field.name: f"`{field.name}` {field.dataType.simpleString()}"
        for field in table.schema
    }
    if spark.catalog.tableExists(name):
        existing_columns = spark.table(name).columns
        if new_defs := [
            ddl for column, ddl in column_defs.items() if column not in existing_columns
        ]:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new_defs)})")
    else:
        location = StoragePath(spark, table.path)
        location.make_folder()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        spark.sql(
            f"CREATE TABLE {name} ({', '.join(column_defs.values())}) USING parquet {partition_clause} "
            f"LOCATION {_quote_path(location)}"
        )
    if table.partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def _quote_path(path: StoragePath) -> str:
    return "'" + path.absolute.replace("\\", "\\\\").replace("'", "\\'") + "'"
