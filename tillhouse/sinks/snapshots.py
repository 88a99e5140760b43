"""Full snapshots of dimension tables, stored in a ``dimensions`` folder separate from sales."""

from pyspark.sql import DataFrame

from tillhouse.functions.json_text import KEEP_NULLS_OPTIONS
from tillhouse.sinks.processed_zone import ProcessedZone, dimension_folder
from tillhouse.storage import join_path


def snapshot_json(table: DataFrame, raw_root: str, name: str) -> None:
    """Overwrite a dimension's raw snapshot with JSON Lines, keeping null fields."""
    path = join_path(raw_root, dimension_folder(name))
    table.write.options(**KEEP_NULLS_OPTIONS).mode("overwrite").json(path)


def snapshot_parquet(table: DataFrame, processed_root: str, name: str) -> None:
    """Replace a dimension's processed snapshot, keeping the old one until the new one is staged."""
    target = (
        ProcessedZone(table.sparkSession, processed_root)
        .dimension(name, table.schema)
        .recover()
    )
    if target.stored():
        target.replace(table)
    else:
        target.overwrite(table)
