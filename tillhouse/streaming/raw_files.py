"""Run the cleaning job on raw files as they arrive."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.process import CleaningSettings, list_rejected, route_records
from tillhouse.operators.cleaning import to_processed_sales
from tillhouse.operators.joins import anti_join
from tillhouse.sinks.processed_zone import ProcessedZone
from tillhouse.sinks.table import ParquetTable
from tillhouse.sources.raw_zone import RawZone
from tillhouse.storage import StoragePath, ScratchSpace, escape_glob
from tillhouse.streaming.runner import StreamConfig, read_parquet_stream


def stream_process(
    spark: SparkSession,
    raw_root: str,
    processed_root: str,
    config: StreamConfig,
    max_files: int | None = None,
    cleaning: CleaningSettings | None = None,
) -> StreamingQuery:
    """Clean each new file independently and append it to the processed table exactly once.

    Each batch reads only its own files, at most ``max_files``. No state is shared between files.
    Rejected files are recorded in ``rejected_files`` and do not stop the stream. Files are tracked
    by name; see :mod:`tillhouse.streaming.uploads` for handling overwritten files.

    The stream reads a manifest of new files stored in the checkpoint directory. Without a trigger
    interval, the executors list the raw zone, so no single process holds the full listing. With
    one, Spark's file source monitors the zone and tracks the file names on the driver.
    """
    raw_zone = RawZone.under(spark, raw_root)
    processed_zone = ProcessedZone(spark, processed_root)
    cleaning = cleaning or CleaningSettings()
    if (cleaning.scope, cleaning.mode) != ("file", "append"):
        raise ValueError("a stream cleans each file on its own and appends it")
    StoragePath(spark, raw_zone.root).make_folder()
    processed_zone.sales.widen(cleaning.added_columns)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def append_sales(sales: DataFrame) -> None:
            timestamped = sales.withColumn(
                "batch_time", listing.files.agg(F.max("batch_time")).scalar()
            )
            append_batch(
                processed_zone.sales,
                timestamped,
                ["file_id", *cleaning.keys],
                config,
                batch_id,
            )

        with ScratchSpace(spark) as scratch:
            listing = raw_zone.measured(batch, scratch)
            lines = raw_zone.landings_opened_by(listing, cleaning.schema)
            route_records(
                raw_zone.delivered(listing),
                lines,
                cleaning,
                processed_zone,
                append_sales,
            )

    def start_query(files: DataFrame, query_config: StreamConfig) -> StreamingQuery:
        # In a streaming plan this is the checkpointed batch start time, so it is stable on replay.
        timestamped = files.withColumn("batch_time", F.current_timestamp())
        return query_config.for_each_batch(timestamped, process_batch)

    def process_new_files(files: DataFrame, _batch_id: int = 0) -> StreamingQuery:
        _register_new_files(files, manifest_dir, max_files)
        manifest_stream = read_parquet_stream(
            spark, escape_glob(manifest_dir.path), files.schema, max_files and 1
        )
        return start_query(manifest_stream, replace(config, interval=None))

    checkpoint_dir = StoragePath(spark, config.folder)
    manifest_dir = checkpoint_dir / "arrivals"
    if (checkpoint_dir / "offsets").exists() and not manifest_dir.exists():
        # A checkpoint with no manifest came from streaming the raw zone directly; keep that source.
        return start_query(raw_zone.stream_files(max_files), config)
    manifest_dir.make_folder()
    if config.interval is None:
        is_complete = (F.col("size_bytes") > 0) & ~F.col("name").endswith("._COPYING_")
        return process_new_files(raw_zone.files("").filter(is_complete))
    watcher_config = replace(config, folder=(checkpoint_dir / "watch").path)
    return watcher_config.for_each_batch(
        raw_zone.stream_files(max_files), process_new_files
    )


def _register_new_files(
    files: DataFrame, manifest_dir: StoragePath, max_files: int | None
) -> None:
    """Append unregistered files to the manifest, at most ``max_files`` entries per part file."""
    registered = files.sparkSession.read.schema(files.schema).parquet(
        escape_glob(manifest_dir.path)
    )
    with ScratchSpace(manifest_dir.spark) as scratch:
        new_files, count = scratch.store_measured(
            files.join(registered, "name", "left_anti"), F.count("*")
        )
        if count:
            new_files.write.option("maxRecordsPerFile", max_files or 0).parquet(
                manifest_dir.path, "append"
            )


def reject_empty_files(spark: SparkSession, raw_root: str, processed_root: str) -> None:
    """Record zero-byte raw files as rejected, since the stream skips them."""
    empty_files = RawZone.under(spark, raw_root).blank_files()
    list_rejected(empty_files, ProcessedZone(spark, processed_root))


def append_batch(
    table: ParquetTable,
    sales: DataFrame,
    keys: Sequence[str],
    config: StreamConfig,
    batch_id: int,
) -> None:
    """Append a batch's sales, using ``batch_time`` as the processed timestamp.

    The table is read only on replay, and only the batch's month partitions, to skip rows that
    were already written.
    """
    table.recover()
    rows = to_processed_sales(sales).withColumn(
        "processed_timestamp", F.col("batch_time")
    )
    if config.begin_batch(table.spark, batch_id):
        rows = anti_join(rows, table.read(table.partitions_of(rows)), keys)
    table.append(rows)
