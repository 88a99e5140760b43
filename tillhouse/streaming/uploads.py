"""Keep the processed table in sync with the latest valid version of each uploaded object.

Files are usually corrected by re-uploading them under the same key. Each accepted version replaces
all rows of the previous version, across all month partitions. A rejected version changes nothing.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from tillhouse.frames import conform_to_schema
from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.jobs.process import CleaningSettings, list_rejected
from tillhouse.operators.cleaning import to_processed_sales
from tillhouse.operators.dedupe import keep_last
from tillhouse.operators.joins import matching, anti_join
from tillhouse.schemas import BIGINT, INT, STRING, TIMESTAMP, struct_of
from tillhouse.sinks.batch_log import BatchLog
from tillhouse.sinks.merge import append_missing
from tillhouse.sinks.processed_zone import MONTH_PARTITION_COLUMNS, ProcessedZone
from tillhouse.sinks.table import ParquetTable
from tillhouse.sources.raw_zone import JSON_SUFFIX, RawZone
from tillhouse.storage import StoragePath, ScratchSpace, join_path
from tillhouse.streaming.runner import StreamConfig, read_parquet_stream

UPLOADS_SCHEMA = struct_of(name=STRING, landed_at=TIMESTAMP, size_bytes=BIGINT)
VERSIONS_SCHEMA = struct_of(
    object_id=BIGINT,
    object_key=STRING,
    landed_at=TIMESTAMP,
    file_id=BIGINT,
    months=ArrayType(struct_of(year=INT, month=INT)),
)


def get_version_log(spark: SparkSession, processed_root: str) -> BatchLog:
    """Return the log of all accepted object versions and their month partitions."""
    return BatchLog(
        spark,
        join_path(processed_root, "object_versions"),
        VERSIONS_SCHEMA,
        "object_id",
    )


def stream_uploads(
    spark: SparkSession, raw_root: str, processed_root: str, progress_folder: str
) -> None:
    """Process every file added or overwritten since the last run.

    Spark's file source tracks files by name only, so the executors compare the raw zone with a
    manifest of names, timestamps and sizes, and the stream reads that manifest instead.
    """
    raw_zone = RawZone.under(spark, raw_root)
    StoragePath(spark, raw_zone.root).make_folder()
    manifest = ParquetTable(
        spark, join_path(progress_folder, "uploads"), UPLOADS_SCHEMA
    )
    append_missing(
        manifest,
        raw_zone.files("").filter(F.col("name").endswith(JSON_SUFFIX)),
        UPLOADS_SCHEMA.names,
    )
    track_uploads(
        read_parquet_stream(spark, manifest.path, UPLOADS_SCHEMA),
        processed_root,
        StreamConfig(join_path(progress_folder, "stream")),
        as_objects=lambda batch, scratch: raw_zone.delivered(
            raw_zone.measured(batch, scratch)
        ),
    )


def track_uploads(
    uploads: DataFrame,
    processed_root: str,
    config: StreamConfig,
    key_column: ColumnOrName = "object_key",
    as_objects: Callable[
        [DataFrame, ScratchSpace], DataFrame
    ] = lambda batch, scratch: batch,
) -> StreamingQuery:
    """Apply a stream of raw objects, which may arrive out of order, to the processed table.

    Objects that share a ``key_column`` value are versions of the same object. Only completed
    uploads, whose object key ends in ``.json``, are processed.
    """
    spark = uploads.sparkSession
    processed_zone = ProcessedZone(spark, processed_root)
    version_log = get_version_log(spark, processed_root)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with ScratchSpace(spark) as scratch:
            objects = as_objects(batch, scratch).filter(
                F.col("object_key").endswith(JSON_SUFFIX)
            )
            objects = objects.withColumn("upload_key", as_column(key_column))
            outcomes = scratch.store(
                to_processed_sales(CleaningSettings().outcomes(objects))
            )
            list_rejected(
                outcomes.dropna(subset="rejection").select("rejection.*"),
                processed_zone,
            )
            accepted = scratch.store(_get_accepted_versions(outcomes))
            existing = version_log.look_up(accepted, before=batch_id).withColumn(
                "is_new", F.lit(False)
            )
            changes = scratch.store(
                _get_version_changes(
                    existing, accepted.withColumn("is_new", F.lit(True))
                )
            )
            new_rows = matching(outcomes.filter("is_sale"), changes, ["file_id"])
            _apply_version_changes(
                processed_zone.sales.recover(),
                new_rows,
                changes,
                config.begin_batch(spark, batch_id),
            )
            version_log.add(accepted, batch_id)

    return config.for_each_batch(uploads, process_batch)


def _get_accepted_versions(outcomes: DataFrame) -> DataFrame:
    months = F.collect_set(
        F.when(F.col("is_sale"), F.struct(*MONTH_PARTITION_COLUMNS))
    ).alias("months")
    key = F.col("upload_key").alias("object_key")
    accepted = outcomes.filter(F.isnull("rejection"))
    return accepted.groupBy(
        F.xxhash64("upload_key").alias("object_id"), key, "landed_at", "file_id"
    ).agg(months)


def _get_version_changes(existing: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the new versions that become current, plus the stored versions they supersede."""
    order_by = ["landed_at", "file_id"]
    current = keep_last(existing, ["object_key"], order_by)
    new_versions = keep_last(
        current.unionByName(accepted), ["object_key"], order_by
    ).filter("is_new")
    return new_versions.unionByName(matching(current, new_versions, ["object_key"]))


def _apply_version_changes(
    table: ParquetTable, new_rows: DataFrame, changes: DataFrame, is_replay: bool
) -> None:
    """Delete the rows of the changed versions and insert the new rows in a single write."""
    if not is_replay and changes.filter("NOT is_new").isEmpty():
        table.append(new_rows)
        return
    affected_months = changes.select(F.inline("months"))
    if is_replay:
        # The file may have changed again since the interrupted attempt.
        affected_months = affected_months.union(
            matching(table.read(), changes, ["file_id"]).select(
                *MONTH_PARTITION_COLUMNS
            )
        )
    partitions = table.partitions_of(affected_months)
    unchanged_rows = anti_join(table.read(partitions), changes, ["file_id"])
    table.replace(
        unchanged_rows.union(conform_to_schema(new_rows, unchanged_rows.schema)),
        partitions,
    )
