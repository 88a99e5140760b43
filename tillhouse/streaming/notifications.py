"""Jobs driven by the raw zone's object-created notifications."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.frames import union_all
from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.text import percent_decode
from tillhouse.operators.dedupe import keep_last
from tillhouse.operators.joins import lookup
from tillhouse.schemas import BIGINT, STRING, struct_of
from tillhouse.sinks.merge import append_missing
from tillhouse.sinks.processed_zone import DIMENSIONS_FOLDER, ProcessedZone
from tillhouse.sinks.table import ParquetTable
from tillhouse.sources.documents import (
    deduplicate_within_documents,
    is_rejected,
    parse_documents,
    get_record_count,
)
from tillhouse.sources.raw_zone import JSON_SUFFIX
from tillhouse.storage import cached, join_path
from tillhouse.streaming.raw_files import append_batch
from tillhouse.streaming.runner import StreamConfig

RUN_LOG = struct_of(
    event_id=BIGINT,
    object_key=STRING,
    file_id=BIGINT,
    status=STRING,
    records_read=BIGINT,
    rows_appended=BIGINT,
)
SIGHTINGS = struct_of(file_id=BIGINT, event_id=BIGINT, delay_micros=BIGINT)
MATCH_OUTCOMES = struct_of(
    file_id=BIGINT, event_id=BIGINT, status=STRING, delay_micros=BIGINT
)

# A notification matches a file from one minute before the file lands to one hour after.
EARLIEST_MICROS = -60 * 10**6
LATEST_MICROS = 3600 * 10**6
# Up to this many keys are pushed down as a filter on the archive scan; larger sets use a semi join.
MAX_PUSHED_KEYS = 200
COPY_SALTS = 256

# Maps a DataFrame of distinct ``object_key`` values to each key's current raw object, if any.
ObjectLookup = Callable[[DataFrame], DataFrame]


def run_log(spark: SparkSession, processed_root: str) -> ParquetTable:
    """Return the run log: one row per notification with its file, status and row counts."""
    return ProcessedZone(spark, processed_root).table("run_log", RUN_LOG)


def process_notified(
    events: DataFrame,
    lookup_objects: ObjectLookup,
    processed_root: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Run the cleaning job once for every notification, and log each run.

    ``lookup_objects`` is ``RawZone.named``, which reads only the requested files, or the result of
    :func:`make_archive_lookup`. A run's status is ``ignored`` (dimension snapshots and incomplete
    uploads), ``missing``, ``rejected`` or ``processed``. Appended rows include the ``event_id``.
    """
    requests = events.select(
        "event_id", percent_decode("object_key").alias("object_key")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sales = ProcessedZone(spark, processed_root).sales
        sales.widen(struct_of(event_id=BIGINT))
        objects = lookup_objects(batch.select("object_key").distinct())
        objects_to_parse = objects.withColumn(
            "body", F.when(~_is_ignored(), F.col("body"))
        )
        with cached(parse_documents(objects_to_parse)) as documents:
            runs = lookup(batch, documents, "object_key")
            append_batch(
                sales,
                deduplicate_within_documents(runs),
                ["event_id", "order_id"],
                config,
                batch_id,
            )
            append_missing(
                run_log(spark, processed_root), _build_log_entries(runs), ["event_id"]
            )

    timestamped = requests.withColumn("batch_time", F.current_timestamp())
    return config.for_each_new(timestamped, "event_id", process_batch)


def make_archive_lookup(objects: DataFrame) -> ObjectLookup:
    """Build a lookup that returns the most recently landed row of ``objects`` for each key."""

    def lookup_objects(keys: DataFrame) -> DataFrame:
        collected_keys = [key for (key,) in keys.take(MAX_PUSHED_KEYS + 1)]
        if len(collected_keys) <= MAX_PUSHED_KEYS:
            matched = objects.filter(F.col("object_key").isin(collected_keys))
        else:
            matched = objects.join(keys, "object_key", "left_semi")
        return keep_last(matched, ["object_key"], ["landed_at", "file_id"])

    return lookup_objects


def _is_ignored() -> Column:
    key = F.col("object_key")
    return key.startswith(f"{DIMENSIONS_FOLDER}/") | ~key.endswith(JSON_SUFFIX)


def _build_log_entries(runs: DataFrame) -> DataFrame:
    status = (
        F.when(_is_ignored(), "ignored")
        .when(F.isnull("file_id"), "missing")
        .when(is_rejected(), "rejected")
        .otherwise("processed")
    )
    order_count = coalesce_zero(F.array_size(F.array_distinct("records.order_id")))
    return runs.withColumns(
        {
            "status": status,
            "records_read": get_record_count(),
            "rows_appended": order_count,
        }
    )


def match_notifications(
    files: DataFrame, events: DataFrame, output_root: str, config: StreamConfig
) -> StreamingQuery:
    """Log every file, every notification and every pair that matches within the time window.

    An unmatched row may still match later, so :func:`write_match_outcomes` derives that status
    from the log. The join key includes a time bucket to reduce skew from hot object keys.
    """
    bucket_micros = LATEST_MICROS - EARLIEST_MICROS
    landed_files = files.select(
        "file_id", "object_key", F.unix_micros("landed_at").alias("landed")
    )
    notifications = events.select(
        "event_id",
        percent_decode("object_key").alias("object_key"),
        F.unix_micros("event_time").alias("notified"),
        F.pmod(F.spark_partition_id(), COPY_SALTS).alias("salt"),
    )
    # Streaming deduplication has no map-side combine, so salt first to spread heavy duplicates.
    notifications = notifications.dropDuplicates(["event_id", "salt"]).dropDuplicates(
        ["event_id"]
    )
    bucket_bounds = [
        F.floor((F.col("landed") + offset) / bucket_micros)
        for offset in (EARLIEST_MICROS, LATEST_MICROS)
    ]
    matches = (
        landed_files.withColumn("slot", F.explode(F.sequence(*bucket_bounds)))
        .join(
            notifications.withColumn(
                "slot", F.floor(F.col("notified") / bucket_micros)
            ),
            ["object_key", "slot"],
        )
        .withColumn("delay_micros", F.col("notified") - F.col("landed"))
        .filter(F.col("delay_micros").between(EARLIEST_MICROS, LATEST_MICROS))
    )
    match_log = union_all(
        [
            matches.select(SIGHTINGS.names),
            files.select("file_id"),
            events.select("event_id"),
        ]
    )
    writer = match_log.writeStream.format("parquet").option(
        "path", join_path(output_root, "sightings")
    )
    return config.start(files.sparkSession, writer)


def write_match_outcomes(spark: SparkSession, output_root: str) -> DataFrame:
    """Overwrite and return the table of ``matched``, ``file_only`` and ``event_only`` outcomes."""
    match_log = spark.read.schema(SIGHTINGS).parquet(
        join_path(output_root, "sightings")
    )

    def find_unmatched(key: str, status: str) -> DataFrame:
        match_counts = (
            match_log.dropna(subset=key)
            .groupBy(key)
            .agg(F.count("delay_micros").alias("pairs"))
        )
        return match_counts.filter(F.col("pairs") == 0).select(
            key, F.lit(status).alias("status")
        )

    matched = match_log.dropna().withColumn("status", F.lit("matched"))
    outcomes = ParquetTable(spark, join_path(output_root, "outcomes"), MATCH_OUTCOMES)
    outcomes.overwrite(
        union_all(
            [
                matched,
                find_unmatched("file_id", "file_only"),
                find_unmatched("event_id", "event_only"),
            ]
        )
    )
    return outcomes.read()
