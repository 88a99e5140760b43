"""Shared sources, triggers and state store settings for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.schemas import select_fields
from tillhouse.session import default_settings, parallelism
from tillhouse.sinks.batch_log import BatchLog
from tillhouse.storage import StoragePath, ScratchSpace, join_path

BatchHandler = Callable[[DataFrame, int], None]

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming job.

    Without an ``interval`` such as ``"1 minute"``, starting a job blocks until all available input
    is processed. With one, it returns immediately and the query keeps running.
    """

    folder: str
    interval: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query, keeping state off-heap in RocksDB unless the session overrides it."""
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        settings = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
            "spark.sql.shuffle.partitions": str(parallelism(spark)),
            # Without this cap, file listing launches one task per file in the batch.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                parallelism(spark)
            ),
        }
        with default_settings(spark, settings):
            query = (
                writer.option("checkpointLocation", self.folder)
                .trigger(**trigger)
                .start()
            )
            if self.interval is None:
                query.awaitTermination()
        return query

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` on each batch. Interrupted batches are replayed."""
        return self.start(stream.sparkSession, stream.writeStream.foreachBatch(handler))

    def for_each_new(
        self, stream: DataFrame, key: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Like :meth:`for_each_batch`, but deduplicate on ``key`` across all batches.

        Null keys are dropped, and duplicates within a batch are combined map-side. Keys from earlier
        batches are stored with the checkpoint, and only those near the batch's keys are read.
        """
        spark = stream.sparkSession
        seen_keys = BatchLog(
            spark,
            join_path(self.folder, "seen"),
            select_fields(stream.schema, [key]),
            key,
        )

        def process_new_rows(batch: DataFrame, batch_id: int) -> None:
            with ScratchSpace(spark) as scratch:
                new_rows = scratch.store(batch.dropna(subset=key).dropDuplicates([key]))
                if batch_id:
                    new_rows = scratch.store(
                        new_rows.join(
                            seen_keys.look_up(new_rows, batch_id), key, "left_anti"
                        )
                    )
                handler(new_rows, batch_id)
                seen_keys.add(new_rows, batch_id)

        return self.for_each_batch(stream, process_new_rows)

    def begin_batch(self, spark: SparkSession, batch_id: int) -> bool:
        """Mark a batch as started. Return True on replay, when output may already exist."""
        marker = StoragePath(spark, self.folder) / "begun" / str(batch_id)
        if marker.exists():
            return True
        marker.create()
        return False


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet directory as a stream, with at most ``max_files`` files per batch."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
