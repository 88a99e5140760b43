"""Spark source for the sales feed, which serves one day of data per request."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.days import day_keys
from tillhouse.functions.dates import key_to_date
from tillhouse.functions.json_text import KEEP_NULLS_OPTIONS, SPARK_JSON_OPTIONS
from tillhouse.schemas import FACT_SALES, select_fields
from tillhouse.session import parallelism
from tillhouse.sources import transport
from tillhouse.sources.documents import explode_records, parse_documents
from tillhouse.storage import StoragePath, join_path, materialize

# Pickle the transport module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(transport)

SALES_RESOURCE = "sales"
BUNDLE_RESOURCE = "dimension_tables"
REQUEST_TIMEOUT_SECONDS = 10.0
# Use one task per day up to this many tasks per core; beyond that, tasks fetch multiple days.
TASKS_PER_CORE = 4
# Responses are split into chunks of this size for parallel parsing and writing.
BYTES_PER_SHARE = 32 << 20


@dataclass(frozen=True)
class Feed:
    """Connection settings for a feed at an HTTP(S) URL or in a folder written by ``publish_feed``.

    ``timeout`` applies to each individual wait, so a large but healthy response never times out.
    ``deadline`` limits the total wait time of a request. ``send`` overrides the built-in
    transports, for example to add authentication.
    """

    address: str
    timeout: float = REQUEST_TIMEOUT_SECONDS
    send: transport.Transport | None = None
    deadline: float | None = None
    max_record_bytes: int = transport.MAX_RECORD_BYTES

    @property
    def is_folder(self) -> bool:
        return self.send is None and not self.address.startswith(
            ("http://", "https://")
        )

    def endpoint(
        self, spark: SparkSession, resource: str
    ) -> tuple[transport.Transport, str]:
        """Return the transport and URL for a feed resource."""
        url = join_path(self.address, resource)
        if self.is_folder:
            return transport.folder_transport, StoragePath(spark, url).arrow_uri
        return self.send or transport.http_transport, url


# Input for ingest jobs: a feed, a feed address, or a DataFrame with the fact columns.
SalesSource = Feed | str | DataFrame


def fetch_days(
    spark: SparkSession, source: SalesSource, keys: Sequence[int]
) -> DataFrame:
    """Fetch sales for the given day keys, tagging each with the ``day_key`` it was served for."""
    if isinstance(source, DataFrame):
        date_filter = F.expr(
            f"date_id IN ({', '.join(f'{key:d}' for key in keys) or 'NULL'})"
        )
        return source.filter(date_filter).select(
            F.col("date_id").alias("day_key"), *FACT_SALES.names
        )
    records_df = explode_records(
        _parse_records(_fetch_raw_records(spark, source, keys), FACT_SALES)
    )
    return records_df.select("day_key", *FACT_SALES.names)


def fetch_records(
    spark: SparkSession, source: SalesSource, keys: Sequence[int]
) -> DataFrame:
    """Like :func:`fetch_days`, but return each sale's raw JSON in a ``record`` column.

    Rows are partitioned by day, with large days split across tasks.
    """
    if isinstance(source, DataFrame):
        sales_df = fetch_days(spark, source, keys).hint("rebalance", "day_key")
        return sales_df.select(
            "day_key",
            F.to_json(F.struct(FACT_SALES.names), KEEP_NULLS_OPTIONS).alias("record"),
        )
    validated_df = _parse_records(
        _fetch_raw_records(spark, source, keys), select_fields(FACT_SALES, ["sale_id"])
    )
    return validated_df.select(
        "day_key", F.when(F.size("records") > 0, F.col("text")).alias("record")
    )


def _fetch_raw_records(
    spark: SparkSession, source: Feed | str, keys: Sequence[int]
) -> DataFrame:
    """Fetch each record's ``text``. Each day downloads in one task, then repartitions by chunk."""
    feed = Feed(source) if isinstance(source, str) else source
    send, url = feed.endpoint(spark, SALES_RESOURCE)
    timeouts, max_record_bytes, keys = (
        (feed.timeout, feed.deadline),
        feed.max_record_bytes,
        list(keys),
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key in (
            keys[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            response = transport.request(send, f"{url}?date={key}", *timeouts)
            byte_offset = 0
            for lines in transport.as_json_lines(response, max_record_bytes):
                chunk_id = pa.array([byte_offset // BYTES_PER_SHARE], pa.int32())
                yield pa.record_batch(
                    {
                        "day_key": [key],
                        "share": chunk_id,
                        "lines": [lines[:-1].decode()],
                    }
                )
                byte_offset += len(lines)

    num_cores = parallelism(spark)
    num_tasks = max(min(len(keys), TASKS_PER_CORE * num_cores), 1)
    return (
        spark.range(len(keys), numPartitions=num_tasks)
        .mapInArrow(fetch_partition, "day_key long, share int, lines string")
        .repartitionById(
            num_cores, F.pmod(F.hash("day_key"), num_cores) + F.col("share")
        )
        .select("day_key", F.explode(F.split("lines", "\n")).alias("text"))
        .withColumn("text", F.trim("text"))
    )


def _parse_records(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record as a single-record document. Invalid JSON fails the read."""
    documents_df = raw_df.withColumn("body", F.concat(F.lit("["), "text", F.lit("]")))
    parse_error = F.raise_error(
        F.concat(F.lit("the feed sent a damaged record for "), "day_key")
    )
    parsed_df = parse_documents(documents_df, schema, SPARK_JSON_OPTIONS)
    return parsed_df.withColumn("records", F.coalesce("records", parse_error))


def read_daily_feed(
    spark: SparkSession, feed: Feed | str, start_date: date, end_date: date
) -> DataFrame:
    """Read a date range from the feed, tagging each record with its ``request_date``.

    Executors make one request per day and stream the responses. An error status, timeout or
    truncated response fails the task, so it is never mistaken for an empty day and retries never
    duplicate records.
    """
    sales_df = fetch_days(spark, feed, day_keys(start_date, end_date))
    return sales_df.select(
        key_to_date("day_key").alias("request_date"), *FACT_SALES.names
    )


def fetch_bundle(spark: SparkSession, feed: Feed) -> DataFrame:
    """Fetch the dimension bundle as one row, materialized eagerly to avoid repeated requests."""
    send, url = feed.endpoint(spark, BUNDLE_RESOURCE)
    timeouts = feed.timeout, feed.deadline

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            body = b"".join(transport.request(send, url, *timeouts)).decode()
            yield pa.record_batch({"bundle_id": batch["id"], "body": [body]})

    bundle_df = spark.range(1, numPartitions=1).mapInArrow(
        fetch_partition, "bundle_id long, body string"
    )
    return materialize(bundle_df.withColumn("fetched_at", F.current_timestamp()))
