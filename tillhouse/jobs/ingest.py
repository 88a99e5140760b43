"""Ingest sales from the feed into the raw zone. Ingestion never triggers processing."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.builders.calendar import date_range
from tillhouse.days import day_keys, to_day_key
from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.dates import (
    date_to_key,
    folder_key,
    raw_path,
    day_key_to_raw_path,
    replay_key,
    utc_date,
)
from tillhouse.functions.money import sale_cents
from tillhouse.operators.cleaning import count_batch_records
from tillhouse.schemas import FACT_SALES, select_fields
from tillhouse.sinks.landing import Layout, land_raw, restore_objects
from tillhouse.sources.documents import is_rejected, parse_fields, get_record_count
from tillhouse.sources.feed import SalesSource, fetch_records
from tillhouse.sources.raw_zone import JSON_SUFFIX, RawZone, get_partition_folders
from tillhouse.storage import materialize


@dataclass(frozen=True)
class IngestReport:
    status: str
    date_id: int
    raw_path: str
    records: int


def land_days(
    source: SalesSource,
    raw_zone: RawZone,
    date_keys: Sequence[int],
    layout: Layout = "lines",
) -> dict[int, int]:
    """Fetch the given days, overwrite their partitions in one write and return daily line counts.

    Records are written as received, including unknown and mistyped fields. The schema is applied
    on read.
    """
    return (
        land_raw(
            fetch_records(raw_zone.spark, source, date_keys),
            raw_zone,
            date_keys,
            layout,
        )
        if date_keys
        else {}
    )


def land_responses(responses: DataFrame, raw_zone: RawZone) -> DataFrame:
    """Write recorded feed responses (raw objects) to the raw zone byte for byte, one file each.

    Returns each ``file_id`` with its ``status`` and ``records``. A malformed response is marked
    ``failed`` and is not written, whereas an empty one is marked ``landed`` with zero records.
    """
    documents = parse_fields(responses, "sale_id")
    status = F.when(is_rejected(), "failed").otherwise("landed").alias("status")
    report = materialize(
        documents.select("file_id", status, F.array_size("records").alias("records"))
    )
    valid_responses = responses.join(
        report.filter("status = 'failed'"), "file_id", "left_anti"
    )
    key = F.col("object_key")
    json_key = F.when(key.endswith(JSON_SUFFIX), key).otherwise(
        F.concat(key, F.lit(JSON_SUFFIX))
    )
    restore_objects(valid_responses.withColumn("object_key", json_key), raw_zone)
    return report


def ingest_day(
    spark: SparkSession,
    source: SalesSource,
    raw_root: str,
    now: datetime | None = None,
    replay_year: int | None = None,
    layout: Layout = "lines",
) -> IngestReport:
    """Fetch sales for the current UTC date and overwrite that day's raw partition.

    With ``replay_year``, the same month and day of that year is fetched instead, which replays a
    past year as if it were live. A failed fetch raises and writes nothing.
    """
    today = utc_date(F.current_timestamp() if now is None else F.lit(now))
    key_col = (
        date_to_key(today) if replay_year is None else replay_key(today, replay_year)
    )
    date_key, path = (
        spark.range(1, numPartitions=1)
        .select(key_col, day_key_to_raw_path(key_col))
        .first()
    )
    raw_zone = RawZone.under(spark, raw_root)
    line_count = land_days(source, raw_zone, [date_key], layout)[date_key]
    record_count = (
        line_count if layout == "lines" else raw_zone.landed_days([date_key]).count()
    )
    return IngestReport("success", date_key, path, record_count)


def backfill_raw(
    spark: SparkSession,
    source: SalesSource,
    raw_root: str,
    first_day: date,
    last_day: date,
    layout: Layout = "lines",
) -> DataFrame:
    """Fetch and overwrite every day in a range, including empty days, and return the manifest."""
    land_days(
        source, RawZone.under(spark, raw_root), day_keys(first_day, last_day), layout
    )
    return build_landing_manifest(spark, raw_root, first_day, last_day)


def build_landing_manifest(
    spark: SparkSession, raw_root: str, first_day: date, last_day: date
) -> DataFrame:
    """Return the logical ``raw_path``, record and sale counts, and revenue for each ``date``."""
    schema = select_fields(FACT_SALES, ["sale_id", "total_amount"])
    raw_sales = RawZone.under(spark, raw_root).landed_days(
        day_keys(first_day, last_day), schema
    )
    daily_totals = raw_sales.groupBy("day_key").agg(
        F.count("*").alias("records"),
        F.count_distinct("sale_id").alias("distinct_sales"),
        F.sum(sale_cents()).alias("revenue_cents"),
    )
    return join_date_spine(daily_totals, first_day, last_day).select(
        "date",
        raw_path("date").alias("raw_path"),
        *[
            coalesce_zero(name).alias(name)
            for name in ("records", "distinct_sales", "revenue_cents")
        ],
    )


def resume_backfill(
    spark: SparkSession,
    source: SalesSource,
    raw_root: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Backfill only the missing or corrupt days in a range, detected by scanning the raw zone.

    Returns each ``date`` with its final ``records`` count and the ``action``: ``landed`` if it had
    no file, ``replaced`` if it had a rejected or partially written file, otherwise ``kept``.
    """
    raw_zone = RawZone.under(spark, raw_root)
    files = raw_zone.objects(
        *get_partition_folders(day_keys(first_day, last_day)), unfinished=True
    )
    is_incomplete = ~(F.col("object_key").endswith(JSON_SUFFIX) | F.col("is_landed"))
    existing_stats = (
        parse_fields(files, "sale_id")
        .groupBy(folder_key("object_key").alias("day_key"))
        .agg(
            F.bool_or(is_rejected() | is_incomplete).alias("is_damaged"),
            F.sum(get_record_count()).alias("records_found"),
        )
    )
    action = (
        F.when(F.col("is_damaged"), "replaced")
        .when(~F.col("is_damaged"), "kept")
        .otherwise("landed")
    )
    plan = materialize(
        join_date_spine(existing_stats, first_day, last_day).withColumn(
            "action", action
        )
    )

    is_kept = F.col("action") == "kept"
    pending_keys = [
        to_day_key(day) for (day,) in plan.filter(~is_kept).select("date").collect()
    ]
    land_days(source, raw_zone, pending_keys)
    record_count = F.when(is_kept, F.col("records_found")).otherwise(
        coalesce_zero("records")
    )
    landed_counts = count_batch_records(raw_zone.landed_days(pending_keys), ["day_key"])
    return plan.join(landed_counts, "day_key", "left").select(
        "date", "action", record_count.alias("records")
    )


def join_date_spine(
    daily_metrics: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Left join metrics onto a date spine by ``day_key``; dates without metrics get nulls."""
    date_spine = date_range(daily_metrics.sparkSession, first_day, last_day)
    return date_spine.withColumn("day_key", date_to_key("date")).join(
        daily_metrics, "day_key", "left"
    )
