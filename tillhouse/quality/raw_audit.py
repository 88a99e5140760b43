"""Raw zone audits: file manifests, source reconciliation, coverage gaps and late-arriving data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.builders.calendar import date_range
from tillhouse.frames import union_all
from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.dates import (
    date_to_key,
    folder_date,
    key_to_date,
    month_start,
    utc_date,
)
from tillhouse.functions.money import sale_cents
from tillhouse.operators.dedupe import distinct_sales
from tillhouse.schemas import FACT_SALES
from tillhouse.sources.documents import (
    explode_records,
    is_rejected,
    last_landed,
    parse_fields,
    parse_raw_records,
    get_record_count,
)
from tillhouse.sources.raw_zone import RawZone


def build_file_manifest(objects: DataFrame) -> DataFrame:
    """List each raw object's status, size, record and order counts, and date range (no shuffle)."""
    dates = F.transform(
        F.array_distinct("records.date_id"), lambda key: key_to_date(key)
    )
    order_count = F.array_size(F.array_compact(F.array_distinct("records.order_id")))
    status = (
        F.when(is_rejected(), "rejected")
        .when(get_record_count() == 0, "empty")
        .otherwise("success")
    )
    return parse_fields(objects, "order_id", "date_id").select(
        "file_id",
        folder_date("object_key").alias("folder_date"),
        "size_bytes",
        status.alias("status"),
        get_record_count().alias("records"),
        coalesce_zero(order_count).cast("long").alias("orders"),
        F.array_min(dates).alias("first_date"),
        F.array_max(dates).alias("last_date"),
    )


def summarise_paths(zone: RawZone, paths: Sequence[str]) -> DataFrame:
    """Return file, rejected file and record counts, and revenue, for each file or folder path."""
    file_revenue_cents = F.aggregate(
        "records.total_amount",
        F.lit(0).cast("long"),
        lambda acc, amount: acc + sale_cents(amount),
    )
    return union_all(
        parse_fields(zone.objects(path), "total_amount").agg(
            F.lit(path).alias("input_path"),
            F.count("*").alias("files"),
            F.count_if(is_rejected()).alias("rejected_files"),
            coalesce_zero(F.sum(get_record_count())).alias("records"),
            coalesce_zero(F.sum(file_revenue_cents)).alias("revenue_cents"),
        )
        for path in paths
    )


def reconcile(sales: DataFrame, objects: DataFrame) -> DataFrame:
    """Compare each source sale with its latest raw record, and count the outcomes per date key."""
    sale_struct = F.struct(FACT_SALES.names)
    source = distinct_sales(sales).select("sale_id", sale_struct.alias("source"))
    raw = last_landed(parse_raw_records(objects)).select(
        "sale_id", sale_struct.alias("raw")
    )
    return (
        source.join(raw, "sale_id", "full")
        .groupBy(F.coalesce("source", "raw").date_id.alias("date_id"))
        .agg(
            F.count_if(F.col("source") == F.col("raw")).alias("matching"),
            F.count_if(F.col("source") != F.col("raw")).alias("differing"),
            F.count_if(F.isnull("raw")).alias("source_only"),
            F.count_if(F.isnull("source")).alias("raw_only"),
        )
    )


def find_coverage_gaps(
    objects: DataFrame, sales: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each date range whose raw partitions have no records, with its source sales count."""
    covered_dates = (
        parse_fields(objects, "sale_id")
        .groupBy(folder_date("object_key").alias("date"))
        .agg(F.sum(get_record_count()).alias("records"))
        .filter(F.col("records") > 0)
    )
    source_counts = sales.groupBy("date_id").agg(
        F.count_distinct("sale_id").alias("sales")
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    # The unpartitioned window only processes one row per day.
    gap_key = F.date_sub("date", F.row_number().over(Window.orderBy("date")))
    return (
        date_range(sales.sparkSession, first_day, last_day)
        .join(covered_dates, "date", "left_anti")
        .withColumns({"run": gap_key, "date_id": date_to_key("date")})
        .join(source_counts, "date_id", "left")
        .groupBy("run")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            coalesce_zero(F.sum("sales")).alias("source_sales"),
        )
        .drop("run")
    )


def summarise_late_arrivals(objects: DataFrame) -> DataFrame:
    """Count records, files and records for earlier months, per UTC landing month and lag band."""
    lag = F.col("lag_days")
    lag_band = (
        F.when(lag.isNull(), "undated")
        .when(lag < 0, "early")
        .when(lag <= 1, "on_time")
        .when(lag <= 7, "week")
        .when(lag <= 31, "month")
        .otherwise("older")
    )
    return (
        explode_records(parse_fields(objects, "date_id"))
        .select(
            "file_id",
            key_to_date("date_id").alias("date"),
            utc_date("landed_at").alias("landed_on"),
        )
        .withColumns(
            {
                "lag_days": F.datediff("landed_on", "date"),
                "landed_month": month_start("landed_on"),
            }
        )
        .groupBy("landed_month", lag_band.alias("lag_band"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("file_id").alias("files"),
            F.count_if(F.col("date") < F.col("landed_month")).alias(
                "earlier_month_records"
            ),
            F.max(lag).alias("max_lag_days"),
        )
    )
