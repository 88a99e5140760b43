"""Clean raw JSON and load it into the processed fact table.

Cleaning keeps one row per order *within a batch*, so the deduplication scope affects the result:
an order that appears in two files yields two rows with ``scope="file"``, one with ``scope="batch"``.
"""

import json
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.analytics.trends import compute_monthly_revenue
from tillhouse.days import day_keys, year_bounds
from tillhouse.frames import union_all
from tillhouse.functions.dates import utc_date
from tillhouse.jobs.ingest import join_date_spine, land_responses, land_days
from tillhouse.operators.cleaning import (
    to_processed_sales,
    clean_sales,
    with_processed_timestamp,
)
from tillhouse.operators.dedupe import dedupe
from tillhouse.schemas import FACT_SALES, OTHER_FIELDS, STRING, merge_schemas, struct_of
from tillhouse.session import run_concurrently
from tillhouse.sinks.merge import append_missing
from tillhouse.sinks.processed_zone import ProcessedZone
from tillhouse.sources.documents import (
    explode_records,
    deduplicate_within_documents,
    get_earliest_sale_versions,
    is_rejected,
    parse_documents,
)
from tillhouse.sources.feed import SalesSource
from tillhouse.sources.raw_zone import RawZone, split_input_path
from tillhouse.storage import ScratchSpace


@dataclass(frozen=True)
class CleaningSettings:
    """Deduplication, schema and write settings for a cleaning run.

    Attributes:
        scope: whether to deduplicate within each ``file`` or across the whole ``batch``.
        keys: the deduplication key columns; ``("sale_id",)`` retains every distinct sale.
        mode: ``append`` writes every deduplicated record, so a rerun duplicates them.
            ``append_new`` writes a sale only if its ID is not yet in any partition, and skips
            records without an ID.
        new_fields: fields added by the feed; the table schema is evolved to include them.
        keep_other_fields: whether to preserve all remaining fields as JSON in ``other_fields``.
    """

    scope: Literal["file", "batch"] = "file"
    keys: tuple[str, ...] = ("order_id",)
    mode: Literal["append", "append_new"] = "append"
    new_fields: StructType = field(default_factory=StructType)
    keep_other_fields: bool = False

    def __post_init__(self) -> None:
        if self.scope not in ("file", "batch"):
            raise ValueError(f"unknown scope {self.scope!r}")
        if self.mode not in ("append", "append_new"):
            raise ValueError(f"unknown mode {self.mode!r}")

    @property
    def added_columns(self) -> StructType:
        other_fields = {OTHER_FIELDS: STRING} if self.keep_other_fields else {}
        return merge_schemas(self.new_fields, struct_of(**other_fields))

    @property
    def schema(self) -> StructType:
        return merge_schemas(FACT_SALES, self.added_columns)

    def outcomes(
        self, raw_objects: DataFrame, landed_lines: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate and classify records from raw objects and parsed landed lines in one pass.

        ``is_sale`` is true for records retained by deduplication. Any other row is a placeholder
        for a document without records, with its file metadata in ``rejection`` if it was rejected.
        """
        documents = _with_placeholder_records(parse_documents(raw_objects, self.schema))
        landed_dfs = (
            []
            if landed_lines is None
            else [explode_records(_with_placeholder_records(landed_lines))]
        )
        dedupe_keys = [*self.keys, "stands_for"]
        if self.scope == "file":
            deduplicated_dfs = [
                dedupe(df, ["file_id", *dedupe_keys]) for df in landed_dfs
            ]
            deduplicated = union_all(
                [deduplicate_within_documents(documents, self.keys), *deduplicated_dfs]
            )
        else:
            records = union_all([explode_records(documents), *landed_dfs])
            deduplicated = dedupe(
                records, dedupe_keys, ["sale_id", "file_id", "position"]
            )
        return deduplicated.withColumn("is_sale", F.isnull("stands_for"))


def _with_placeholder_records(documents: DataFrame) -> DataFrame:
    has_records = F.size("records") > 0
    placeholder = F.array(
        F.lit(None).cast(documents.schema["records"].dataType.elementType)
    )
    file_metadata = F.struct("file_id", "object_key", "landed_at", "size_bytes")
    return documents.withColumns(
        {
            "records": F.when(has_records, F.col("records")).otherwise(placeholder),
            "rejection": F.when(is_rejected(), file_metadata),
            "stands_for": F.when(has_records, None).otherwise(
                F.xxhash64("file_id", is_rejected())
            ),
        }
    )


def process_raw(
    spark: SparkSession,
    input_path: str,
    processed_root: str,
    at: datetime | None = None,
    cleaning: CleaningSettings | None = None,
) -> None:
    """Clean a raw file, or all files under a folder, and append the result to the processed table.

    Corrupt files and incomplete uploads (names not ending in ``.json``) are recorded in the
    processed zone's ``rejected_files`` table and do not fail the run.
    """
    cleaning = cleaning or CleaningSettings()
    root, path = split_input_path(input_path)
    raw_zone = RawZone(spark, root)
    if not raw_zone.exists(path):
        raise FileNotFoundError(input_path)
    with ScratchSpace(spark) as scratch:
        listing = raw_zone.measured(raw_zone.files(path), scratch)
        landed_lines = (
            raw_zone.landed_lines(path, schema=cleaning.schema)
            if listing.landed
            else None
        )
        process_objects(
            raw_zone.delivered(listing), processed_root, at, cleaning, landed_lines
        )


def process_objects(
    raw_objects: DataFrame,
    processed_root: str,
    at: datetime | None = None,
    cleaning: CleaningSettings | None = None,
    landed_lines: DataFrame | None = None,
) -> None:
    """Like :func:`process_raw`, for a DataFrame of raw objects and optional ``landed_lines``."""
    cleaning = cleaning or CleaningSettings()
    processed = ProcessedZone(raw_objects.sparkSession, processed_root)
    table = processed.sales.recover()
    table.widen(cleaning.added_columns)

    def append_sales(valid_records: DataFrame) -> None:
        if cleaning.mode == "append":
            table.append(to_processed_sales(valid_records, at))
        else:
            append_missing(
                table,
                to_processed_sales(get_earliest_sale_versions(valid_records), at),
                ["sale_id"],
            )

    route_records(raw_objects, landed_lines, cleaning, processed, append_sales)


def route_records(
    raw_objects: DataFrame,
    landed_lines: DataFrame | None,
    cleaning: CleaningSettings,
    processed: ProcessedZone,
    append_sales: Callable[[DataFrame], None],
) -> None:
    """Parse each file once, then append valid records and log rejected files concurrently."""
    with ScratchSpace(processed.spark) as scratch:
        parsed = cleaning.outcomes(raw_objects, landed_lines)
        outcomes, rejected_count = scratch.store_measured(parsed, F.count("rejection"))
        valid_records, rejections = outcomes.filter("is_sale"), outcomes.dropna(
            subset="rejection"
        )
        if rejected_count and landed_lines is not None:
            # A single malformed line rejects all records landed for that day.
            valid_records = valid_records.join(rejections, "file_id", "left_anti")
        writes = [partial(append_sales, valid_records)]
        if rejected_count:
            writes.append(
                partial(list_rejected, rejections.select("rejection.*"), processed)
            )
        run_concurrently(processed.spark, operator.call, writes)


def list_rejected(files: DataFrame, processed: ProcessedZone) -> None:
    """Append files to the ``rejected_files`` table, recording each ``file_id`` only once."""
    files_with_year = files.dropDuplicates(["file_id"]).withColumn(
        "year", F.year(utc_date("landed_at"))
    )
    append_missing(processed.rejected_files, files_with_year, ["file_id"])


def load_responses(
    responses: DataFrame, raw_root: str, processed_root: str
) -> DataFrame:
    """Land recorded feed responses as is in an empty raw zone and clean them, keeping all fields.

    Returns the status of each response: ``landed`` or ``failed``.
    """
    raw_zone = RawZone.under(responses.sparkSession, raw_root)
    report = land_responses(responses, raw_zone)
    process_raw(
        raw_zone.spark,
        raw_zone.root,
        processed_root,
        cleaning=CleaningSettings(keep_other_fields=True),
    )
    return report


def backfill_processed(
    spark: SparkSession, prefix: str, processed_root: str, at: datetime | None = None
) -> None:
    """Process all files under a prefix as one batch, deduplicating orders across all days."""
    process_raw(spark, prefix, processed_root, at, CleaningSettings(scope="batch"))


def daily_load(
    spark: SparkSession,
    source: SalesSource,
    raw_root: str,
    processed_root: str,
    first_day: date,
    last_day: date,
    at: datetime | None = None,
) -> DataFrame:
    """Ingest and process a date range in a single pass, with the same result as one run per day.

    Each ``date`` is logged in ``load_log`` with its ``records`` count before cleaning. Returns this
    run's log entries.
    """
    raw_zone = RawZone.under(spark, raw_root)
    processed = ProcessedZone(spark, processed_root)
    date_keys = day_keys(first_day, last_day)
    at = at or datetime.now(timezone.utc)
    counts = F.from_json(
        F.lit(json.dumps(land_days(source, raw_zone, date_keys))), "map<string, long>"
    )
    counts = spark.range(1, numPartitions=1).select(
        F.explode(counts).alias("day_key", "records")
    )
    processed.load_log.append(
        with_processed_timestamp(join_date_spine(counts, first_day, last_day), at)
    )
    _process_landed_days(
        source, raw_zone, date_keys, processed, ["day_key", "order_id"], at
    )
    log_entries = processed.load_log.read().filter(F.col("processed_timestamp") == at)
    return log_entries.select("date", "records")


def historical_load(
    spark: SparkSession,
    source: SalesSource,
    raw_root: str,
    processed_root: str,
    year: int,
    at: datetime | None = None,
) -> DataFrame:
    """Ingest a year, process it as one batch and return the processed table's monthly revenue."""
    raw_zone = RawZone.under(spark, raw_root)
    processed = ProcessedZone(spark, processed_root)
    date_keys = day_keys(*year_bounds(year))
    land_days(source, raw_zone, date_keys)
    _process_landed_days(source, raw_zone, date_keys, processed, ["order_id"], at)
    return compute_monthly_revenue(processed.sales.read())


def _process_landed_days(
    source: SalesSource,
    raw_zone: RawZone,
    date_keys: Sequence[int],
    processed: ProcessedZone,
    dedupe_keys: Sequence[str],
    at: datetime | None,
) -> None:
    """Clean and append newly landed days, preserving any extra fields sent by a feed."""
    cleaning = CleaningSettings(keep_other_fields=not isinstance(source, DataFrame))
    table = processed.sales.recover()
    table.widen(cleaning.added_columns)
    table.append(
        clean_sales(raw_zone.landed_days(date_keys, cleaning.schema), at, dedupe_keys)
    )
