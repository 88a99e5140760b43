"""The processed zone: the fact table by year and month, dimension snapshots and side outputs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.days import to_day_key, months_in_range
from tillhouse.functions.dates import date_to_key
from tillhouse.functions.text import percent_encode_name
from tillhouse.operators.dedupe import keep_last
from tillhouse.schemas import (
    BIGINT,
    DATE,
    DIMENSIONS,
    FACT_SALES,
    INT,
    PROCESSED_SALES,
    STRING,
    TIMESTAMP,
    struct_of,
)
from tillhouse.sinks.table import ParquetTable
from tillhouse.storage import join_path

MONTH_PARTITION_COLUMNS = ("year", "month")
DIMENSIONS_FOLDER = "dimensions"
# Columns that order the stored versions of a sale from oldest to newest.
VERSION_ORDER = ("processed_timestamp", "landed_at", "file_id", "position", "order_id")

REJECTED_FILES = struct_of(
    file_id=BIGINT, object_key=STRING, landed_at=TIMESTAMP, size_bytes=BIGINT, year=INT
)
REJECTED_PAGES = struct_of(
    bundle_id=BIGINT, fetched_at=TIMESTAMP, path=STRING, size_bytes=BIGINT
)
MERGED_VERSIONS = struct_of(sale_id=BIGINT, landed_at=TIMESTAMP, file_id=BIGINT)
LOAD_LOG = struct_of(date=DATE, records=BIGINT, processed_timestamp=TIMESTAMP)


@dataclass(frozen=True)
class ProcessedZone:
    """Provides access to the tables under the processed zone's root path."""

    spark: SparkSession
    root: str

    def table(
        self, name: str, schema: StructType, partition_by: tuple[str, ...] = ()
    ) -> ParquetTable:
        return ParquetTable(
            self.spark, join_path(self.root, name), schema, partition_by
        )

    @property
    def sales(self) -> ParquetTable:
        return self.table("fact_sales", PROCESSED_SALES, MONTH_PARTITION_COLUMNS)

    @property
    def rejected_files(self) -> ParquetTable:
        return self.table("rejected_files", REJECTED_FILES, ("year",))

    @property
    def rejected_pages(self) -> ParquetTable:
        return self.table("rejected_pages", REJECTED_PAGES)

    @property
    def load_log(self) -> ParquetTable:
        return self.table("load_log", LOAD_LOG)

    @property
    def merged_versions(self) -> ParquetTable:
        return self.table("merged_versions", MERGED_VERSIONS)

    def dimension(self, name: str, schema: StructType | None = None) -> ParquetTable:
        return self.table(dimension_folder(name), schema or DIMENSIONS[name])

    def sales_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read sales in an inclusive date range, without listing or scanning other months."""
        month_key = F.col("year") * 100 + F.col("month")
        return self.sales.read(month_partitions(start_date, end_date)).filter(
            month_key.between(
                to_day_key(start_date) // 100, to_day_key(end_date) // 100
            )
            & F.col("date").between(start_date, end_date)
        )

    def current_sales(self) -> DataFrame:
        """Return the latest version of each sale in the feed schema, which the reports expect."""
        latest_df = keep_last(
            self.sales.read().dropna(subset="sale_id"), ["sale_id"], VERSION_ORDER
        )
        date_id = F.coalesce(date_to_key("date"), "invalid_date_id")
        return latest_df.withColumn("date_id", date_id).select(FACT_SALES.names)

    def star(self) -> dict[str, ParquetTable]:
        """Return the star schema's fact table and four dimensions, keyed by name."""
        return {
            "fact_sales": self.sales,
            **{name: self.dimension(name) for name in DIMENSIONS},
        }


def dimension_folder(name: str) -> str:
    """Return a dimension's path relative to the zone root, with its name percent-encoded."""
    return f"{DIMENSIONS_FOLDER}/{percent_encode_name(name)}"


def month_partitions(start_date: date, end_date: date) -> list[str]:
    """Return the month partitions that overlap a date range."""
    return [
        f"year={year}/month={month}"
        for year, month in months_in_range(start_date, end_date)
    ]
