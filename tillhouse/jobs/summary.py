"""A materialized summary of sales by month and store, refreshed incrementally."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.frames import conform_to_schema, create_empty_df
from tillhouse.functions.money import sale_cents
from tillhouse.operators.cleaning import with_date_partitions
from tillhouse.operators.dedupe import distinct_sales
from tillhouse.schemas import BIGINT, BOOLEAN, INT, struct_of
from tillhouse.sinks.merge import add_totals
from tillhouse.sinks.processed_zone import MONTH_PARTITION_COLUMNS
from tillhouse.sinks.table import ParquetTable
from tillhouse.sources.documents import (
    explode_records,
    get_earliest_sale_versions,
    parse_fields,
)
from tillhouse.storage import StoragePath, join_path

_SALE_FIELDS = ("date_id", "store_id", "total_amount")
_GROUP_KEYS = (*MONTH_PARTITION_COLUMNS, "store_id")
_COUNTED_SALES_SCHEMA = struct_of(
    sale_id=BIGINT, year=INT, month=INT, store_id=BIGINT, cents=BIGINT, is_added=BOOLEAN
)
_TOTALS_SCHEMA = struct_of(
    year=INT,
    month=INT,
    store_id=BIGINT,
    sales=BIGINT,
    revenue_cents=BIGINT,
    added_sales=BIGINT,
    last_batch=BIGINT,
)


@dataclass(frozen=True)
class MonthlySummary:
    """Monthly totals in ``<path>/totals``, with a per-batch sales ledger in ``<path>/counted``.

    Each batch is committed to the ledger before it is applied to the totals, and applying it is
    idempotent. Each sale is therefore counted exactly once, even if a run is interrupted or the
    same files are reprocessed.
    """

    spark: SparkSession
    path: str

    def load(self, sales: DataFrame) -> None:
        """Load the initial sales into the summary."""
        self._count(distinct_sales(sales, *_SALE_FIELDS), is_added=False)

    def refresh(self, raw_objects: DataFrame) -> None:
        """Add the earliest landed version of each new sale to the totals for its sale month."""
        records = explode_records(parse_fields(raw_objects, "sale_id", *_SALE_FIELDS))
        self._count(get_earliest_sale_versions(records), is_added=True)

    def read(self) -> DataFrame:
        """Return monthly store ``sales``, ``revenue_cents`` and ``added_sales`` (from refreshes)."""
        return self._totals.read().drop("last_batch")

    @property
    def _totals(self) -> ParquetTable:
        return ParquetTable(
            self.spark, join_path(self.path, "totals"), _TOTALS_SCHEMA, ("year",)
        )

    def _count(self, sales: DataFrame, is_added: bool) -> None:
        self._totals.recover()
        ledger_dir = StoragePath(self.spark, self.path) / "counted"
        batch_dirs = ledger_dir.children()
        committed_batches = {
            batch_id: batch_dir
            for batch_id, batch_dir in enumerate(batch_dirs)
            if (batch_dir / "_recorded").exists()
        }
        for batch_id, batch_dir in committed_batches.items():
            self._add(batch_dir, batch_id)

        new_sales = sales.join(
            self._sales_of(*committed_batches.values()), "sale_id", "left_anti"
        )
        entries = with_date_partitions(new_sales).withColumns(
            {"cents": sale_cents(), "is_added": F.lit(is_added)}
        )
        batch_dir = ledger_dir / f"{len(batch_dirs):08d}"
        conform_to_schema(entries, _COUNTED_SALES_SCHEMA).write.parquet(batch_dir.path)
        (batch_dir / "_recorded").create()
        self._add(batch_dir, len(batch_dirs))

    def _add(self, batch_dir: StoragePath, batch_id: int) -> None:
        if (batch_dir / "_added").exists():
            return
        batch_totals = (
            self._sales_of(batch_dir)
            .filter(F.col("year").isNotNull())
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.count("*").alias("sales"),
                F.sum("cents").alias("revenue_cents"),
                F.count_if("is_added").alias("added_sales"),
            )
        )
        add_totals(self._totals, batch_totals, _GROUP_KEYS, batch_id)
        (batch_dir / "_added").create()

    def _sales_of(self, *batch_dirs: StoragePath) -> DataFrame:
        if not batch_dirs:
            return create_empty_df(self.spark, _COUNTED_SALES_SCHEMA)
        return self.spark.read.schema(_COUNTED_SALES_SCHEMA).parquet(
            *[batch_dir.path for batch_dir in batch_dirs]
        )
