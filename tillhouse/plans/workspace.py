"""Source tables and temporary storage zones for a single plan run."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.draws import integers, draw_uniform
from tillhouse.operators.cleaning import to_processed_sales
from tillhouse.operators.dedupe import distinct_sales
from tillhouse.operators.joins import HotKeys
from tillhouse.schemas import TABLES
from tillhouse.sinks.landing import restore_objects
from tillhouse.sinks.processed_zone import ProcessedZone
from tillhouse.sources.raw_zone import RawZone
from tillhouse.sources.tables import read_table
from tillhouse.storage import StoragePath, join_path, create_scratch_folder
from tillhouse.streaming.runner import StreamConfig, read_parquet_stream

# The year that the plans load and report on.
SALES_YEAR = 2025


class Workspace:
    """An empty raw zone, processed zone and progress folder, next to the source tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = create_scratch_folder(spark)
        self.raw_root = self.path("raw")
        self.raw = RawZone.under(spark, self.raw_root)
        self.processed = ProcessedZone(spark, self.path("processed"))
        self.progress = StreamConfig(self.path("progress"))

    def path(self, *parts: str) -> str:
        return join_path(self.root, *parts)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def restore_raw_files(self) -> None:
        """Restore the archived objects to the raw zone."""
        (StoragePath(self.spark, self.raw.root) / f"year={SALES_YEAR}").make_folder()
        restore_objects(self.table("raw_files"), self.raw)

    def store_sales(self) -> None:
        """Load the deduplicated source sales into the processed table."""
        sales = self.table("fact_sales")
        if HotKeys.find(
            sales.selectExpr("sale_id AS id", "_metadata.row_index"), "id"
        ).salts:
            # Deduplicate map-side first so that hot keys do not overload a single task.
            sales = distinct_sales(sales)
        self.processed.sales.append_distinct(to_processed_sales(sales), "sale_id")

    def deliveries(self, name: str, num_batches: int = 2) -> Iterator[DataFrame]:
        """Split a table's rows pseudo-randomly into ``num_batches`` batches."""
        # Unlike ``randomSplit``, this split is stable if the cluster is resized between batches.
        assigned_batch = integers(1, num_batches)(
            draw_uniform(0, "delivery", "_metadata.row_index")
        )
        for batch_id in range(1, num_batches + 1):
            yield self.table(name).filter(assigned_batch == batch_id)

    def replay(
        self, start_query: Callable[..., StreamingQuery], *table_names: str
    ) -> None:
        """Replay full tables through a streaming job, which stops and restarts between batches.

        ``start_query`` receives one streaming DataFrame per table.
        """
        for table_batches in zip(*map(self.deliveries, table_names), strict=True):
            for name, batch_df in zip(table_names, table_batches, strict=True):
                batch_df.write.mode("append").parquet(self.path("inbox", name))
            streams = [
                read_parquet_stream(self.spark, self.path("inbox", name), TABLES[name])
                for name in table_names
            ]
            start_query(*streams)
