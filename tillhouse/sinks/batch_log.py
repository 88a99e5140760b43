"""An append-only table to which each streaming micro-batch writes its rows as new files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.frames import conform_to_schema
from tillhouse.operators.joins import matching
from tillhouse.schemas import BIGINT, INT, merge_schemas, struct_of
from tillhouse.sinks.table import ParquetTable
from tillhouse.storage import join_path

# Number of same-level partitions compacted together, so each row is rewritten O(log n) times.
FAN_IN = 16
# Contiguous id ranges are assigned round-robin to a fixed number of buckets.
IDS_PER_BUCKET = 1 << 20
BUCKETS = 4096


@dataclass(frozen=True)
class BatchLog:
    """A log of rows with an integer ``key``, stored in partitions with tiered compaction.

    ``reduce`` collapses the rows of any set of batches into the rows to retain, and is applied on
    read and during compaction. Files are sorted by id bucket, so lookups skip files that cannot
    contain the requested keys.
    """

    spark: SparkSession
    path: str
    columns: StructType
    key: str
    reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def read(self) -> DataFrame:
        return self._reduced(self._table.read())

    def look_up(self, rows: DataFrame, before: int) -> DataFrame:
        """Return the reduced rows for the keys in ``rows``, from batches prior to ``before``."""
        buckets = [
            bucket for (bucket,) in rows.select(self._bucket).distinct().collect()
        ]
        prior_df = self._table.read().filter(
            (F.col("batch") < before) & F.col("bucket").isin(buckets)
        )
        return self._reduced(matching(prior_df, rows, [self.key]))

    def start_with(self, rows: DataFrame) -> None:
        """Seed the log with initial rows, unless the first batch has already been written."""
        if not self._table.stored([_slot_partition(0, 0)]):
            self._overwrite("slot=-1", rows, -1)

    def add(self, rows: DataFrame, batch: int) -> None:
        """Write the next batch, overwriting the output of any earlier attempt at it."""
        table, level = self._table.recover(), 0
        while batch > 0 and batch % FAN_IN ** (level + 1) == 0:
            level += 1
        if level:
            target = _slot_partition(level, batch // FAN_IN**level - 1)
            to_compact = [
                target,
                *(
                    _slot_partition(lower, index)
                    for lower in range(level)
                    for index in range(FAN_IN)
                ),
            ]
            compacted_df = self._reduced(
                table.read(to_compact).filter(F.col("batch") < batch)
            )
            slot_id = F.lit(int(target.removeprefix("slot=")))
            table.replace(
                self._placed(compacted_df, batch - 1).withColumn("slot", slot_id),
                to_compact,
            )
        self._overwrite(_slot_partition(0, batch), rows, batch)

    def _overwrite(self, slot: str, rows: DataFrame, batch: int) -> None:
        slot_table = ParquetTable(
            self.spark, join_path(self.path, slot), self._stored, (), self._order
        )
        slot_table.overwrite(self._placed(rows, batch))

    @property
    def _stored(self) -> StructType:
        return merge_schemas(self.columns, struct_of(bucket=INT, batch=BIGINT))

    @property
    def _order(self) -> tuple[str, ...]:
        return "bucket", self.key

    @property
    def _table(self) -> ParquetTable:
        schema = merge_schemas(self._stored, struct_of(slot=INT))
        return ParquetTable(self.spark, self.path, schema, ("slot",), self._order)

    @property
    def _bucket(self) -> Column:
        return F.pmod(F.floor(F.col(self.key) / IDS_PER_BUCKET), BUCKETS).cast("int")

    def _placed(self, rows: DataFrame, batch: int) -> DataFrame:
        return rows.withColumns({"bucket": self._bucket, "batch": F.lit(batch)})

    def _reduced(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(
            self.reduce(rows.select(self.columns.names)), self.columns
        )


def _slot_partition(level: int, index: int) -> str:
    return f"slot={level * FAN_IN + index % FAN_IN}"
