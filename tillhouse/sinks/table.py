"""Plain partitioned Parquet tables with crash-safe rewrites.

Tables are readable by any Parquet reader. A sibling ``<table>.meta`` folder holds schema versions
for added columns and any in-progress rewrite. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.frames import conform_to_schema, create_empty_df
from tillhouse.schemas import merge_schemas
from tillhouse.session import default_settings
from tillhouse.sizing import balanced_write_settings, small_task_settings
from tillhouse.storage import StoragePath, TempFolder, join_path, escape_glob

WHOLE_TABLE = ""

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ROWS_FOLDER = "rows"
_READY_MARKER = "ready.json"
_PUBLISHED_MARKER = "published"
# Each copy task writes to few partitions, so concurrent writers let it avoid a sort and spill.
_COPY_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table defined by its path, declared schema and integer partition columns.

    Partitions are identified by relative path, such as ``year=2025/month=1``.
    """

    spark: SparkSession
    path: str
    declared: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The declared schema plus any columns added by :meth:`widen`."""
        versions = self._schema_versions()
        if not versions:
            return self.declared
        return merge_schemas(
            self.declared, StructType.fromJson(json.loads(versions[-1].read_text()))
        )

    def widen(self, incoming_schema: StructType) -> None:
        """Add new columns to the schema. Existing files are unchanged and return null for them."""
        current_schema = self.schema
        merged_schema = merge_schemas(current_schema, incoming_schema)
        if len(merged_schema) > len(current_schema):
            version = len(self._schema_versions()) + 1
            (self._meta("schemas") / f"{version:05d}.json").create(merged_schema.json())

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. A missing table reads as empty.

        A rewrite that was interrupted after staging is read as if it had completed.
        """
        df = self._scan(StoragePath(self.spark, self.path), partitions)
        for staging_dir, replaced in self._unfinished_rewrites():
            is_replaced = F.lit(WHOLE_TABLE in replaced) | self._partition_name().isin(
                replaced
            )
            df = df.filter(~is_replaced).union(
                self._scan(staging_dir / _ROWS_FOLDER, partitions)
            )
        return df

    def stored(self, partitions: Sequence[str] | None = None) -> list[str]:
        """Return the given partitions that exist. By default, check the table as a whole."""
        return _existing_partitions(StoragePath(self.spark, self.path), partitions)

    def partitions(self) -> list[str]:
        """List all existing partitions."""
        return self._partitions_below(StoragePath(self.spark, self.path))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that ``df`` would be written to."""
        partitions_df = (
            df.select(*self.partition_by).distinct().select(self._partition_name())
        )
        return sorted(partition for (partition,) in partitions_df.collect())

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self._write(df, self.path, "append")

    def append_distinct(self, df: DataFrame, key: str) -> None:
        """Deduplicate ``df`` and append it. ``key`` should be a high-cardinality column.

        A single range shuffle on the partition columns and key both colocates duplicates and
        determines the file layout.
        """
        range_cols = *self.partition_by, *self.sort_by, key
        deduplicated_df = (
            conform_to_schema(df, self.schema)
            .repartitionByRange(*range_cols)
            .distinct()
        )
        with small_task_settings(df):
            self._write_arranged(deduplicated_df, self.path, "append")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Not crash-safe, so ``df`` must be recomputable."""
        self._write(df, self.path, "overwrite")

    def replace(
        self,
        df: DataFrame,
        partitions: Sequence[str] = (WHOLE_TABLE,),
        file_number: Column | None = None,
        carried: DataFrame | None = None,
    ) -> None:
        """Replace the given partitions with ``df``, which may itself read from this table.

        The data is fully staged next to the table first. A failure during staging leaves the table
        unchanged; after staging, :meth:`recover` completes the rewrite. Within a partition, rows
        with the same ``file_number`` share a file; by default files are balanced by size.
        ``carried`` holds additional rows read from the table that are still in their original
        input splits. They are copied without a shuffle.
        """
        if not partitions:
            return
        staging_dir = TempFolder(self._meta("rewrites"), "rewrite")
        self._write(df, (staging_dir / _ROWS_FOLDER).path, "append", file_number)
        if carried is not None:
            self._copy(
                conform_to_schema(carried, self.schema).write,
                (staging_dir / _ROWS_FOLDER).path,
                "append",
            )
        if WHOLE_TABLE not in partitions:
            self._refuse_other_partitions(staging_dir / _ROWS_FOLDER, partitions)
        (staging_dir / _READY_MARKER).create(json.dumps(list(partitions)))
        self._publish(staging_dir / _ROWS_FOLDER, partitions)
        staging_dir.remove(_READY_MARKER)
        staging_dir.remove()

    def recover(self) -> ParquetTable:
        """Complete any rewrite interrupted in an earlier run. Call this before writing."""
        for staging_dir, replaced in self._unfinished_rewrites():
            self._publish(staging_dir / _ROWS_FOLDER, replaced)
            (staging_dir / _PUBLISHED_MARKER).create()
        return self

    def _unfinished_rewrites(self) -> list[tuple[StoragePath, list[str]]]:
        return [
            (staging_dir, json.loads((staging_dir / _READY_MARKER).read_text()))
            for staging_dir in self._meta("rewrites").children()
            if (staging_dir / _READY_MARKER).exists()
            and not (staging_dir / _PUBLISHED_MARKER).exists()
        ]

    def _scan(
        self, root: StoragePath, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        schema = self.schema
        paths = [
            escape_glob(join_path(root.path, name))
            for name in _existing_partitions(root, partitions)
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", root.path)
        return reader.parquet(*paths).select(schema.names)

    def _partition_name(self) -> Column:
        segments = [
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name in self.partition_by
        ]
        return F.concat_ws("/", *segments)

    def _partitions_below(self, root: StoragePath) -> list[str]:
        segments = [f"{name}=*" for name in self.partition_by]
        paths = StoragePath(
            self.spark, join_path(escape_glob(root.path), *segments)
        ).matches()
        return ["/".join(path.split("/")[-len(segments) :]) for path in paths]

    def _refuse_other_partitions(
        self, staged_path: StoragePath, partitions: Sequence[str]
    ) -> None:
        """Reject rows outside the target partitions, as they would overwrite other partitions."""
        if unexpected := set(self._partitions_below(staged_path)).difference(
            partitions
        ):
            raise ValueError(
                f"rows belong in partitions that are not replaced: {sorted(unexpected)}"
            )

    def _publish(self, staged_path: StoragePath, partitions: Sequence[str]) -> None:
        if not staged_path.exists():
            raise FileNotFoundError(staged_path.path)
        staged_df = self._scan(staged_path)
        mode = "static" if WHOLE_TABLE in partitions else "dynamic"
        self._copy(
            staged_df.write.option("partitionOverwriteMode", mode),
            self.path,
            "overwrite",
        )
        for stale_partition in self.stored(
            [name for name in partitions if not (staged_path / name).exists()]
        ):
            empty_df = staged_df.drop(*self.partition_by).limit(0)
            empty_df.write.mode("overwrite").parquet(
                join_path(self.path, stale_partition)
            )

    def _copy(self, writer: DataFrameWriter, path: str, mode: str) -> None:
        with default_settings(self.spark, _COPY_SETTINGS):
            writer.parquet(path, mode, list(self.partition_by))

    def _write(
        self, df: DataFrame, path: str, mode: str, file_number: Column | None = None
    ) -> None:
        """Write few files per partition; rebalancing splits skewed partitions across tasks."""
        if file_number is None:
            rebalance_cols = *self.partition_by, *self.sort_by[:1]
            repartitioned_df = conform_to_schema(df, self.schema).hint(
                "rebalance", *rebalance_cols
            )
        else:
            repartitioned_df = conform_to_schema(
                df.repartition(*self.partition_by, file_number), self.schema
            )
        self._write_arranged(repartitioned_df, path, mode)

    def _write_arranged(self, df: DataFrame, path: str, mode: str) -> None:
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        with balanced_write_settings(df):
            df.write.option("partitionOverwriteMode", "static").parquet(
                path, mode, list(self.partition_by)
            )

    def _meta(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}.meta/{name}")

    def _schema_versions(self) -> list[StoragePath]:
        return [
            entry
            for entry in self._meta("schemas").children()
            if entry.path.endswith(".json")
        ]


def _existing_partitions(
    root: StoragePath, partitions: Sequence[str] | None
) -> list[str]:
    requested = [WHOLE_TABLE] if partitions is None else partitions
    return [name for name in requested if (root / name).exists()]
