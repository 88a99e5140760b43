"""Paths on the cluster's file system, and durable scratch space for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import default_settings

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
MATERIALIZE_CONFIG = {
    # A materialized step is never recomputed, so its shuffle files can be deleted once it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def join_path(root: str, *parts: str) -> str:
    """Join path segments with single slashes, skipping empty segments."""
    return "/".join(
        [root.rstrip("/"), *filter(None, (part.strip("/") for part in parts))]
    )


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as a glob pattern."""
    return (
        re.sub(r"([\\*?\[\]{},])", r"\\\1", path)
        if re.search(r"[\\*?\[\]{}]", path)
        else path
    )


class StoragePath:
    """A path on any Hadoop-compatible file system. Intended for markers and listings, not data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, join_path(self.path, name))

    @property
    def absolute(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._handle).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._handle).toUri().toString()

    @property
    def arrow_uri(self) -> str:
        """The URI for PyArrow to use on executors, with any mount points resolved."""
        resolved_path = (
            self._files.resolvePath(self._handle) if self.exists() else self._handle
        )
        return re.sub(
            r"^s3a:", "s3:", StoragePath(self.spark, resolved_path.toString()).uri
        )

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            entry.getPath().toString()
            for entry in self._files.globStatus(self._handle) or []
        ]

    def children(self) -> list[StoragePath]:
        """Return the folder's entries sorted by name, or an empty list if it does not exist."""
        if not self.exists():
            return []
        names = sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._handle)
        )
        return [self / name for name in names]

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._handle.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._handle):
            raise OSError(f"could not create {self.path}")


class TempFolder(StoragePath):
    """A uniquely named temporary folder. Only these can be deleted, and only by their creator."""

    def __init__(self, parent: StoragePath, label: str):
        super().__init__(
            parent.spark, join_path(parent.path, f"{label}-{uuid.uuid4().hex}")
        )

    def remove(self, name: str = "") -> None:
        """Delete the named entry, or the folder itself if no name is given."""
        self._files.delete((self / name)._handle, True)

    def remove_at_exit(self) -> None:
        """Create the folder now and delete it when the application exits."""
        self.make_folder()
        self._files.deleteOnExit(self._handle)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose tasks all run on this machine, may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str = "work") -> str:
    """Create an empty subfolder of the shared folder that is deleted when the application exits."""
    folder = TempFolder(
        StoragePath(spark, get_shared_folder(spark)), f"tillhouse-{label}"
    )
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also gives the
    optimizer accurate size statistics and allows column pruning downstream.
    """
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession, "step"), rows.sparkSession
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, also counting the rows in the same pass."""
    return materialize_measured(rows, F.count("*"))


def materialize_measured(
    rows: DataFrame,
    *totals: Column,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple:
    """Return the materialized rows and integer aggregates from the same pass (0 if no rows)."""
    observation = Observation()
    metrics = [total.alias(f"total_{index}") for index, total in enumerate(totals)]
    materialized_df = store(rows.observe(observation, *metrics))
    return materialized_df, *(value or 0 for value in observation.get.values())


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit so long-running jobs leak no files.

    The staged copy is read with ``spark``, which defaults to the DataFrame's own session.
    """
    spark = spark or rows.sparkSession
    folder = TempFolder(StoragePath(spark, get_shared_folder(spark)), "tillhouse-stage")
    try:
        yield _write_and_reload(rows, folder.path, spark)
    finally:
        folder.remove()


class ScratchSpace:
    """Context manager that keeps intermediate tables in the shared folder until it exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TempFolder(
            StoragePath(spark, get_shared_folder(spark)), "tillhouse-scratch"
        )
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame to this scratch space and read it back, like :func:`materialize`."""
        name = uuid.uuid4().hex
        with default_settings(self._spark, MATERIALIZE_CONFIG):
            materialized_df = _write_and_reload(
                rows, (self._folder / name).path, self._spark
            )
        self._names[materialized_df] = name
        return materialized_df

    def store_measured(self, rows: DataFrame, *totals: Column) -> tuple:
        """Like :func:`materialize_measured`, but the table is deleted on context exit."""
        return materialize_measured(rows, *totals, store=self.store)

    def release(self, materialized_df: DataFrame) -> None:
        """Delete a materialized table before the context exits."""
        self._folder.remove(self._names.pop(materialized_df))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a result that outlives this context and lasts until the application exits."""
        with default_settings(self._spark, MATERIALIZE_CONFIG):
            return materialize(rows)


def _write_and_reload(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost blocks are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
