"""List and read whole files on the executors, so no single process holds the full listing.

A file listing has a ``name`` column relative to a root folder, plus ``landed_at`` and
``size_bytes`` where known. Unlike Spark's readers, these functions include zero-byte files.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import create_df_from_values
from tillhouse.session import parallelism
from tillhouse.storage import StoragePath

BODY_BATCH_BYTES = 16 << 20
ENTRY_BATCH_ROWS = 10_000

_ENTRY_COLUMNS = "name string, millis long, size_bytes long"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"name": pa.string(), "millis": pa.int64(), "size_bytes": pa.int64()}
)
_HIDDEN_PATH_PATTERN = r"(^|/)[._]"


def list_files(root: StoragePath, paths: Sequence[str], share_at: str) -> DataFrame:
    """Recursively list the non-hidden files at or under the given paths.

    A single task descends to the folders prefixed with ``share_at``, which are listed in parallel.
    """
    paths_df = create_df_from_values(root.spark, "name", paths, "string")
    folders_df = _walk(paths_df, root, stop_at=(share_at,))
    return _with_landed_at(
        _walk(folders_df.repartition(parallelism(root.spark)), root, stop_at=())
    )


def look_up_files(root: StoragePath, names_df: DataFrame) -> DataFrame:
    """Look up non-hidden files by name, without listing folders or traversing above the root."""
    visible_df = names_df.select("name").filter(
        ~F.col("name").rlike(rf"{_HIDDEN_PATH_PATTERN}|\x00")
    )
    entries_df = _walk(
        visible_df.repartition(parallelism(root.spark)), root, stop_at=("",)
    )
    return _with_landed_at(entries_df.filter("size_bytes IS NOT NULL"))


def with_bodies(
    files_df: DataFrame, root: StoragePath, should_read: Column
) -> DataFrame:
    """Add each file's text as ``body`` where ``should_read`` is true, and null otherwise.

    Files that no longer exist when read are dropped.
    """
    root_uri = root.arrow_uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            indices, bodies, buffered_bytes = [], [], 0
            for index, name in enumerate(batch["to_open"].to_pylist()):
                try:
                    if name is not None:
                        with filesystem.open_input_stream(
                            f"{root_path}/{name}", None
                        ) as stream:
                            buffered_bytes += len(body := stream.read())
                    indices.append(index)
                    bodies.append(name and body)
                except FileNotFoundError:
                    pass
                if buffered_bytes >= BODY_BATCH_BYTES or index == len(batch) - 1:
                    output_batch = batch.drop_columns("to_open").take(
                        pa.array(indices, pa.int64())
                    )
                    yield output_batch.append_column(
                        "body", pa.array(bodies, pa.binary())
                    )
                    indices, bodies, buffered_bytes = [], [], 0

    schema = files_df.withColumn("body", F.lit(None).cast("binary")).schema.toNullable()
    contents_df = files_df.withColumn(
        "to_open", F.when(should_read, F.col("name"))
    ).mapInArrow(read_partition, schema)
    return contents_df.withColumn("body", F.col("body").cast("string"))


def _walk(
    entries_df: DataFrame, root: StoragePath, stop_at: tuple[str, ...]
) -> DataFrame:
    """Recursively expand folders. Those with a ``stop_at`` prefix are kept, with a null size."""
    root_uri = root.arrow_uri

    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            paths = [
                f"{root_path}/{name}".rstrip("/") for name in batch["name"].to_pylist()
            ]
            stack, rows = filesystem.get_file_info(paths), []
            while stack:
                entry = stack.pop()
                name = entry.path[len(root_path) + 1 :]
                if entry.is_file:
                    mtime_ms = entry.mtime_ns // 1_000_000
                    rows.append(
                        {"name": name, "millis": mtime_ms, "size_bytes": entry.size}
                    )
                elif entry.type == fs.FileType.Directory and entry.base_name.startswith(
                    stop_at
                ):
                    rows.append({"name": name})
                elif entry.type == fs.FileType.Directory:
                    children = filesystem.get_file_info(
                        fs.FileSelector(entry.path, allow_not_found=True)
                    )
                    stack += [
                        child
                        for child in children
                        if not child.base_name.startswith((".", "_"))
                    ]
                if len(rows) >= ENTRY_BATCH_ROWS or not stack:
                    yield pa.RecordBatch.from_pylist(rows, _ENTRY_ARROW_SCHEMA)
                    rows = []

    return entries_df.mapInArrow(walk_partition, _ENTRY_COLUMNS)


def _with_landed_at(entries_df: DataFrame) -> DataFrame:
    return entries_df.select(
        "name", F.timestamp_millis("millis").alias("landed_at"), "size_bytes"
    )
