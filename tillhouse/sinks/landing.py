"""Writers for the raw zone."""

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import Literal

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from tillhouse.frames import create_df_from_values
from tillhouse.functions.dates import day_partition_columns
from tillhouse.operators.payloads import PAGE_RECORDS
from tillhouse.session import parallelism
from tillhouse.sizing import balanced_write_settings
from tillhouse.sources.raw_zone import RawZone
from tillhouse.storage import StoragePath

Layout = Literal["lines", "array"]

# Keeps each part file to about 100 MB.
PART_RECORDS = 400_000
# Dots and underscores are escaped only at the start of a folder or file name.
_KEY_ESCAPES = {
    "%": "%25",
    ":": "%3A",
    "@": "%40",
    r"(?<![^/])\.": "%2E",
    "(?<![^/])_": "%5F",
}


def land_raw(
    records: DataFrame, zone: RawZone, keys: Sequence[int], layout: Layout = "lines"
) -> dict[int, int]:
    """Overwrite the given days with the ``record`` strings, partitioned by ``day_key``.

    Other days are unaffected, and nothing is replaced unless all rows are written successfully. A
    day with no rows gets an empty array, which clears its old data and marks it as landed.
    ``lines`` writes JSON Lines; ``array`` writes each page as one JSON array, for consumers that
    read whole files. Returns the line or page count for each day.
    """
    if layout not in ("lines", "array"):
        raise ValueError(f"unknown layout {layout!r}")
    lines_df = records if layout == "lines" else _pages(records)
    # The sketch is sized to track every day, so its counts are exact.
    counts_expr = F.expr(
        f"approx_top_k(day_key, {len(keys)}, {2 * len(keys) + 8}) AS days"
    )
    observation = Observation()
    writer = _day_writer(lines_df.observe(observation, counts_expr))
    with balanced_write_settings(records):
        writer.option(
            "maxRecordsPerFile", PART_RECORDS if layout == "lines" else 1
        ).text(zone.root)

    counts_by_day = dict.fromkeys(keys, 0) | dict(observation.get["days"])
    if empty_days := [key for key in keys if not counts_by_day[key]]:
        empty_days_df = create_df_from_values(zone.spark, "day_key", empty_days, "long")
        empty_days_df = empty_days_df.repartition(
            min(len(empty_days), parallelism(zone.spark))
        )
        _day_writer(empty_days_df.withColumn("record", F.lit("[]"))).text(zone.root)
    return counts_by_day


def _pages(records: DataFrame) -> DataFrame:
    """Paginate each day's records into JSON arrays without a shuffle.

    Pages never span tasks, so a task retry cannot drop or duplicate records.
    """

    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [col.to_numpy(False).tolist() for col in batch.columns] for batch in batches
        )
        rows = (row for keys, texts in columns for row in zip(keys, texts, strict=True))
        for key, day_rows in groupby(rows, itemgetter(0)):
            texts = map(itemgetter(1), day_rows)
            while chunk := list(islice(texts, PAGE_RECORDS)):
                page = f"[{','.join(filter(None, chunk))}]"
                yield pa.record_batch({"day_key": [key], "record": [page]})

    indexed_df = records.withColumn("number", F.monotonically_increasing_id())
    sorted_df = indexed_df.sortWithinPartitions("day_key", "number").select(
        "day_key", "record"
    )
    return sorted_df.mapInArrow(paginate, "day_key long, record string")


def _day_writer(rows: DataFrame) -> DataFrameWriter:
    partition_cols = day_partition_columns("day_key")
    writer = (
        rows.withColumns(partition_cols)
        .drop("day_key")
        .write.partitionBy(*partition_cols)
    )
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def restore_objects(objects_df: DataFrame, zone: RawZone) -> None:
    """Restore archived raw objects as files for reprocessing, writing from the executors.

    Each object is written to its key's folder as ``<file_id>@<name>``, which preserves ids and
    avoids collisions between duplicate keys. Characters that would hide a file or allow path
    traversal out of the zone are percent-encoded.
    """
    safe_key = F.col("object_key")
    for pattern, escape in _KEY_ESCAPES.items():
        safe_key = F.regexp_replace(safe_key, pattern, escape)
    relative_path = F.regexp_replace(
        safe_key, F.lit(r"(?s)\A(.*/)?"), F.concat(F.lit("$1"), "file_id", F.lit("@"))
    )
    write_text_files(objects_df.select(relative_path.alias("name"), "body"), zone)


def write_text_files(texts: DataFrame, zone: RawZone) -> None:
    """Write each ``body`` to the file given by ``name``, from the executors.

    Each file is written atomically, and task retries are idempotent.
    """
    destination = StoragePath(zone.spark, zone.root)
    destination.make_folder()
    root_uri = destination.arrow_uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(root_uri)
        temp_name = f".draft-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for name, body in zip(
                batch["name"].to_pylist(), batch["body"], strict=True
            ):
                folder, _, basename = f"{root}/{name}".rpartition("/")
                filesystem.create_dir(folder)
                with filesystem.open_output_stream(f"{folder}/{temp_name}") as stream:
                    stream.write(body.as_buffer())
                # Truncate the stale checksum Spark keeps on local disk; an empty one is ignored.
                if (
                    basename.startswith("part-")
                    and filesystem.get_file_info(f"{folder}/.{basename}.crc").is_file
                ):
                    filesystem.open_output_stream(f"{folder}/.{basename}.crc").close()
                filesystem.move(f"{folder}/{temp_name}", f"{root}/{name}")
            yield batch.select(["name"])

    texts.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
