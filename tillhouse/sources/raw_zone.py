"""Read sales files from the raw zone.

The ``year=YYYY/month=MM/day=DD/`` partitions contain two kinds of file:

* *landed* part files written by the ingest jobs: ``part-<number>-<write id>.c<number>.txt``. Each
  line holds one JSON record or one page of records, so the files are splittable;
* *delivered* documents from other producers, each a single JSON array that may be malformed. Their
  names must end in ``.json``, so they are never mistaken for landed part files.

A delivered file named ``<id>@<name>`` was restored from an archive and keeps its id and key.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.frames import create_empty_df, union_all
from tillhouse.functions.dates import folder_key_unchecked
from tillhouse.functions.json_text import SPARK_JSON_OPTIONS
from tillhouse.functions.text import percent_decode
from tillhouse.schemas import FACT_SALES, STRING, TIMESTAMP, struct_of
from tillhouse.session import default_settings, parallelism
from tillhouse.sizing import MAX_TASK_BYTES
from tillhouse.sources.documents import (
    explode_records,
    parse_documents,
    parse_raw_records,
)
from tillhouse.sources.files import list_files, look_up_files, with_bodies
from tillhouse.storage import (
    StoragePath,
    ScratchSpace,
    join_path,
    escape_glob,
    materialize_measured,
)

SALES_FOLDER = "fact_sales"
JSON_SUFFIX = ".json"

_PART_FILE_GLOB = "part-[0-9]*-????????-????-????-????-????????????.c[0-9]*.txt"
_PART_FILE_PATTERN = (
    r"(^|/)part-[0-9][^/]*-[^/]{8}(-[^/]{4}){3}-[^/]{12}\.c[0-9][^/]*\.txt\z"
)
_RESTORED_NAME_PATTERN = r"(^|/)(-?[0-9]+)@(?=[^/]*\z)"
_PART_FILE_SCHEMA = struct_of(object_key=STRING, landed_at=TIMESTAMP, body=STRING)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Never skip files because of their age. Ignore missing files, since a later write replaced them.
_STREAM_OPTIONS = {"maxFileAge": "36500d", "ignoreMissingFiles": "true"}


@dataclass(frozen=True)
class FileListing:
    """A materialized file listing with its total size and its landed and delivered file counts."""

    files: DataFrame
    size_bytes: int
    landed: int
    delivered: int


@dataclass(frozen=True)
class RawZone:
    """The root folder of the ``year=`` partitions. Object keys and paths are relative to it.

    A path ending in ``.json`` refers to a single file. Any other path is a folder at any depth,
    and the empty path is the root. Only files under the given path are listed and read.
    """

    spark: SparkSession
    root: str

    @classmethod
    def under(cls, spark: SparkSession, raw_root: str) -> RawZone:
        """Return the sales zone under ``raw_root``, which is separate from dimension snapshots."""
        return cls(spark, join_path(raw_root, SALES_FOLDER))

    def exists(self, path: str) -> bool:
        return bool(self._resolved([path]))

    def files(self, *paths: str) -> DataFrame:
        """List the files under the given paths, using the executors."""
        return list_files(self._location, self._resolved(paths), share_at="day=")

    def stream_files(self, max_files: int | None = None) -> DataFrame:
        """Like :meth:`files`, but stream new files, at most ``max_files`` per micro-batch."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, **_STREAM_OPTIONS
        )
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        root_depth = len(list(filter(None, self._location.uri.split("/"))))
        relative_path = F.regexp_replace(
            "_metadata.file_path", rf"^(?:[^/]+/+){{{root_depth}}}", ""
        )
        return reader.load(
            escape_glob(self.root), "binaryFile", _BINARY_FILE_SCHEMA
        ).select(
            percent_decode(relative_path).alias("name"),
            F.col("modificationTime").alias("landed_at"),
            F.col("length").alias("size_bytes"),
        )

    def measured(
        self, files_df: DataFrame, scratch: ScratchSpace | None = None
    ) -> FileListing:
        """Materialize a listing with its size and counts, so task retries see the same files."""
        store = scratch.store_measured if scratch else materialize_measured
        file_counts = F.count_if(_is_part_file()), F.count_if(~_is_part_file())
        return FileListing(*store(files_df, F.sum("size_bytes"), *file_counts))

    def texts(self, listing: FileListing) -> DataFrame:
        """Read each listed file's unmodified ``body`` and add an ``is_landed`` flag."""
        return self._texts(listing.files, listing, F.lit(True))

    def opened(self, listing: FileListing) -> DataFrame:
        """Read the listed files as raw objects, converting part file bodies to JSON arrays."""
        return _to_raw_objects(self.texts(listing))

    def objects(self, *paths: str, unfinished: bool = False) -> DataFrame:
        """Read files under the paths via :meth:`opened`. ``unfinished`` adds incomplete uploads."""
        files_df = self.files(*paths).filter(
            _is_part_file() | _is_json_file() | F.lit(unfinished)
        )
        return self.opened(self.measured(files_df))

    def delivered(self, listing: FileListing) -> DataFrame:
        """Read the delivered files as raw objects.

        Incomplete uploads get a null body so that parsing rejects them.
        """
        files_df = listing.files.filter(~_is_part_file())
        objects_df = _to_raw_objects(
            self._texts(files_df, listing, _is_json_file())
        ).drop("name", "is_landed")
        return (
            objects_df
            if listing.delivered
            else create_empty_df(self.spark, objects_df.schema)
        )

    def named(self, keys_df: DataFrame) -> DataFrame:
        """Read the files currently stored at the given ``object_key`` values as raw objects."""
        files_df = look_up_files(
            self._location, keys_df.select(F.col("object_key").alias("name"))
        )
        return _to_raw_objects(
            with_bodies(files_df, self._location, _is_json_file())
        ).drop("name")

    def blank_files(self) -> DataFrame:
        """Return the zero-byte files as raw objects."""
        empty_files_df = (
            self.files("").filter("size_bytes = 0").withColumn("body", F.lit(""))
        )
        return _to_raw_objects(empty_files_df).withColumn("size_bytes", F.lit(0))

    def landed_lines(self, *paths: str, schema: StructType = FACT_SALES) -> DataFrame:
        """Parse each line of the landed files as a document, with its partition's ``day_key``.

        All part files of a landed day share one ``file_id``, however many tasks wrote them.
        """
        return parse_documents(self._lines(paths), schema, SPARK_JSON_OPTIONS)

    def landed(self, *paths: str, schema: StructType = FACT_SALES) -> DataFrame:
        """Read records from trusted landed files. A malformed line fails the read."""
        parse_error = F.raise_error(
            F.concat(F.lit("a landed line is damaged in "), "object_key")
        )
        lines_df = self.landed_lines(*paths, schema=schema)
        records_df = explode_records(
            lines_df.withColumn("records", F.coalesce("records", parse_error))
        )
        return records_df.select(*schema.names, "day_key", "file_id", "landed_at")

    def landed_days(
        self, day_keys: Sequence[int], schema: StructType = FACT_SALES
    ) -> DataFrame:
        """Read the :meth:`landed` records for the given day keys."""
        return self.landed(*get_partition_folders(day_keys), schema=schema)

    def landings_opened_by(
        self, listing: FileListing, schema: StructType
    ) -> DataFrame | None:
        """Return all :meth:`landed_lines` for each day whose first part file is in the listing.

        This assigns each landed day to exactly one batch, even if its part files span several.
        Returns None if the listing contains no part files.
        """
        if not listing.landed:
            return None
        parts_df = listing.files.filter(_is_part_file()).select(
            F.col("name").alias("object_key")
        )
        folders_df = parts_df.select(F.substring_index("object_key", "/", 3)).distinct()
        lines_df = self._lines([folder for (folder,) in folders_df.collect()])
        first_parts_df = lines_df.groupBy("file_id").agg(
            F.min("object_key").alias("object_key")
        )
        # Small enough to broadcast: there is at most one landing per calendar day.
        landings_df = F.broadcast(
            first_parts_df.join(parts_df, "object_key", "left_semi")
        )
        return parse_documents(
            lines_df.join(landings_df, "file_id", "left_semi"),
            schema,
            SPARK_JSON_OPTIONS,
        )

    @property
    def _location(self) -> StoragePath:
        return StoragePath(self.spark, self.root)

    def _resolved(self, paths: Sequence[str]) -> list[str]:
        """Resolve paths to existing files and folders, including id-prefixed restored files."""
        resolved_paths = []
        for path in (path.strip("/") for path in paths):
            folder, separator, name = path.rpartition("/")
            if name.endswith(JSON_SUFFIX):
                parent = escape_glob(join_path(self.root, folder))
                pattern = f"{parent}/{{,*[0-9]@}}{escape_glob(name)}"
                matches = StoragePath(self.spark, pattern).matches()
                resolved_paths += [
                    folder + separator + match.rpartition("/")[2] for match in matches
                ]
            elif (self._location / path).exists():
                resolved_paths.append(path)
        return resolved_paths

    def _texts(
        self, files_df: DataFrame, listing: FileListing, should_read: Column
    ) -> DataFrame:
        num_tasks = max(parallelism(self.spark), listing.size_bytes // MAX_TASK_BYTES)
        repartitioned_df = files_df.repartition(
            max(min(num_tasks, listing.landed + listing.delivered), 1)
        )
        return with_bodies(repartitioned_df, self._location, should_read).withColumn(
            "is_landed", _is_part_file()
        )

    def _lines(self, paths: Sequence[str]) -> DataFrame:
        input_paths = [
            escape_glob(join_path(self.root, path)) for path in self._resolved(paths)
        ]
        lines_df = create_empty_df(self.spark, _PART_FILE_SCHEMA)
        if input_paths:
            discovery_config = {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism(
                    self.spark
                )
            }
            with default_settings(self.spark, discovery_config):
                text_df = self.spark.read.text(
                    input_paths,
                    recursiveFileLookup=True,
                    pathGlobFilter=_PART_FILE_GLOB,
                )
            line = F.col("value")
            lines_df = text_df.select(
                F.substring_index("_metadata.file_path", "/", -4),
                "_metadata.file_modification_time",
                F.when(line.startswith("["), line).otherwise(
                    F.concat(F.lit("["), line, F.lit("]"))
                ),
            ).toDF(*_PART_FILE_SCHEMA.names)
        # This runs for every record, so avoid regular expressions when parsing the path.
        write_id = F.substring_index(F.substring_index("object_key", "-", -2), ".", 1)
        file_id = F.xxhash64(F.substring_index("object_key", "/", 3), write_id)
        return lines_df.withColumns(
            {"day_key": folder_key_unchecked("object_key"), "file_id": file_id}
        )


def read_raw(
    spark: SparkSession, input_path: str, schema: StructType = FACT_SALES
) -> DataFrame:
    """Read records from a single raw file, or recursively from all valid files under a folder."""
    root, path = split_input_path(input_path)
    zone = RawZone(spark, root)
    listing = zone.measured(zone.files(path))
    landed_dfs = [zone.landed(path, schema=schema)] if listing.landed else []
    return union_all(
        [parse_raw_records(zone.delivered(listing), schema), *landed_dfs]
    ).select(schema.names)


def split_input_path(input_path: str) -> tuple[str, str]:
    """Split a full file or folder path into the zone root and the path relative to it."""
    root, separator, remainder = input_path.rpartition("/year=")
    if separator:
        return root, f"year={remainder}"
    if input_path.endswith(JSON_SUFFIX):
        root, _, name = input_path.rpartition("/")
        return root or ".", name
    return input_path, ""


def get_day_folder(day_key: int) -> str:
    """Return the zero-padded partition folder for a day key."""
    return f"year={day_key // 10_000:04d}/month={day_key // 100 % 100:02d}/day={day_key % 100:02d}"


def get_partition_folders(day_keys: Sequence[int]) -> list[str]:
    """Return partition folders for the day keys, using the month folder for complete months."""
    folders = []
    for month_key, days in groupby(sorted(day_keys), lambda key: key // 100):
        days = [get_day_folder(key) for key in days]
        is_complete = len(days) == monthrange(*divmod(month_key, 100))[1]
        folders += [days[0].rpartition("/")[0]] if is_complete else days
    return folders


def _is_part_file() -> Column:
    return F.col("name").rlike(_PART_FILE_PATTERN)


def _is_json_file() -> Column:
    return F.col("name").endswith(JSON_SUFFIX)


def _to_raw_objects(contents_df: DataFrame) -> DataFrame:
    name, body = F.col("name"), F.col("body")
    restored_id = F.regexp_extract(name, _RESTORED_NAME_PATTERN, 2).try_cast("long")
    restored_key = percent_decode(F.regexp_replace(name, _RESTORED_NAME_PATTERN, "$1"))
    joined_lines = F.replace(F.btrim(body, F.lit("\n")), F.lit("\n"), F.lit(","))
    array_body = F.when(
        _is_part_file() & body.startswith("{"),
        F.concat(F.lit("["), joined_lines, F.lit("]")),
    )
    return contents_df.select(
        F.coalesce(restored_id, F.xxhash64(name, "landed_at")).alias("file_id"),
        F.when(restored_id.isNotNull(), restored_key)
        .otherwise(name)
        .alias("object_key"),
        "landed_at",
        array_body.otherwise(body).alias("body"),
        _is_part_file().alias("is_landed"),
        name,
    )
