"""Erase customers from the raw and processed zones, retaining their sales in anonymised form."""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs.dimensions import get_history_table
from tillhouse.jobs.process import list_rejected
from tillhouse.operators.joins import lookup, matching, anti_join
from tillhouse.sinks.landing import write_text_files
from tillhouse.sinks.processed_zone import DIMENSIONS_FOLDER, ProcessedZone
from tillhouse.sinks.snapshots import snapshot_json
from tillhouse.sinks.table import ParquetTable
from tillhouse.sources.documents import parse_fields
from tillhouse.sources.raw_zone import RawZone
from tillhouse.storage import StoragePath, ScratchSpace

CUSTOMER_TABLE = "dim_customer"
CUSTOMER_KEY = "customer_id"
# Matches a JSON string (plus its integer value, if it is a key with one), a brace or a bracket.
_JSON_TOKEN = re.compile(
    rb'("(?:[^"\\]|\\.)*+")(?:\s*:\s*(-?\d++)(?![.eE]))?|([{}\[\]])'
)


def erase_customers(
    customers_df: DataFrame, raw_root: str, processed_root: str
) -> DataFrame:
    """Delete the customers from the customer dimension and set their ids to null in all sales.

    Only raw files and month partitions containing these ids are rewritten, and their other data is
    preserved. Each is replaced as a whole, so an interrupted run loses no sales and a rerun
    completes the remaining work.

    Returns the raw files that could not be parsed and may still contain an id. These files are
    also recorded as rejected.
    """
    spark = customers_df.sparkSession
    processed_zone = ProcessedZone(spark, processed_root)
    with ScratchSpace(spark) as scratch:
        erasure_ids_df = scratch.store(
            customers_df.select(CUSTOMER_KEY).dropna().distinct()
        )
        unparsable_df = _erase_in_raw_files(
            erasure_ids_df, RawZone.under(spark, raw_root), scratch
        )
        list_rejected(unparsable_df, processed_zone)
        _erase_in_sales(erasure_ids_df, processed_zone.sales.recover())

        # Update the dimension last, because the customers to erase are often selected from it.
        customer_table = processed_zone.dimension(CUSTOMER_TABLE).recover()
        if (StoragePath(spark, raw_root) / DIMENSIONS_FOLDER / CUSTOMER_TABLE).exists():
            snapshot_json(
                anti_join(customer_table.read(), erasure_ids_df, [CUSTOMER_KEY]),
                raw_root,
                CUSTOMER_TABLE,
            )
        for table in (
            get_history_table(spark, processed_root, CUSTOMER_TABLE).recover(),
            customer_table,
        ):
            if not matching(table.read(), erasure_ids_df, [CUSTOMER_KEY]).isEmpty():
                table.replace(anti_join(table.read(), erasure_ids_df, [CUSTOMER_KEY]))
    return unparsable_df


def _erase_in_sales(erasure_ids_df: DataFrame, sales_table: ParquetTable) -> None:
    if partitions := sales_table.partitions_of(
        sales_table.read().join(erasure_ids_df, CUSTOMER_KEY, "left_semi")
    ):
        flagged_df = lookup(
            sales_table.read(partitions),
            erasure_ids_df.withColumn("is_erased", F.lit(True)),
            CUSTOMER_KEY,
        )
        sales_table.replace(
            flagged_df.withColumn(
                CUSTOMER_KEY, F.when(F.isnull("is_erased"), F.col(CUSTOMER_KEY))
            ),
            partitions,
        )


def _erase_in_raw_files(
    erasure_ids_df: DataFrame, raw_zone: RawZone, scratch: ScratchSpace
) -> DataFrame:
    objects_df = raw_zone.opened(raw_zone.measured(raw_zone.files(""), scratch))
    customer_ids = F.array_distinct(f"records.{CUSTOMER_KEY}").alias("customers")
    file_columns = ["name", "file_id", "object_key", "landed_at", "size_bytes"]
    scanned_df = scratch.store(
        parse_fields(objects_df, CUSTOMER_KEY).select(*file_columns, customer_ids)
    )
    matches_df = scanned_df.select(
        *file_columns, F.explode("customers").alias(CUSTOMER_KEY)
    ).join(erasure_ids_df, CUSTOMER_KEY)
    affected_files_df = matches_df.groupBy("name", "size_bytes").agg(
        F.collect_list(CUSTOMER_KEY).alias("erased")
    )

    def anonymise_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Null matching customer ids at the top level of each record, keeping all other bytes."""
        for file in (file for batch in batches for file in batch.to_pylist()):
            body = file["body"]
            erasure_ids = set(file["erased"])
            chunks = []
            offset = 0
            depth = 0
            # Records are top-level in landed JSON Lines files, otherwise in a possibly nested array.
            record_depth = (
                2 if body.lstrip().startswith(b"[") else 1 if file["is_landed"] else 3
            )
            for token in _JSON_TOKEN.finditer(body):
                field, number, bracket = token.groups()
                if bracket:
                    depth += 1 if bracket in b"{[" else -1
                elif (
                    number
                    and depth == record_depth
                    and len(number) <= 20
                    and int(number) in erasure_ids
                ):
                    if json.loads(field) == CUSTOMER_KEY:
                        chunks += [body[offset : token.start(2)], b"null"]
                        offset = token.end(2)
            yield pa.record_batch(
                {"name": [file["name"]], "body": [b"".join([*chunks, body[offset:]])]}
            )

    contents_df = raw_zone.texts(
        raw_zone.measured(affected_files_df, scratch)
    ).withColumn("body", F.col("body").cast("binary"))
    write_text_files(
        contents_df.mapInArrow(anonymise_files, "name string, body binary"), raw_zone
    )
    return scratch.keep(
        scanned_df.filter(F.isnull("customers")).select(file_columns[1:])
    )
