"""Serialize rows into the JSON arrays and dimension bundles served by the feed."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import union_tables, union_all
from tillhouse.functions.columns import integer_divide
from tillhouse.functions.json_text import (
    KEEP_NULLS_OPTIONS,
    to_json_safe_struct,
    record_to_json,
)
from tillhouse.operators.running import with_running_aggregates
from tillhouse.schemas import select_fields

PAGE_RECORDS = 10_000


def to_json_records(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str] = ("sale_id",),
    page_records: int | None = PAGE_RECORDS,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Serialize each group as single-line JSON arrays (``payload``) with a ``records`` count.

    Groups are sorted and split into numbered pages of at most ``page_records``, so they can be any
    size. With ``page_records=None`` there is no ``page`` column and each group becomes a single
    string, which Spark limits to 2 GB. Objects contain ``fields``, by default all columns.
    Duplicate rows are shuffled as one row with a count.
    """
    record = to_json_safe_struct(select_fields(df.schema, fields or df.columns)).alias(
        "record"
    )
    record_counts = df.groupBy(df.columns).agg(F.count("*").alias("copies"))
    record_counts = record_counts.select(*group_by, *order_by, record, "copies")
    if page_records is not None:
        record_counts = _assign_pages(
            record_counts, group_by, [*order_by, "record"], page_records
        )
        group_by = [*group_by, "page"]
    entries = F.sort_array(F.collect_list(F.struct(*order_by, "record", "copies")))
    return record_counts.groupBy(*group_by).agg(
        F.sum("copies").alias("records"), _json_array(entries).alias("payload")
    )


def _assign_pages(
    record_counts: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    page_records: int,
) -> DataFrame:
    """Assign each record a ``page``, splitting its ``copies`` count across page boundaries."""
    start = F.col("copies_before")
    end = start + F.col("copies")
    pages = F.sequence(
        integer_divide(start, page_records), integer_divide(end - 1, page_records)
    )
    page_start = F.col("page") * page_records
    return (
        with_running_aggregates(record_counts, group_by, order_by, sums=["copies"])
        .withColumn("page", F.explode(pages))
        .withColumn(
            "copies",
            F.least(end, page_start + page_records) - F.greatest(start, page_start),
        )
    )


def _json_array(entries: Column) -> Column:
    expanded = F.transform(
        entries, lambda x: F.array_repeat(x.record, x.copies.cast("int"))
    )
    return F.to_json(F.flatten(expanded), KEEP_NULLS_OPTIONS)


def bundle_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Serialize every row as a JSON ``record``, tagged with its table's name and position."""
    return union_tables(
        {
            name: table.select(
                F.col(table.columns[0]).alias("member_id"),
                F.lit(position).alias("table_position"),
                record_to_json(table.schema).alias("record"),
            )
            for position, (name, table) in enumerate(tables.items(), start=1)
        }
    )


def bundle_pages(
    tables: Mapping[str, DataFrame], page_records: int = PAGE_RECORDS
) -> DataFrame:
    """Paginate the tables into bundles (``tables``, ``data``) of about ``page_records`` records.

    Each record is assigned to exactly one page by a hash of its table name and ID.
    """
    records = union_all(
        table.select(
            F.xxhash64(F.lit(name), table.columns[0]).alias("hash"),
            to_json_safe_struct(table.schema).alias(name),
        )
        for name, table in tables.items()
    )
    num_pages = max(math.ceil(records.count() / page_records), 1)
    return (
        records.groupBy(F.pmod("hash", F.lit(num_pages)))
        .agg(
            F.struct([F.collect_list(name).alias(name) for name in tables]).alias(
                "data"
            )
        )
        .select(F.lit(list(tables)).alias("tables"), "data")
    )
