"""Parse sales documents: JSON arrays of records, either bare or wrapped as ``{"array": [...]}``.

The input is a DataFrame of raw objects with ``file_id``, ``object_key``, ``landed_at`` and
``body`` columns, read either from raw zone files or from an archive table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tillhouse.functions.columns import ColumnOrName, as_column, evaluate_once
from tillhouse.functions.json_text import (
    STANDARD_JSON_OPTIONS,
    parse_document,
    extract_validated_fields,
    to_wire_schema,
)
from tillhouse.operators.dedupe import keep_first, keep_last
from tillhouse.schemas import FACT_SALES, OTHER_FIELDS, STRING, select_fields, struct_of

WRAPPER_KEY = "array"
# Sort columns that order records by arrival in the raw zone.
LANDING_ORDER = ("landed_at", "file_id", "position")


def read_json_records(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read trusted JSON Lines or single-line arrays, failing on malformed input.

    Use ``multi_line`` only for pretty-printed arrays: it reads just one record per JSON Lines file.
    """
    return spark.read.json(path, schema=schema, multiLine=multi_line, mode="FAILFAST")


def is_wrapped(body: ColumnOrName) -> Column:
    return as_column(body).rlike(r"\A[ \t\r\n]*+\{")


def parse_document_elements(
    body: ColumnOrName,
    element_type: DataType,
    wrapper_key: str = WRAPPER_KEY,
    dialect: dict = STANDARD_JSON_OPTIONS,
) -> Column:
    """Parse a document's elements, returning null unless it is a complete array of objects."""
    array_type = ArrayType(element_type)
    unwrapped = parse_document(body, struct_of(**{wrapper_key: array_type}), dialect)[
        wrapper_key
    ]
    return evaluate_once(
        F.when(is_wrapped(body), unwrapped).otherwise(
            parse_document(body, array_type, dialect)
        ),
        lambda elements: F.when(~F.exists(elements, F.isnull), elements),
    )


def parse_documents(
    objects_df: DataFrame,
    schema: StructType = FACT_SALES,
    dialect: dict = STANDARD_JSON_OPTIONS,
) -> DataFrame:
    """Replace ``body`` with ``size_bytes``, ``wrapped`` and the parsed ``records``.

    A truncated or wrongly structured body is rejected entirely and gets null ``records``. In a
    valid body, missing and mistyped fields become null. Undeclared fields are dropped unless the
    schema has an ``other_fields`` column to hold them. String fields remain variants until the
    records are exploded into rows, where generated code validates them much faster.
    """
    declared_fields = [name for name in schema.names if name != OTHER_FIELDS]
    records = parse_document_elements(
        "body", to_wire_schema(select_fields(schema, declared_fields)), dialect=dialect
    )

    def add_other_fields(record: Column, fields: Column) -> Column:
        other_fields = F.map_filter(
            fields,
            lambda name, value: ~name.isin(declared_fields)
            & (F.schema_of_variant(value) != "VOID"),
        )
        return record.withField(
            OTHER_FIELDS, F.nullif(F.to_json(other_fields), F.lit("{}"))
        )

    if OTHER_FIELDS in schema.names:
        all_fields = parse_document_elements(
            "body", MapType(STRING, VariantType()), dialect=dialect
        )
        records = F.zip_with(records, all_fields, add_other_fields)
    return objects_df.withColumns(
        {
            "size_bytes": F.octet_length("body").cast("long"),
            "wrapped": is_wrapped("body"),
            "records": records,
        }
    ).drop("body")


def parse_fields(objects_df: DataFrame, *field_names: str) -> DataFrame:
    """Run :func:`parse_documents` on a subset of the fact columns to reduce parsing cost."""
    return parse_documents(objects_df, select_fields(FACT_SALES, field_names))


def is_rejected() -> Column:
    return F.col("records").isNull()


def get_record_count() -> Column:
    """Return the number of records in a parsed document, or 0 if it was rejected."""
    return F.coalesce(F.array_size("records"), F.lit(0)).cast("long")


def explode_records(documents_df: DataFrame) -> DataFrame:
    """Return one row per record, with its source metadata and zero-based ``position``."""
    # A non-outer explode would make the optimizer add filters that each re-parse the body.
    exploded_df = documents_df.select(
        "*", F.posexplode_outer("records").alias("position", "record")
    )
    return _flatten_records(exploded_df)


def deduplicate_within_documents(
    documents_df: DataFrame, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Keep the first record per document and key, ordered by sale id (nulls last), then position.

    Each document is a single row, so its records are sorted within the array without a shuffle.
    """
    record_type = documents_df.schema["records"].dataType.elementType

    def build_sort_key(record: Column, position: Column) -> Column:
        key = F.struct(
            extract_validated_fields(record, select_fields(record_type, keys))
        )
        return F.struct(
            key.alias("key"),
            record.sale_id.isNull(),
            record.sale_id,
            position.alias("position"),
        )

    def keep_first_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: ~entry.key.eqNullSafe(
                F.get(sorted_entries, index - 1).key
            ),
        )

    positions = evaluate_once(
        F.sort_array(F.transform("records", build_sort_key)), keep_first_per_key
    ).position
    deduplicated = F.transform(
        positions, lambda position: F.struct(position, F.get("records", position))
    )
    return _flatten_records(
        documents_df.select(
            "*", F.inline_outer(deduplicated).alias("position", "record")
        )
    )


def _flatten_records(exploded_df: DataFrame) -> DataFrame:
    fields = extract_validated_fields(
        F.col("record"), exploded_df.schema["record"].dataType
    )
    records = exploded_df.filter(F.isnotnull("position")).select("*", *fields)
    return records.drop("object_key", "size_bytes", "records", "record")


def parse_raw_records(
    objects_df: DataFrame, schema: StructType = FACT_SALES
) -> DataFrame:
    """Return the records of all valid documents, with their source metadata."""
    return explode_records(parse_documents(objects_df, schema))


def get_earliest_sale_versions(records: DataFrame) -> DataFrame:
    """Return the earliest landed version of each sale, skipping records without a sale id."""
    return keep_first(
        records.filter(F.col("sale_id").isNotNull()), ["sale_id"], LANDING_ORDER
    )


def last_landed(records: DataFrame) -> DataFrame:
    """Return the latest landed version of each sale, skipping records without a sale id."""
    return keep_last(
        records.filter(F.col("sale_id").isNotNull()), ["sale_id"], LANDING_ORDER
    )
