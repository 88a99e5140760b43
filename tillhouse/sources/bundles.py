"""Read and parse dimension bundles: pages of ``{"tables": [...], "data": {table: [records]}}``.

Each page is a row with ``bundle_id``, ``fetched_at`` and ``body``. Pages with the same
``fetched_at`` belong to one fetch. The ``tables`` list is unreliable and is ignored.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tillhouse.functions.dates import text_to_date
from tillhouse.functions.json_text import (
    STANDARD_JSON_OPTIONS,
    parse_document,
    extract_validated_fields,
    to_wire_schema,
)
from tillhouse.functions.text import percent_encode_name
from tillhouse.operators.dedupe import keep_last
from tillhouse.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DIMENSIONS,
    DOUBLE,
    STRING,
    merge_schemas,
    struct_of,
)
from tillhouse.sources.feed import BUNDLE_RESOURCE, Feed, fetch_bundle
from tillhouse.storage import join_path, materialize

# Columns that sort dimension records in fetch order.
FETCH_ORDER = ("fetched_at", "bundle_id", "position")
# Parquet does not support an empty schema, so tables whose records have no fields get this column.
PLACEHOLDER_COLUMN = "%%"

# Variant types compatible with each inferred Spark type, narrowest first.
_COMPATIBLE_JSON_TYPES = {
    BIGINT: {"BIGINT"},
    DOUBLE: {"BIGINT", "DECIMAL", "DOUBLE"},
    BOOLEAN: {"BOOLEAN"},
}
_JSON_LIKE_STRING_PATTERN = r'[\[,:]\s*+"(?: |\\[nrt])*+(?:[{\[]|\\u00[0257])'

# A DataFrame of pages, a feed, an HTTP(S) URL, or a path to files containing one page each.
BundleSource = DataFrame | Feed | str


def read_pages(spark: SparkSession, bundle: BundleSource) -> DataFrame:
    """Read a bundle's pages. Files under one path form one fetch, ordered by modification time."""
    if isinstance(bundle, DataFrame):
        return bundle
    feed = Feed(bundle) if isinstance(bundle, str) else bundle
    if not feed.is_folder:
        return fetch_bundle(spark, feed)
    path = (
        bundle if isinstance(bundle, str) else join_path(feed.address, BUNDLE_RESOURCE)
    )
    return spark.read.text(path, wholetext=True).select(
        F.unix_micros("_metadata.file_modification_time").alias("bundle_id"),
        F.lit(datetime.now(timezone.utc)).alias("fetched_at"),
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("body"),
    )


def latest_fetch(pages_df: DataFrame) -> DataFrame:
    """Return the pages with the latest ``fetched_at``."""
    return pages_df.filter(
        F.col("fetched_at") == pages_df.agg(F.max("fetched_at")).scalar()
    )


def split_pages(pages_df: DataFrame) -> DataFrame:
    """Explode each page into one row per ``table_name``, with its JSON records in ``texts``.

    Non-object array elements become null to preserve positions. A page with no tables yields one
    row with a null name. ``is_good`` marks pages that are valid JSON with a ``data`` field, and
    ``digest`` is a content hash that identifies duplicate pages.
    """

    def parse_data_as(value_type: DataType) -> Column:
        return parse_document("body", struct_of(data=MapType(STRING, value_type)))[
            "data"
        ]

    # When parsed as text, a string containing JSON is indistinguishable from nested JSON. The few
    # pages with such strings are parsed again as variants, which preserve the difference.
    variants = F.when(
        F.col("body").rlike(_JSON_LIKE_STRING_PATTERN), parse_data_as(VariantType())
    )
    elements = F.try_variant_get(
        F.col("kinds")[F.col("table_name")], "$", "array<variant>"
    )
    texts = F.from_json("array_text", ArrayType(STRING), STANDARD_JSON_OPTIONS)
    object_texts = F.zip_with(
        texts,
        elements,
        lambda text, element: F.when(F.to_json(element).startswith("{"), text),
    )
    return (
        pages_df.withColumns({"data": parse_data_as(STRING), "kinds": variants})
        .withColumns(
            {"digest": F.sha2("body", 256), "size_bytes": F.octet_length("body")}
        )
        .withColumn("is_good", F.isnotnull("data"))
        .select("*", F.explode_outer("data").alias("table_name", "array_text"))
        .withColumn("texts", F.when(F.isnull("kinds"), texts).otherwise(object_texts))
        .drop("body", "data", "kinds", "array_text")
    )


def parse_member_records(
    split_df: DataFrame, schemas: Mapping[str, StructType] = DIMENSIONS
) -> DataFrame:
    """Parse split pages into records with fetch metadata, ``table_name``, ``member_id`` and fields.

    All tables are parsed in one pass into a combined schema. Columns from other tables are null, as
    are missing and mistyped fields. Malformed pages and records without an integer id are dropped.
    """
    merged_schema = merge_schemas(*schemas.values())
    wire_schema = to_wire_schema(merged_schema)
    parsed = F.from_json("text", wire_schema, STANDARD_JSON_OPTIONS)

    def extract_field(name: str, table_names: list[str]) -> Column:
        value = F.when(F.col("table_name").isin(table_names), F.col("record")[name])
        return text_to_date(value) if merged_schema[name].dataType == DATE else value

    id_cols = [
        extract_field(schema.names[0], [name]) for name, schema in schemas.items()
    ]
    attributes = [
        extract_field(name, table_names).alias(name)
        for name in merged_schema.names
        if (
            table_names := [
                table for table, schema in schemas.items() if name in schema.names[1:]
            ]
        )
    ]
    return (
        split_df.filter(F.col("table_name").isin(*schemas))
        .select("*", F.posexplode_outer("texts").alias("position", "text"))
        # The explode blocks pushdown of the id filter, which would parse each record again.
        .withColumn("wire", F.explode(F.array(parsed)))
        .withColumn(
            "record", F.struct(extract_validated_fields(F.col("wire"), wire_schema))
        )
        .select(
            *FETCH_ORDER,
            "table_name",
            F.coalesce(*id_cols).alias("member_id"),
            *attributes,
        )
        .filter(F.col("member_id").isNotNull())
    )


def latest_members_per_fetch(
    split_df: DataFrame, schemas: Mapping[str, StructType] = DIMENSIONS
) -> DataFrame:
    """Return the latest record for each fetch, table and dimension member."""
    keys = ["fetched_at", "table_name", "member_id"]
    return keep_last(parse_member_records(split_df, schemas), keys, FETCH_ORDER)


def select_dimension(
    members_df: DataFrame, name: str, schema: StructType, *extra_cols: str
) -> DataFrame:
    """Select one dimension from the combined member records, using its own column names."""
    id_col, *attributes = schema.names
    return members_df.filter(F.col("table_name") == name).select(
        F.col("member_id").alias(id_col), *attributes, *extra_cols
    )


def parse_dimension_snapshots(pages_df: DataFrame, name: str) -> DataFrame:
    """Parse one dimension's snapshot from each fetch, with ``fetched_at``. Skip other tables."""
    schema = DIMENSIONS[name]
    members_df = latest_members_per_fetch(split_pages(pages_df), {name: schema})
    return select_dimension(members_df, name, schema, "fetched_at")


def parse_undeclared_tables(
    split_df: DataFrame, declared_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Parse tables that have no declared schema, deduplicating pages but keeping duplicate rows.

    Each table gets a column for every field found in its records. Types are inferred from non-null
    values as bigint, double or boolean, falling back to string with non-string values serialized as
    JSON. Names that are invalid or ambiguous in Spark are percent-encoded.
    """
    name_col = F.col("table_name")
    undeclared_df = split_df.filter(
        F.isnotnull("texts") & ~name_col.isin(list(declared_names))
    )
    table_names = sorted(
        table for (table,) in undeclared_df.select(name_col).distinct().collect()
    )
    if not table_names:
        return {}
    fields = F.from_json(
        "text", MapType(STRING, VariantType()), STANDARD_JSON_OPTIONS
    ).alias("fields")
    exploded_df = undeclared_df.dropDuplicates(["digest", "table_name"]).select(
        name_col, F.explode("texts").alias("text")
    )
    records_df = materialize(exploded_df.filter(F.col("text").startswith("{"))).select(
        name_col, fields
    )

    variant_type = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    types_df = (
        records_df.select(name_col, F.explode("fields"))
        .groupBy(name_col, "key")
        .agg(F.collect_set(variant_type))
    )
    column_types: dict[str, dict[str, DataType]] = {table: {} for table in table_names}
    for table, field, observed_types in sorted(types_df.collect()):
        column_types[table][field] = _infer_column_type(set(observed_types) - {"VOID"})
    return {
        table: records_df.filter(name_col == table).select(
            _cast_columns(column_types[table])
        )
        for table in table_names
    }


def _infer_column_type(observed: set[str]) -> DataType:
    candidates = [
        data_type
        for data_type, allowed in _COMPATIBLE_JSON_TYPES.items()
        if observed and observed <= allowed
    ]
    return candidates[0] if candidates else STRING


def _cast_columns(column_types: Mapping[str, DataType]) -> list[Column]:
    name_counts = Counter(field.lower() for field in column_types)
    typed_cols = [
        F.col("fields")
        .getItem(field)
        .cast(data_type)
        .alias(percent_encode_name(field, name_counts[field.lower()] == 1))
        for field, data_type in column_types.items()
    ]
    return typed_cols or [F.lit(None).cast(STRING).alias(PLACEHOLDER_COLUMN)]


def parse_tables(
    split_df: DataFrame, schemas: Mapping[str, StructType] = DIMENSIONS
) -> dict[str, DataFrame]:
    """Parse one fetch's split pages into tables keyed by name. Declared tables share one pass."""
    members_df = (
        materialize(latest_members_per_fetch(split_df, schemas)) if schemas else None
    )
    declared_tables = {
        name: select_dimension(members_df, name, schema)
        for name, schema in schemas.items()
    }
    return declared_tables | parse_undeclared_tables(split_df, schemas)


def read_table_bundle(
    spark: SparkSession,
    bundle: BundleSource,
    schemas: Mapping[str, StructType] = DIMENSIONS,
) -> dict[str, DataFrame]:
    """Read all tables from a bundle's latest fetch, keyed by name."""
    return parse_tables(
        materialize(split_pages(latest_fetch(read_pages(spark, bundle)))), schemas
    )
