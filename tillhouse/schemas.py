"""Schema definitions for the star schema tables and their raw inputs."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named columns."""
    return StructType([schema[name] for name in names])


def merge_schemas(*schemas: StructType) -> StructType:
    """Merge schemas by column name; the first occurrence determines position and type."""
    field_types: dict[str, DataType] = {}
    for schema in schemas:
        for field in schema:
            field_types.setdefault(field.name, field.dataType)
    return struct_of(**field_types)


FACT_SALES = struct_of(
    sale_id=BIGINT,
    order_id=BIGINT,
    date_id=BIGINT,
    product_id=BIGINT,
    customer_id=BIGINT,
    store_id=BIGINT,
    quantity=BIGINT,
    unit_price=DOUBLE,
    discount=DOUBLE,
    total_amount=DOUBLE,
    payment_method=STRING,
    device_type=STRING,
)
DIM_DATE = struct_of(
    date_id=BIGINT,
    full_date=DATE,
    day=BIGINT,
    month=BIGINT,
    year=BIGINT,
    quarter=BIGINT,
    day_of_week=BIGINT,
    is_weekend=BOOLEAN,
)
DIM_PRODUCT = struct_of(
    product_id=BIGINT,
    product_name=STRING,
    category=STRING,
    subcategory=STRING,
    brand=STRING,
    unit_cost=DOUBLE,
)
DIM_STORE = struct_of(
    store_id=BIGINT, store_name=STRING, city=STRING, state=STRING, country=STRING
)
DIM_CUSTOMER = struct_of(customer_id=BIGINT, country=STRING, language=STRING)

# Listed in bundle order. Each dimension's primary key is its first column.
DIMENSIONS = {
    "dim_date": DIM_DATE,
    "dim_product": DIM_PRODUCT,
    "dim_store": DIM_STORE,
    "dim_customer": DIM_CUSTOMER,
}
STAR_TABLES = {"fact_sales": FACT_SALES, **DIMENSIONS}

RAW_FILES = struct_of(
    file_id=BIGINT, object_key=STRING, landed_at=TIMESTAMP, body=STRING
)
FILE_EVENTS = struct_of(
    event_id=BIGINT, event_time=TIMESTAMP, bucket_name=STRING, object_key=STRING
)
DIMENSION_BUNDLES = struct_of(bundle_id=BIGINT, fetched_at=TIMESTAMP, body=STRING)
EXPORT_LINES = struct_of(line_id=BIGINT, file_name=STRING, line_text=STRING)

TABLES = {
    **STAR_TABLES,
    "raw_files": RAW_FILES,
    "file_events": FILE_EVENTS,
    "dimension_bundles": DIMENSION_BUNDLES,
    "export_lines": EXPORT_LINES,
}

# Sales with the date key replaced by a date and the two partition columns.
DATED_SALES = merge_schemas(
    select_fields(FACT_SALES, (name for name in FACT_SALES.names if name != "date_id")),
    struct_of(date=DATE, year=INT, month=INT),
)

# The stored fact table. ``invalid_date_id`` preserves invalid date keys, so cleaning is lossless.
# ``landed_at``, ``file_id`` and ``position`` record each row's lineage back to the raw zone.
PROCESSED_SALES = merge_schemas(
    DATED_SALES,
    struct_of(
        processed_timestamp=TIMESTAMP,
        file_id=BIGINT,
        invalid_date_id=BIGINT,
        landed_at=TIMESTAMP,
        position=INT,
    ),
)
# Optional fact table column that stores undeclared, non-null feed fields as one JSON object.
OTHER_FIELDS = "other_fields"
