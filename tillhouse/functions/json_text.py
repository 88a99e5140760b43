"""Strict JSON parsing and lossless serialisation.

By default, ``from_json`` ignores trailing content after the first value and coerces numbers,
booleans and objects to strings for a string column. These expressions guard against both.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from tillhouse.functions.columns import ColumnOrName, evaluate_once
from tillhouse.functions.money import finite_or_null
from tillhouse.schemas import DATE, DOUBLE, STRING, struct_of

STANDARD_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Spark writes NaN and infinity as strings, which only Spark parses back into numbers.
SPARK_JSON_OPTIONS = {**STANDARD_JSON_OPTIONS, "allowNonNumericNumbers": "true"}
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def parse_document(
    text: ColumnOrName, data_type: DataType, options: dict = STANDARD_JSON_OPTIONS
) -> Column:
    """Parse one JSON value, returning null if the text is blank, truncated or has trailing content.

    The text is wrapped as the first of two array elements to force the parser to consume all of it.
    """
    wrapped_json = F.concat(F.lit("["), text, F.lit(",null]"))
    return evaluate_once(
        F.from_json(wrapped_json, ArrayType(data_type), options),
        lambda values: F.when(F.size(values) == 2, F.get(values, 0)),
    )


def to_wire_schema(schema: StructType) -> StructType:
    """Build the parsing schema, using variants for strings and dates to keep their JSON type."""
    return struct_of(
        **{
            field.name: (
                VariantType() if field.dataType in (STRING, DATE) else field.dataType
            )
            for field in schema
        }
    )


def extract_validated_fields(record: Column, wire_schema: StructType) -> list[Column]:
    """Extract the fields of a record parsed with a schema from :func:`to_wire_schema`.

    Variant fields become null unless they contain a JSON string.
    """

    def extract_field(field: StructField) -> Column:
        value = record[field.name]
        if field.dataType != VariantType():
            return value
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))

    return [extract_field(field).alias(field.name) for field in wire_schema]


def to_json_safe_struct(schema: StructType) -> Column:
    """Build a struct of the schema's columns, nulling NaN and infinity, which are invalid JSON."""
    return F.struct(
        [
            (
                finite_or_null(field.name).alias(field.name)
                if field.dataType == DOUBLE
                else field.name
            )
            for field in schema
        ]
    )


def record_to_json(schema: StructType) -> Column:
    """Serialise the schema's columns as a JSON object, including null fields."""
    return F.to_json(to_json_safe_struct(schema), KEEP_NULLS_OPTIONS)
