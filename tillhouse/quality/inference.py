"""Schema inference on raw zone data, used to detect schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tillhouse.schemas import STRING
from tillhouse.sources.documents import WRAPPER_KEY, parse_document_elements
from tillhouse.storage import materialize

# The number 5 and the string "5" are indistinguishable when parsed as text, so every JSON string,
# including field names, is first prefixed with a character that no other JSON value starts with.
_STRING_PREFIX = "s"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+")'


def infer_fields(objects: DataFrame) -> DataFrame:
    """Return each top-level field's inferred type, presence and type counts, and first-seen time.

    A duplicate key within a record is counted once, using its last value.
    """
    json_type = F.col("kind")
    # Each record also emits one entry with a null field name, which gives the total record count.
    field_stats = materialize(
        _extract_field_types(objects)
        .groupBy("field_name")
        .agg(
            F.count("*").alias("present"),
            F.count_if(json_type.isNull()).alias("null_values"),
            F.count_if(json_type.isin("bigint", "double")).alias("number_values"),
            F.count_if(json_type == "string").alias("string_values"),
            *[
                F.count_if(json_type == name).alias(name)
                for name in ("bigint", "boolean", "nested")
            ],
            F.min("landed_at").alias("first_landed_at"),
        )
    )
    record_count = field_stats.filter(F.isnull("field_name")).select("present").scalar()
    non_null_count = F.col("present") - F.col("null_values")
    inferred_type = (
        F.when(non_null_count == 0, "string")
        .when(F.col("bigint") == non_null_count, "bigint")
        .when(F.col("number_values") == non_null_count, "double")
        .when(F.col("boolean") == non_null_count, "boolean")
        .when(F.col("nested") == non_null_count, "nested")
        .otherwise("string")
    )
    return field_stats.filter(F.isnotnull("field_name")).select(
        "field_name",
        inferred_type.alias("inferred_type"),
        "present",
        (record_count - F.col("present")).alias("absent"),
        "null_values",
        "number_values",
        "string_values",
        "first_landed_at",
    )


def _extract_field_types(objects: DataFrame) -> DataFrame:
    prefixed = objects.withColumn(
        "body", F.regexp_replace("body", _JSON_STRING, f'"{_STRING_PREFIX}$1')
    )
    elements = parse_document_elements(
        "body", MapType(STRING, STRING), _STRING_PREFIX + WRAPPER_KEY
    )
    records = prefixed.select("landed_at", F.explode(elements).alias("record"))
    reversed_entries = records.select(
        "landed_at",
        F.reverse(F.map_keys("record")).alias("names"),
        F.reverse(F.map_values("record")).alias("values"),
    )
    field_names = F.array_append(F.array_distinct("names"), F.lit(None).cast("string"))
    last_value = F.get(
        "values", F.array_position("names", F.col("name")).cast("int") - 1
    )
    return (
        reversed_entries.withColumn("name", F.explode(field_names))
        .withColumn("value", last_value)
        .select(
            "landed_at",
            F.substr("name", F.lit(2)).alias("field_name"),
            _infer_json_type(F.col("value")).alias("kind"),
        )
    )


def _infer_json_type(value: Column) -> Column:
    return (
        F.when(value.startswith(_STRING_PREFIX), "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{") | value.startswith("["), "nested")
        .when(
            F.when(~value.contains("."), value.try_cast("long")).isNotNull(), "bigint"
        )
        .when(value.isNotNull(), "double")
    )
