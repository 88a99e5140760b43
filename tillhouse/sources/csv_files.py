"""Read CSV tables and validate exports from other systems line by line."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.schemas import (
    BIGINT,
    DOUBLE,
    FACT_SALES,
    STRING,
    merge_schemas,
    struct_of,
)

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# With the default nullValue, the reader cannot distinguish unquoted and quoted empty fields.
_NULL_SENTINEL = f"null-{uuid.uuid4()}"

_ANY_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_NUMBER_PATTERNS = {
    BIGINT: r"-?[0-9]++",
    DOUBLE: r"-?[0-9]++(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+",
}


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files with a header. Unquoted empty fields are null; quoted ones are empty strings.

    With a schema, a mismatched header or invalid value fails the read. Without one, types are
    inferred in an extra pass. Values may contain line breaks, so each file is read by a single
    task. ``line_end`` defaults to the line ending of the first file's header.
    """
    reader = spark.read.options(
        header=True, multiLine=True, nullValue=_NULL_SENTINEL, **CSV_DIALECT
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    if line_end is None:
        header = spark.read.text(path, lineSep="\n").first()
        line_end = "\r\n" if header and header.value.endswith("\r") else "\n"
    return reader.csv(
        path, schema=schema, enforceSchema=False, mode="FAILFAST", lineSep=line_end
    )


def parse_export_lines(
    lines_df: DataFrame, schema: StructType = FACT_SALES
) -> DataFrame:
    """Parse each ``line_text`` into typed fields and a ``status``, dropping headers and empty lines.

    The status is ``bad_shape`` for malformed quoting or a wrong field count, ``bad_value`` for a
    numeric field that is not a plain number of its type, and ``ok`` otherwise. All parsed fields
    are null for invalid lines.
    """
    line = F.col("line_text")
    structure_pattern = ",".join(_ANY_FIELD_PATTERN for _ in schema)
    typed_pattern = ",".join(_field_pattern(field.dataType) for field in schema)
    parsed = F.from_csv(
        line,
        merge_schemas(schema, struct_of(out_of_range=STRING)).simpleString(),
        {"columnNameOfCorruptRecord": "out_of_range", **CSV_DIALECT},
    )
    is_valid = F.col("parsed").isNotNull() & F.col("parsed.out_of_range").isNull()
    status = (
        F.when(is_valid, "ok")
        .when(line.rlike(rf"\A{structure_pattern}\z"), "bad_value")
        .otherwise("bad_shape")
    )
    return (
        lines_df.filter(~line.isin("", ",".join(schema.names)))
        .withColumn("parsed", F.when(line.rlike(rf"\A{typed_pattern}\z"), parsed))
        .select(
            *lines_df.columns,
            status.alias("status"),
            *[
                F.when(is_valid, F.col("parsed")[name]).alias(name)
                for name in schema.names
            ],
        )
    )


def _field_pattern(data_type) -> str:
    pattern = _NUMBER_PATTERNS.get(data_type)
    return _ANY_FIELD_PATTERN if pattern is None else f'(?:"(?:{pattern})?"|{pattern})?'
