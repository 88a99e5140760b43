"""DuckDB SQL fragments shared by the reference queries that compute expected results.

The queries read the source tables through views of the same name. They prioritize readability
over performance and deliberately share no logic with the Spark jobs they validate.
"""

from tillhouse.schemas import DIMENSIONS, FACT_SALES

FACT_COLUMNS = ", ".join(FACT_SALES.names)
DATED_COLUMNS = (
    FACT_COLUMNS.replace("date_id, ", "")
    + ", date, year(date)::INT AS year, month(date)::INT AS month"
)

SALE_DATE = """CASE WHEN date_id BETWEEN 10000000 AND 99999999
    THEN try(make_date(date_id // 10000, date_id // 100 % 100, date_id % 100)) END"""
SALE_CENTS = (
    "CASE WHEN isfinite(total_amount) THEN round(total_amount * 100)::BIGINT ELSE 0 END"
)
FOLDER_DATE = r"""try_cast(regexp_replace(
    regexp_extract(object_key, '^year=\d{4}/month=\d\d/day=\d\d/'),
    'year=(.*)/month=(.*)/day=(.*)/', '\1-\2-\3') AS DATE)"""
RAW_PATH = "strftime(date, 'year=%Y/month=%m/day=%d/sales_%Y-%m-%d.json')"

_COMPATIBLE_JSON_TYPES = {
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "string": "'VARCHAR'",
    "date": "'VARCHAR'",
    "boolean": "'BOOLEAN'",
}


def json_field(name: str, data_type: str) -> str:
    """Build SQL to extract and cast a ``record`` field, or null if its JSON type is incompatible."""
    return f"""CASE WHEN json_type(record, '$.{name}') IN ({_COMPATIBLE_JSON_TYPES[data_type]})
        THEN try_cast(record ->> '$.{name}' AS {data_type}) END AS "{name}" """


def _json_fields(schema) -> str:
    return ", ".join(
        json_field(field.name, field.dataType.simpleString()) for field in schema
    )


def utc_day(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


# Fact rows with the parsed date and amount in cents, before and after deduplication.
FEED_ROWS = f"(SELECT *, {SALE_DATE} AS date, {SALE_CENTS} AS cents FROM fact_sales)"
SALES = f"(SELECT DISTINCT * FROM {FEED_ROWS})"
DATED_SALES = f"(SELECT * FROM {SALES} WHERE date IS NOT NULL)"
CUSTOMER_SALES = f"(SELECT * FROM {DATED_SALES} WHERE customer_id IS NOT NULL)"

DAYS_OF_2025 = "(SELECT DATE '2025-01-01' + range::INT AS date FROM range(365))"

# One row per raw file with its parsed records array, which is null if the body is invalid.
DOCUMENTS = """(
    WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM raw_files),
    opened AS (
        SELECT *, json_type(doc) = 'OBJECT' AS wrapped,
               CASE WHEN wrapped THEN doc -> '$.array' ELSE doc END AS inner_doc,
               CASE WHEN json_type(inner_doc) = 'ARRAY'
                    THEN json_extract(inner_doc, '$[*]') END AS elements
        FROM parsed)
    SELECT file_id, object_key, landed_at, body, wrapped,
           CASE WHEN len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements)
                THEN elements END AS records
    FROM opened)"""

RECORDS = f"""(
    SELECT *, {SALE_DATE} AS date, {SALE_CENTS} AS cents
    FROM (SELECT *, {_json_fields(FACT_SALES)}
          FROM (SELECT file_id, object_key, landed_at, wrapped, unnest(records) AS record,
                       (generate_subscripts(records, 1) - 1)::INT AS position
                FROM {DOCUMENTS})))"""

FIRST_PER_FILE_AND_ORDER = f"""(
    SELECT * FROM {RECORDS}
    QUALIFY row_number() OVER (PARTITION BY file_id, order_id ORDER BY sale_id NULLS LAST,
    position) = 1)"""

LATEST_RECORDS = f"""(
    SELECT * FROM {RECORDS} WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sale_id ORDER BY landed_at DESC, file_id DESC, position DESC) = 1)"""


def dimension_snapshots(table: str) -> str:
    """Build a subquery for all snapshots of a dimension, identified by ``fetched_at``."""
    schema = DIMENSIONS[table]
    key = schema.names[0]
    return f"""(
        SELECT * EXCLUDE (bundle_id, position)
        FROM (SELECT bundle_id, position, fetched_at, {_json_fields(schema)}
              FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS position
                    FROM (SELECT bundle_id, fetched_at, CASE WHEN json_valid(body)
                                 THEN json_extract(body, '$.data.{table}[*]') END AS records
                          FROM dimension_bundles)))
        WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY fetched_at, {key} ORDER BY bundle_id DESC, position DESC) = 1)"""


def latest_dimension_snapshot(table: str) -> str:
    """Build a subquery for the latest snapshot of a dimension."""
    return f"""(SELECT * EXCLUDE (fetched_at) FROM {dimension_snapshots(table)}
        WHERE fetched_at = (SELECT max(fetched_at) FROM dimension_bundles))"""


def null_safe_equals(left: str, right: str, columns: list[str]) -> str:
    """Build a null-safe equality predicate comparing two rows on the given columns."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )
