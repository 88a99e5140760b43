"""Reference SQL for the exchange plans, except those that return JSON strings."""

from tillhouse.plans.shared_sql import DATED_COLUMNS, FACT_COLUMNS, SALES
from tillhouse.schemas import BIGINT, DOUBLE, FACT_SALES, STAR_TABLES

EXPORT_STAR_CSV = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS table_name, * FROM {name}" for name in STAR_TABLES
)

_NUMBER_PATTERNS = {BIGINT: r"-?\d+", DOUBLE: r"-?\d+(\.\d+)?([eE][-+]?\d+)?"}
_TYPED_FIELDS = {
    field.name: f"try_cast(fields[{position}] AS {field.dataType.simpleString()})"
    for position, field in enumerate(FACT_SALES, start=1)
}
_NUMBERS_ARE_PLAIN = " AND ".join(
    f"""(fields[{position}] IS NULL OR {_TYPED_FIELDS[field.name]} IS NOT NULL
         AND regexp_full_match(fields[{position}], '{_NUMBER_PATTERNS[field.dataType]}'))"""
    for position, field in enumerate(FACT_SALES, start=1)
    if field.dataType in _NUMBER_PATTERNS
)
_FIELDS_IF_OK = ", ".join(
    f"CASE WHEN status = 'ok' THEN {expr} END AS {name}"
    for name, expr in _TYPED_FIELDS.items()
)

IMPORT_SALES_CSV = f"""
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written,
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN written] AS fields
    FROM export_lines WHERE line_text NOT IN ('', '{",".join(FACT_SALES.names)}')),
checked AS (
    SELECT *, CASE WHEN len(written) <> 12
                   OR array_to_string(written, ',') <> line_text THEN 'bad_shape'
                   WHEN {_NUMBERS_ARE_PLAIN} THEN 'ok' ELSE 'bad_value' END AS status
    FROM split)
SELECT line_id, status, {_FIELDS_IF_OK} FROM checked
"""

SALES_FOR_DATE = f"""
SELECT request, {FACT_COLUMNS}
FROM (VALUES ('20250131', 20250131), ('20250229', 20250229), ('20251225', 20251225), ('', 20260105))
     AS requests (request, wanted)
JOIN fact_sales ON date_id = wanted
"""

RELOAD_PUBLISHED_BUNDLE = """
SELECT * REPLACE (CASE WHEN isfinite(unit_cost) THEN unit_cost END AS unit_cost)
FROM (SELECT 'dim_date' AS table_name, * RENAME (date_id AS member_id) FROM dim_date
      UNION ALL BY NAME
      SELECT 'dim_product' AS table_name, * RENAME (product_id AS member_id) FROM dim_product
      UNION ALL BY NAME
      SELECT 'dim_store' AS table_name, * RENAME (store_id AS member_id) FROM dim_store
      UNION ALL BY NAME
      SELECT 'dim_customer' AS table_name, * RENAME (customer_id AS member_id) FROM dim_customer)
"""

READ_PROCESSED_RANGE = f"""
SELECT {DATED_COLUMNS} FROM {SALES} WHERE date BETWEEN '2025-12-20' AND '2026-01-05'
"""

WIDE_SALES_TABLE = f"""
SELECT {DATED_COLUMNS}, quarter, is_weekend, product_name, subcategory, brand, unit_cost,
       store_name, city, state, dim_store.country AS store_country,
       dim_customer.country AS customer_country, language
FROM {SALES} LEFT JOIN dim_date USING (date_id) LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_store USING (store_id) LEFT JOIN dim_customer USING (customer_id)
"""

SQL_OVER_PROCESSED_ZONE = f"""
SELECT year, month, panel, label, count(*) AS sales, sum(cents)::BIGINT AS revenue_cents
FROM (SELECT year, month, cents,
             unnest(['dim_date.is_weekend', 'dim_product.subcategory', 'dim_store.country',
                     'dim_customer.language']) AS panel,
             unnest([is_weekend::VARCHAR, subcategory, store_country, language]) AS label
      FROM ({WIDE_SALES_TABLE}) JOIN {SALES} USING (sale_id))
GROUP BY ALL
"""
