"""Expected results of the data quality checks."""

from tillhouse.plans.shared_sql import (
    DAYS_OF_2025,
    DOCUMENTS,
    FEED_ROWS,
    FOLDER_DATE,
    LATEST_RECORDS,
    RECORDS,
    SALES,
    null_safe_equals,
    utc_day,
)
from tillhouse.schemas import DIMENSIONS, DOUBLE, FACT_SALES, STRING

VALIDATE_SALES = f"""
SELECT sale_id, reasons IS NULL AS is_valid, reasons, count(*) AS copies
FROM (SELECT sale_id, nullif(concat_ws(',',
        CASE WHEN {" OR ".join(f"{name} IS NULL" for name in FACT_SALES.names)}
             THEN 'missing_field' END,
        CASE WHEN date_id IS NOT NULL AND date IS NULL THEN 'bad_date' END,
        CASE WHEN quantity NOT BETWEEN 1 AND 4 THEN 'bad_quantity' END,
        CASE WHEN unit_price NOT BETWEEN 50 AND 1000 THEN 'bad_price' END,
        CASE WHEN discount NOT BETWEEN 0 AND 0.3 THEN 'bad_discount' END,
        CASE WHEN payment_method NOT IN ('CreditCard', 'DebitCard', 'PayPal')
             THEN 'bad_payment' END,
        CASE WHEN device_type NOT IN ('Mobile', 'Desktop') THEN 'bad_device' END), '') AS reasons
      FROM {FEED_ROWS})
GROUP BY ALL
"""

RECOMPUTE_TOTAL_AMOUNT = f"""
SELECT sale_id, total_amount,
       CASE WHEN isfinite(exact) THEN printf('%.2f', exact)::DOUBLE END AS computed_amount,
       CASE WHEN NOT coalesce(isfinite(total_amount) AND isfinite(computed_amount), false)
            THEN 'unknown'
            WHEN total_amount = computed_amount THEN 'equal' ELSE 'differs' END AS status
FROM (SELECT *, quantity * unit_price * (1 - discount) AS exact FROM {SALES})
"""

ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT '{schema.names[0]}' AS column_name, {schema.names[0]} AS key_value,
               count(*) AS sales,
               sum(cents)::BIGINT AS revenue_cents, min(sale_id) AS first_sale_id
        FROM {SALES} ANTI JOIN {table} USING ({schema.names[0]}) GROUP BY ALL"""
    for table, schema in DIMENSIONS.items()
)

_DUPLICATE_KEYS = {
    "sale": "sale_id",
    "order_day": "order_id, date_id",
    "order": "order_id",
}

DEDUPE_LOSS_REPORT = " UNION ALL ".join(
    f"""SELECT '{scope}' AS scope, date_trunc('month', date)::DATE AS month, count(*) AS rows_in,
               count(*) FILTER (kept) AS rows_kept, sum(cents)::BIGINT AS cents_in,
               coalesce(sum(cents) FILTER (kept), 0)::BIGINT AS cents_kept,
               count(DISTINCT sale_id) - count(DISTINCT sale_id) FILTER (kept) AS sales_lost
        FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY sale_id) = 1 AS kept
              FROM {FEED_ROWS})
        GROUP BY ALL"""
    for scope, keys in _DUPLICATE_KEYS.items()
)


def _column_profile_sql(field) -> str:
    value_expr = (
        f"CASE WHEN isfinite({field.name}) THEN {field.name} END"
        if field.dataType == DOUBLE
        else field.name
    )
    range_expr = "length(value)" if field.dataType == STRING else "value"
    return f"""
        SELECT '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - count(value) AS null_count,
               count(DISTINCT value) AS distinct_count, coalesce(max(alike), 0) AS top_count,
               min({range_expr})::DOUBLE AS min_value, max({range_expr})::DOUBLE AS max_value
        FROM (SELECT value, count(value) OVER (PARTITION BY value) AS alike
              FROM (SELECT {value_expr} AS value FROM fact_sales))"""


PROFILE_SALES_COLUMNS = " UNION ALL ".join(map(_column_profile_sql, FACT_SALES))

PRICE_OUTLIERS = f"""
WITH priced AS (SELECT * FROM {SALES} WHERE product_id IS NOT NULL AND isfinite(unit_price)),
medians AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_id HAVING count(*) >= 5)
SELECT sale_id, product_id, unit_price, median_price,
       CASE WHEN unit_price > 3 * median_price THEN 'high'
            WHEN 3 * unit_price < median_price THEN 'low' END AS side
FROM priced JOIN medians USING (product_id)
WHERE median_price > 0 AND side IS NOT NULL
"""

STORE_DAY_ANOMALIES = f"""
WITH sold AS (SELECT * FROM {SALES} WHERE store_id IS NOT NULL AND year(date) = 2025),
counts AS (
    SELECT store_id, date, count(sale_id) AS sales
    FROM (SELECT store_id, DATE '2025-01-01' + unnest(range(365))::INT AS date
          FROM (SELECT DISTINCT store_id FROM sold))
    LEFT JOIN sold USING (store_id, date)
    GROUP BY ALL)
SELECT a.store_id, a.date, a.sales, avg(b.sales) AS expected,
       (a.sales - avg(b.sales)) / greatest(stddev_pop(b.sales), 1) AS score
FROM counts AS a
JOIN counts AS b ON b.store_id = a.store_id AND a.date - b.date IN (7, 14, 21, 28, 35, 42, 49, 56)
WHERE a.date >= '2025-02-26'
GROUP BY a.store_id, a.date, a.sales
"""

RAW_FILE_MANIFEST = f"""
SELECT file_id, {FOLDER_DATE} AS folder_date, strlen(body) AS size_bytes,
       CASE WHEN d.records IS NULL THEN 'rejected' WHEN len(d.records) = 0 THEN 'empty'
            ELSE 'success' END AS status,
       coalesce(len(d.records), 0) AS records, coalesce(r.orders, 0) AS orders, first_date,
       last_date
FROM {DOCUMENTS} AS d
LEFT JOIN (SELECT file_id, count(DISTINCT order_id) AS orders, min(date) AS first_date,
                  max(date) AS last_date
           FROM {RECORDS} GROUP BY file_id) AS r USING (file_id)
"""

READ_RAW_PATHS = f"""
WITH objects AS (
    SELECT * FROM {DOCUMENTS}
    LEFT JOIN (SELECT file_id, sum(cents) AS cents FROM {RECORDS} GROUP BY file_id) USING (file_id)
    WHERE ends_with(object_key, '.json'))
SELECT input_path, count(file_id) AS files,
       count(file_id) - count(objects.records) AS rejected_files,
       coalesce(sum(len(objects.records)), 0)::BIGINT AS records,
       coalesce(sum(cents), 0)::BIGINT AS revenue_cents
FROM (VALUES (''), ('year=2025/'), ('year=2025/month=1'), ('year=2025/month=11'),
             ('year=2025/month=11/day=29/'), ('year=2025/month=11/day=29/sales_2025-11-29.json'))
     AS paths (input_path)
LEFT JOIN objects ON CASE WHEN ends_with(input_path, '.json') THEN object_key = input_path
                          ELSE input_path = '' OR starts_with(object_key,
                          rtrim(input_path, '/') || '/') END
GROUP BY input_path
"""

INFER_RAW_SCHEMA = f"""
WITH all_records AS {RECORDS},
fields AS (
    SELECT landed_at, entry.key AS field_name, entry.type AS kind, entry.value::VARCHAR AS written
    FROM all_records, json_each(record) AS entry
    QUALIFY row_number() OVER (PARTITION BY file_id, position, entry.key
         ORDER BY entry.id DESC) = 1)
SELECT field_name,
       CASE WHEN bool_and(kind LIKE '%BIGINT' AND try_cast(written AS BIGINT) IS NOT NULL)
                 FILTER (kind <> 'NULL') THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) FILTER (kind <> 'NULL')
            THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') FILTER (kind <> 'NULL') THEN 'boolean'
            WHEN bool_and(kind IN ('ARRAY', 'OBJECT')) FILTER (kind <> 'NULL') THEN 'nested'
            ELSE 'string' END AS inferred_type,
       count(*) AS present, (SELECT count(*) FROM all_records) - count(*) AS absent,
       count(*) FILTER (kind = 'NULL') AS null_values,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
       count(*) FILTER (kind = 'VARCHAR') AS string_values, min(landed_at) AS first_landed_at
FROM fields GROUP BY field_name
"""

RECONCILE_RAW_WITH_SOURCE = f"""
SELECT date_id, count(*) FILTER (outcome = 'same') AS matching,
       count(*) FILTER (outcome = 'other') AS differing,
       count(*) FILTER (outcome = 'source') AS source_only,
       count(*) FILTER (outcome = 'raw') AS raw_only
FROM (SELECT CASE WHEN s.sale_id IS NULL THEN r.date_id ELSE s.date_id END AS date_id,
             CASE WHEN s.sale_id IS NULL THEN 'raw' WHEN r.sale_id IS NULL THEN 'source'
                  WHEN {null_safe_equals("s", "r", FACT_SALES.names)} THEN 'same'
                  ELSE 'other' END AS outcome
      FROM {SALES} AS s FULL JOIN {LATEST_RECORDS} AS r ON r.sale_id = s.sale_id)
GROUP BY date_id
"""

RAW_ZONE_GAPS = f"""
WITH days AS (
    SELECT date, coalesce(date IN (SELECT {FOLDER_DATE} FROM {DOCUMENTS} WHERE len(records) > 0),
                          false) AS covered
    FROM {DAYS_OF_2025}),
runs AS (SELECT *, sum(covered::INT) OVER (ORDER BY date) AS run FROM days)
SELECT min(date) AS first_day, max(date) AS last_day, count(DISTINCT date)::INT AS days,
       count(sale_id) AS source_sales
FROM runs LEFT JOIN {SALES} USING (date) WHERE NOT covered GROUP BY run
"""

LATE_ARRIVAL_REPORT = f"""
SELECT landed_month,
       CASE WHEN date IS NULL THEN 'undated' WHEN lag_days < 0 THEN 'early'
            WHEN lag_days < 2 THEN 'on_time' WHEN lag_days < 8 THEN 'week'
            WHEN lag_days < 32 THEN 'month' ELSE 'older' END AS lag_band,
       count(*) AS records, count(DISTINCT file_id) AS files,
       count(*) FILTER (date < landed_month) AS earlier_month_records,
       max(lag_days)::INT AS max_lag_days
FROM (SELECT file_id, date, {utc_day("landed_at")} AS landed_on, landed_on - date AS lag_days,
             date_trunc('month', landed_on)::DATE AS landed_month
      FROM {RECORDS})
GROUP BY landed_month, lag_band
"""
