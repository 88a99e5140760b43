"""Reference SQL for the load plans. ``*_UNSTAMPED`` queries omit the processing timestamp."""

from tillhouse.plans.shared_sql import (
    DATED_COLUMNS,
    DAYS_OF_2025,
    DOCUMENTS,
    FACT_COLUMNS,
    FEED_ROWS,
    FIRST_PER_FILE_AND_ORDER,
    FOLDER_DATE,
    RAW_PATH,
    RECORDS,
    SALES,
    json_field,
)
from tillhouse.schemas import FACT_SALES

HISTORICAL_LOAD_MONTHLY_REVENUE = f"""
SELECT year(date)::INT AS year, month(date)::INT AS month, count(*) AS sales,
       coalesce(sum(quantity), 0)::BIGINT AS units, sum(cents)::BIGINT AS revenue_cents
FROM (SELECT * FROM {SALES} WHERE year(date) = 2025
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sale_id) = 1)
GROUP BY ALL
"""

DAILY_LOAD_UNSTAMPED = f"""
SELECT {DATED_COLUMNS} FROM {SALES} WHERE year(date) = 2025
QUALIFY row_number() OVER (PARTITION BY date, order_id ORDER BY sale_id) = 1
"""

INGEST_DAY = f"""
SELECT {FACT_COLUMNS}, {RAW_PATH} AS raw_path, count(*) OVER () AS records
FROM {FEED_ROWS} WHERE date_id = 20251129
"""

BACKFILL_RAW = f"""
SELECT date, {RAW_PATH} AS raw_path, count(sale_id) AS records,
       count(DISTINCT sale_id) AS distinct_sales, coalesce(sum(cents), 0)::BIGINT AS revenue_cents
FROM {DAYS_OF_2025} LEFT JOIN {FEED_ROWS} USING (date)
GROUP BY ALL
"""

LAND_ARRAY_PAGES = f"""
SELECT date_id, count(*) AS records FROM {FEED_ROWS} WHERE year(date) = 2025 GROUP BY date_id
"""

RESUME_BACKFILL = f"""
WITH found AS (
    SELECT date, count(file_id) AS files, sum(len(records)) AS kept_records,
           bool_or(records IS NULL OR NOT ends_with(object_key, '.json')) AS damaged
    FROM {DAYS_OF_2025} LEFT JOIN {DOCUMENTS} ON date = {FOLDER_DATE}
    GROUP BY date),
served AS (SELECT date, count(*) AS feed_records FROM {FEED_ROWS} GROUP BY date)
SELECT date, CASE WHEN files = 0 THEN 'landed' WHEN damaged THEN 'replaced'
                  ELSE 'kept' END AS action,
       (CASE WHEN action = 'kept' THEN kept_records ELSE coalesce(feed_records, 0) END)::BIGINT
             AS records
FROM found LEFT JOIN served USING (date)
"""

FILES_PROCESSED_UNSTAMPED = f"""
SELECT file_id, {DATED_COLUMNS} FROM {FIRST_PER_FILE_AND_ORDER} WHERE ends_with(object_key, '.json')
"""

# The raw JSON strings are omitted because their exact serialization is unspecified.
KEPT_OF_LANDED_RECORDS = f"""
SELECT file_id, position, kept IS NOT NULL AS kept, stored.* EXCLUDE (file_id, position, kept)
FROM (SELECT file_id, position FROM {RECORDS})
LEFT JOIN (
    SELECT file_id, position, true AS kept, sale_id, order_id, quantity, total_amount,
           payment_method, {json_field("coupon_code", "string")},
           list_sort([name FOR name IN json_keys(record) IF name NOT IN {FACT_SALES.names}
                      AND json_type(record, '/' || name) <> 'NULL']) AS new_fields
    FROM {FIRST_PER_FILE_AND_ORDER}) AS stored USING (file_id, position)
"""

YEAR_PROCESSED_UNSTAMPED = f"""
SELECT {DATED_COLUMNS} FROM {RECORDS}
WHERE starts_with(object_key, 'year=2025/') AND ends_with(object_key, '.json')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sale_id NULLS LAST, file_id, position) = 1
"""

CLEAN_SALES_BATCH = f"""
SELECT {DATED_COLUMNS}, TIMESTAMPTZ '2026-01-10 00:00:00+00' AS processed_timestamp,
       CASE WHEN date IS NULL THEN date_id END AS invalid_date_id
FROM {SALES} QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sale_id) = 1
"""

UNWRAP_RAW_RECORDS = f"SELECT file_id, position, wrapped, {FACT_COLUMNS} FROM {RECORDS}"

READ_DAILY_FEED = f"""
SELECT date AS request_date, {FACT_COLUMNS} FROM {FEED_ROWS}
WHERE date BETWEEN '2024-12-01' AND '2026-01-31'
"""
