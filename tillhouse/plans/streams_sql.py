"""Reference SQL for the expected final results of the streaming jobs."""

from tillhouse.plans.shared_sql import (
    CUSTOMER_SALES,
    DATED_COLUMNS,
    DATED_SALES,
    DOCUMENTS,
    FIRST_PER_FILE_AND_ORDER,
    LATEST_RECORDS,
    RECORDS,
    SALES,
    dimension_snapshots,
)

# Decode percent-encoded sequences only; preserve everything else, including ``+`` and a bare ``%``.
_EVENTS = """(
    SELECT DISTINCT event_id, event_time,
           array_to_string([CASE WHEN length(part) > 1 THEN url_decode(part) ELSE part END
                            FOR part IN regexp_extract_all(object_key, '(?s)(%[0-9A-Fa-f]{2})+|.')],
                           '') AS object_key
    FROM file_events)"""

STREAM_LANDED_DAYS = f"""
SELECT year(date)::INT AS year, month(date)::INT AS month, count(*) AS sales,
       coalesce(sum(quantity), 0)::BIGINT AS units, sum(cents)::BIGINT AS revenue_cents
FROM (SELECT * FROM {DATED_SALES}
      QUALIFY row_number() OVER (PARTITION BY date, order_id ORDER BY sale_id) = 1)
GROUP BY ALL
"""

STREAM_RESENT_FILES = f"""
SELECT folder, file_id, versions, {DATED_COLUMNS}
FROM (SELECT regexp_extract(object_key, '(?s)^.*/') AS folder, count(*) AS versions,
             last(file_id ORDER BY landed_at, file_id) AS file_id
      FROM {DOCUMENTS} WHERE records IS NOT NULL AND ends_with(object_key, '.json') GROUP BY 1)
JOIN {FIRST_PER_FILE_AND_ORDER} USING (file_id)
"""

PROCESS_NOTIFIED_FILES = f"""
SELECT event_id, object_key, file_id,
       CASE WHEN starts_with(object_key, 'dimensions/')
            OR NOT ends_with(object_key, '.json') THEN 'ignored'
            WHEN file_id IS NULL THEN 'missing' WHEN records IS NULL THEN 'rejected'
            ELSE 'processed' END AS status,
       CASE WHEN status = 'processed' THEN len(records) ELSE 0 END AS records_read,
       CASE WHEN status = 'processed' THEN coalesce(orders, 0) ELSE 0 END AS rows_appended
FROM {_EVENTS}
LEFT JOIN (SELECT * FROM {DOCUMENTS} QUALIFY row_number() OVER (
    PARTITION BY object_key ORDER BY landed_at DESC, file_id DESC) = 1) USING (object_key)
LEFT JOIN (SELECT file_id, count(DISTINCT [order_id]) AS orders FROM {RECORDS} GROUP BY file_id)
     USING (file_id)
"""

STREAM_MATCH_NOTIFICATIONS = f"""
SELECT file_id, event_id,
       CASE WHEN file_id IS NULL THEN 'event_only' WHEN event_id IS NULL THEN 'file_only'
            ELSE 'matched' END AS status,
       epoch_us(event_time) - epoch_us(landed_at) AS delay_micros
FROM raw_files AS f FULL JOIN {_EVENTS} AS e
  ON e.object_key = f.object_key
       AND epoch_us(event_time) - epoch_us(landed_at) BETWEEN -60e6 AND 3600e6
"""

STREAM_DAILY_STORE_REVENUE = f"""
SELECT date, store_id, count(*) AS sales, coalesce(sum(quantity), 0)::BIGINT AS units,
       sum(cents)::BIGINT AS revenue_cents
FROM {SALES} GROUP BY ALL
"""

STREAM_WEEKLY_DEMAND = f"""
SELECT period_end, subcategory, country, count(*) AS sales,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM (SELECT *, date + unnest(range(7))::INT AS period_end FROM {DATED_SALES})
LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_store USING (store_id)
GROUP BY ALL
"""

STREAM_CUSTOMER_TOTALS = f"""
SELECT customer_id, count(*) OVER own AS sales, (sum(cents) OVER own)::BIGINT AS revenue_cents,
       min(date) OVER own AS first_date, date AS last_date, sale_id AS last_sale_id,
       store_id AS last_store_id, device_type AS last_device_type
FROM {CUSTOMER_SALES} WINDOW own AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date DESC, sale_id DESC) = 1
"""

STREAM_CORRECTED_REVENUE = f"""
SELECT date, count(*) AS sales, sum(cents)::BIGINT AS revenue_cents FROM {LATEST_RECORDS}
GROUP BY date
"""

STREAM_PRODUCT_UPDATES = f"""
SELECT * FROM (SELECT * FROM dim_product UNION ALL BY NAME SELECT * FROM {dimension_snapshots("dim_product")})
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY fetched_at DESC NULLS LAST) = 1
"""
