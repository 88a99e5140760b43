"""Reference SQL for the expected results of the maintenance plans."""

from tillhouse.plans.shared_sql import (
    DATED_COLUMNS,
    FEED_ROWS,
    FIRST_PER_FILE_AND_ORDER,
    LATEST_RECORDS,
    RECORDS,
    SALES,
    json_field,
    null_safe_equals,
    utc_day,
)
from tillhouse.schemas import FACT_SALES

_FIRST_OF_UNSEEN_SALES = """
WHERE sale_id IS NOT NULL AND sale_id NOT IN (SELECT sale_id FROM fact_sales)
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY landed_at, file_id, position) = 1
"""

APPEND_NEW_SALES = f"""
SELECT {DATED_COLUMNS}, NULL::BIGINT AS file_id FROM {SALES}
UNION ALL
SELECT {DATED_COLUMNS}, file_id FROM {FIRST_PER_FILE_AND_ORDER} {_FIRST_OF_UNSEEN_SALES}
"""

UPSERT_CORRECTED_SALES = f"""
WITH latest AS {LATEST_RECORDS}, stored AS {SALES}
SELECT {DATED_COLUMNS}, action
FROM (SELECT latest.*, CASE WHEN stored.sale_id IS NULL THEN 'inserted'
                            WHEN {null_safe_equals("latest", "stored", FACT_SALES.names)}
                            THEN 'unchanged'
                            ELSE 'updated' END AS action
      FROM latest LEFT JOIN stored ON stored.sale_id = latest.sale_id)
UNION ALL
SELECT {DATED_COLUMNS}, 'unchanged' FROM stored ANTI JOIN latest USING (sale_id)
"""

REPROCESS_DAYS = f"""
SELECT date, count(*) AS sales, sum(cents)::BIGINT AS revenue_cents, reloaded
FROM (SELECT date, cents, false AS reloaded FROM {FIRST_PER_FILE_AND_ORDER}
      WHERE date IS NULL OR date NOT BETWEEN '2025-01-25' AND '2025-02-07'
      UNION ALL
      SELECT date, cents, true FROM {SALES} WHERE date BETWEEN '2025-01-25' AND '2025-02-07'
      QUALIFY row_number() OVER (PARTITION BY date, order_id ORDER BY sale_id) = 1)
GROUP BY ALL
"""

# File counts are omitted because they depend on the cluster.
COMPACTED_ROWS = f"""
SELECT year(date)::INT AS year, month(date)::INT AS month, sum(copies)::BIGINT AS rows_before,
       count(*) AS rows_after, sum(cents)::BIGINT AS revenue_cents
FROM (SELECT sale_id, date, cents, count(*) AS copies FROM {FEED_ROWS} GROUP BY ALL)
GROUP BY ALL
"""

APPEND_WITH_NEW_FIELDS = f"""
SELECT file_id, {DATED_COLUMNS},
       CASE WHEN {utc_day("landed_at")} >= '2025-09-01' THEN coupon_code END AS coupon_code
FROM (SELECT *, {json_field("coupon_code", "string")} FROM {FIRST_PER_FILE_AND_ORDER})
"""

REFRESH_MONTHLY_SUMMARY = f"""
SELECT year(date)::INT AS year, month(date)::INT AS month, store_id, count(*) AS sales,
       sum(cents)::BIGINT AS revenue_cents, sum(added)::BIGINT AS added_sales
FROM (SELECT date, store_id, cents, 0 AS added FROM {SALES}
      UNION ALL
      SELECT date, store_id, cents, 1 FROM {RECORDS} {_FIRST_OF_UNSEEN_SALES})
WHERE date IS NOT NULL
GROUP BY ALL
"""

ERASE_CUSTOMERS = f"""
WITH erased AS (SELECT customer_id AS erased_id FROM dim_customer WHERE country = 'Sweden'),
mentions AS (
    SELECT customer_id, 1 AS member FROM dim_customer WHERE country IS DISTINCT FROM 'Sweden'
    UNION ALL BY NAME SELECT customer_id, position FROM {RECORDS}
    UNION ALL BY NAME SELECT customer_id, cents FROM {SALES})
SELECT CASE WHEN erased_id IS NULL THEN customer_id END AS customer_id,
       count(member) > 0 AS in_dimension, count(position) AS raw_records, count(cents) AS sales,
       coalesce(sum(cents), 0)::BIGINT AS revenue_cents
FROM mentions LEFT JOIN erased ON customer_id = erased_id GROUP BY 1
"""
