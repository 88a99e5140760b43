"""Reference SQL for the linear regressions and the exact values that the sketches approximate."""

from tillhouse.plans.shared_sql import CUSTOMER_SALES, SALES

DISCOUNT_RESPONSE = f"""
SELECT subcategory, sales,
       CASE WHEN can_fit THEN CASE WHEN abs(b) <= 1e-9 THEN 0 ELSE b END END AS slope,
       CASE WHEN can_fit THEN CASE WHEN abs(a) <= 1e-9 THEN 0 ELSE a END END AS intercept
FROM (SELECT subcategory, count(*) AS sales, count(*) >= 30
     AND count(DISTINCT discount) > 1 AS can_fit,
             regr_slope(quantity, discount) AS b, regr_intercept(quantity, discount) AS a
      FROM {SALES} LEFT JOIN dim_product USING (product_id)
      WHERE quantity BETWEEN 1 AND 4 AND discount BETWEEN 0 AND 0.3 GROUP BY subcategory)
"""

EXACT_DISTINCT_CUSTOMERS = f"""
SELECT ['store_month', 'store', 'month', 'total'][grouping(store_id, month) + 1] AS level,
       store_id, month, count(DISTINCT customer_id) AS customers
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM {CUSTOMER_SALES}
      WHERE store_id IS NOT NULL)
GROUP BY CUBE (store_id, month) HAVING count(*) > 0
"""

EXACT_ORDER_VALUES = f"""
SELECT country, list(value ORDER BY value) AS rising_values
FROM (SELECT country, sum(cents)::BIGINT AS value FROM {SALES} LEFT JOIN dim_store USING (store_id)
      WHERE order_id IS NOT NULL GROUP BY country, order_id)
GROUP BY country
"""

EXACT_KEY_COUNTS = """
SELECT column_name, key_value, count(*) AS row_count
FROM (UNPIVOT fact_sales ON customer_id, product_id, store_id, order_id
     INTO NAME column_name VALUE key_value)
GROUP BY ALL
"""

EXACT_STORE_BUYERS = """
SELECT store_id, list(DISTINCT customer_id) AS buyers FROM fact_sales
WHERE store_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY store_id
"""
