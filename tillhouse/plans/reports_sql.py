"""Reference SQL for the report plans."""

from tillhouse.plans.shared_sql import (
    CUSTOMER_SALES,
    DATED_SALES,
    DAYS_OF_2025,
    SALES,
    dimension_snapshots,
    utc_day,
)

_BASKETS = """(SELECT DISTINCT order_id, product_id FROM fact_sales
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL)"""
_IS_COSTED = "(quantity IS NOT NULL AND isfinite(total_amount) AND isfinite(unit_cost))"
_COST_CENTS = (
    f"CASE WHEN {_IS_COSTED} THEN quantity * round(unit_cost * 100)::BIGINT END"
)


def _normalise_text_sql(text: str) -> str:
    return f"translate(trim({text}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


DAILY_SALES_KPIS = f"""
WITH daily AS (
    SELECT date_id, full_date, count(sale_id) AS sales, count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_id) AS customers, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(cents), 0)::BIGINT AS revenue_cents
    FROM dim_date LEFT JOIN {SALES} USING (date_id) GROUP BY ALL)
SELECT *,
       (SELECT sum(b.revenue_cents)::BIGINT FROM daily AS b
        WHERE b.full_date BETWEEN a.full_date - 6 AND a.full_date) AS revenue_7d_cents,
       (SELECT sum(b.revenue_cents)::BIGINT FROM daily AS b
        WHERE b.full_date BETWEEN date_trunc('year', a.full_date) AND a.full_date)
             AS revenue_ytd_cents
FROM daily AS a
"""

MONTHLY_SUBCATEGORY_GROWTH = f"""
WITH monthly AS (
    SELECT date_trunc('month', date)::DATE AS month, subcategory,
           sum(cents)::BIGINT AS revenue_cents
    FROM {DATED_SALES} LEFT JOIN dim_product USING (product_id) GROUP BY ALL)
SELECT a.*, coalesce(b.revenue_cents, 0) AS previous_cents,
       (a.revenue_cents - previous_cents) / nullif(previous_cents, 0) AS growth,
       a.revenue_cents / nullif(sum(a.revenue_cents) OVER (PARTITION BY a.month), 0) AS month_share
FROM monthly AS a
LEFT JOIN monthly AS b
       ON b.subcategory IS NOT DISTINCT FROM a.subcategory AND b.month = a.month - INTERVAL 1 MONTH
"""

GEOGRAPHY_ROLLUP = f"""
SELECT CASE grouping(country, state, city, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'city'
            WHEN 3 THEN 'state' WHEN 7 THEN 'country' ELSE 'total' END AS level,
       country, state, city, store_id, count(*) AS sales, count(DISTINCT customer_id) AS customers,
       sum(cents)::BIGINT AS revenue_cents
FROM {SALES} LEFT JOIN dim_store USING (store_id)
GROUP BY ROLLUP (country, state, city, store_id) HAVING count(*) > 0
"""

CROSS_BORDER_SALES = f"""
SELECT customer_country, store_country, customer_country <> store_country AS is_cross_border,
       count(*) AS sales, count(DISTINCT customer_id) AS customers,
       sum(cents)::BIGINT AS revenue_cents,
       sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY store_country), 0)
            AS store_country_share
FROM (SELECT customer_id, cents, nullif({_normalise_text_sql("dim_customer.country")}, '') AS customer_country,
             nullif({_normalise_text_sql("dim_store.country")}, '') AS store_country
      FROM {SALES} LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_store USING (store_id))
GROUP BY customer_country, store_country
"""

CHANNEL_CUBE = f"""
SELECT coalesce(p, 'All') AS payment, coalesce(d, 'All') AS device, coalesce(t, 'All') AS day_type,
       count(*) AS sales, count(DISTINCT order_id) AS orders, sum(cents)::BIGINT AS revenue_cents
FROM (SELECT order_id, cents,
             CASE {_normalise_text_sql("payment_method")} WHEN 'CREDITCARD' THEN 'CreditCard'
                  WHEN 'DEBITCARD' THEN 'DebitCard' WHEN 'PAYPAL' THEN 'PayPal'
                  ELSE 'Other' END AS p,
             CASE {_normalise_text_sql("device_type")} WHEN 'MOBILE' THEN 'Mobile'
                  WHEN 'DESKTOP' THEN 'Desktop' ELSE 'Other' END AS d,
             CASE is_weekend WHEN true THEN 'Weekend' WHEN false THEN 'Weekday'
                             ELSE 'Other' END AS t
      FROM {SALES} LEFT JOIN dim_date USING (date_id))
GROUP BY CUBE (p, d, t) HAVING count(*) > 0
"""

BRAND_MARGIN = f"""
SELECT brand, subcategory, count(*) AS sales, count(cost) AS costed_sales,
       coalesce(sum(cents) FILTER (cost IS NOT NULL), 0)::BIGINT AS revenue_cents,
       coalesce(sum(cost), 0)::BIGINT AS cost_cents, count(*) FILTER (cents < cost) AS loss_sales,
       (revenue_cents - cost_cents) / nullif(revenue_cents, 0) AS margin_rate
FROM (SELECT *, {_COST_CENTS} AS cost FROM {SALES} LEFT JOIN dim_product USING (product_id))
GROUP BY brand, subcategory
"""

MARGIN_AT_HISTORIC_COST = f"""
SELECT sale_id, cost_fetched_at, unit_cost, cents - {_COST_CENTS} AS margin_cents
FROM (SELECT s.*, f.fetched_at AS cost_fetched_at,
             CASE WHEN f.fetched_at IS NULL THEN p.unit_cost ELSE f.unit_cost END AS unit_cost
      FROM {DATED_SALES} AS s LEFT JOIN dim_product AS p ON p.product_id = s.product_id
      LEFT JOIN {dimension_snapshots("dim_product")} AS f
             ON f.product_id = s.product_id AND {utc_day("f.fetched_at")} <= s.date
      QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY f.fetched_at DESC) = 1)
"""

DISCOUNT_BANDS = f"""
SELECT subcategory,
       CASE WHEN discount = 0 THEN 'none' WHEN discount <= 0.1 THEN 'low'
            WHEN discount <= 0.2 THEN 'medium' ELSE 'high' END AS band,
       count(*) AS sales, avg(quantity) AS mean_quantity, sum(quantity * unit_price) AS list_amount,
       sum(quantity * unit_price * discount) AS discount_amount
FROM {SALES} LEFT JOIN dim_product USING (product_id)
WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price) AND discount BETWEEN 0 AND 1
GROUP BY subcategory, band
"""

TOP_PRODUCTS_PER_COUNTRY = f"""
SELECT country, year, quarter,
       (row_number() OVER (PARTITION BY country, year, quarter
                           ORDER BY revenue_cents DESC, product_id))::INT AS rank,
       product_id, product_name, units, revenue_cents
FROM (SELECT country, year(date)::INT AS year, quarter(date)::INT AS quarter, product_id,
             coalesce(sum(quantity), 0)::BIGINT AS units, sum(cents)::BIGINT AS revenue_cents
      FROM {DATED_SALES} LEFT JOIN dim_customer USING (customer_id)
      WHERE product_id IS NOT NULL GROUP BY ALL)
LEFT JOIN dim_product USING (product_id)
QUALIFY rank <= 10
"""

PRODUCT_ABC_CLASSES = f"""
SELECT * EXCLUDE (total),
       CASE WHEN (cumulative_cents - revenue_cents)::HUGEINT * 100 < total * 80 THEN 'A'
            WHEN (cumulative_cents - revenue_cents)::HUGEINT * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER ranked AS rank,
             (sum(revenue_cents) OVER ranked)::BIGINT AS cumulative_cents,
             sum(revenue_cents) OVER () AS total
      FROM (SELECT product_id, sum(cents)::BIGINT AS revenue_cents FROM {SALES}
            WHERE product_id IS NOT NULL GROUP BY product_id HAVING sum(cents) > 0)
      WINDOW ranked AS (ORDER BY revenue_cents DESC, product_id))
"""

SLOW_MOVING_PRODUCTS = f"""
WITH days AS (
    SELECT product_id, date, sold, count(sold) OVER (PARTITION BY product_id ORDER BY date) AS run
    FROM (SELECT product_id, DATE '2025-01-01' + unnest(range(365))::INT AS date FROM dim_product)
    LEFT JOIN (SELECT DISTINCT product_id, date, date AS sold FROM {DATED_SALES})
               USING (product_id, date)),
longest AS (
    SELECT product_id, count(*) AS length, min(date) AS idle_from
    FROM days WHERE sold IS NULL GROUP BY product_id, run
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY length DESC, idle_from) = 1)
SELECT product_id, count(sold)::INT AS selling_days, max(sold) AS last_sold,
       coalesce(length, 0)::INT AS idle_days, idle_from
FROM days LEFT JOIN longest USING (product_id) GROUP BY ALL
"""

CUSTOMER_RFM = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
     AS r_score,
          (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
          (1 + 5 * (rank() OVER (ORDER BY revenue_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT customer_id, (max(max(date)) OVER () - max(date))::INT AS recency_days,
             count(DISTINCT order_id) AS orders, sum(cents)::BIGINT AS revenue_cents
      FROM {CUSTOMER_SALES} GROUP BY customer_id)
"""

COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(date))::DATE AS cohort_month
          FROM {CUSTOMER_SALES} GROUP BY customer_id))
SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(cents)::BIGINT AS revenue_cents
FROM {CUSTOMER_SALES} JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
"""

CUSTOMER_RUNNING_SPEND = f"""
SELECT sale_id, customer_id, date, row_number() OVER history AS sale_number,
       (sum(cents) OVER history)::BIGINT AS running_cents,
       (date - lag(date) OVER history)::INT AS days_since_previous
FROM {CUSTOMER_SALES} WINDOW history AS (PARTITION BY customer_id ORDER BY date, sale_id)
"""

ROLLING_ACTIVE_CUSTOMERS = f"""
SELECT days.date, count(DISTINCT customer_id) FILTER (first_date = days.date) AS new_customers,
       count(DISTINCT customer_id) FILTER (s.date = days.date) AS active_1d,
       count(DISTINCT customer_id) FILTER (s.date > days.date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_28d
FROM {DAYS_OF_2025} AS days
LEFT JOIN (SELECT customer_id, date, min(date) OVER (PARTITION BY customer_id) AS first_date
           FROM {CUSTOMER_SALES}) AS s ON s.date BETWEEN days.date - 27 AND days.date
GROUP BY days.date
"""

ORDER_BASKETS = f"""
SELECT order_id, count(*) AS sales, coalesce(sum(quantity), 0)::BIGINT AS units,
       sum(cents)::BIGINT AS revenue_cents,
       list_sort(list_distinct(list(product_id))) AS product_ids,
       min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT customer_id) AS customers, count(DISTINCT store_id) AS stores,
       customers > 1 OR stores > 1 OR count(DISTINCT date) > 1 AS is_mixed
FROM {SALES} WHERE order_id IS NOT NULL GROUP BY order_id
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH baskets AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM {_BASKETS})
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       a.orders AS orders_a, b.orders AS orders_b, count(*) / a.orders AS confidence,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 3
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE baskets AS {_BASKETS},
occurrences (order_id, items, orders) AS (
    SELECT order_id, [product_id], count(*) OVER (PARTITION BY product_id) FROM baskets
    UNION ALL
    SELECT order_id, list_append(items, product_id), count(*) OVER (PARTITION BY items, product_id)
    FROM occurrences JOIN baskets USING (order_id) WHERE orders >= 20 AND product_id > items[-1])
SELECT DISTINCT array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size, orders
FROM occurrences WHERE orders >= 20 AND len(items) > 1
"""

PRODUCT_CENTRALITY = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT a.product_id AS source, b.product_id AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM {_BASKETS} AS a JOIN {_BASKETS} AS b
         ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id),
nodes AS MATERIALIZED (
    SELECT product_id, count(target) AS neighbours, count(*) OVER () AS n
    FROM (SELECT DISTINCT product_id FROM fact_sales WHERE product_id IS NOT NULL)
    LEFT JOIN edges ON source = product_id GROUP BY product_id),
moves AS MATERIALIZED (
    SELECT * FROM edges
    UNION ALL
    SELECT a.product_id, b.product_id, CASE WHEN a.neighbours = 0 THEN 1 / a.n ELSE 0 END
    FROM nodes AS a JOIN nodes AS b ON a.neighbours = 0 OR a.product_id = b.product_id),
scores (iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, target, 0.15 / (SELECT max(n) FROM nodes) + 0.85 * sum(score * share)
    FROM scores JOIN moves ON source = product_id WHERE iteration < 20 GROUP BY iteration, target)
SELECT product_id, neighbours, score FROM scores JOIN nodes USING (product_id) WHERE iteration = 20
"""
