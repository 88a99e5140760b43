"""Expected results of the dimension plans."""

from tillhouse.plans.shared_sql import (
    DATED_SALES,
    dimension_snapshots,
    latest_dimension_snapshot,
    null_safe_equals,
)
from tillhouse.schemas import DIM_PRODUCT, DIMENSIONS


def _members_sql(table: str) -> str:
    key = DIMENSIONS[table].names[0]
    return f"SELECT '{table}' AS table_name, * RENAME ({key} AS member_id) FROM {latest_dimension_snapshot(table)}"


def _changes_sql(table: str) -> str:
    key, *attributes = DIMENSIONS[table].names
    diff_exprs = ", ".join(
        f"CASE WHEN s.{name} IS DISTINCT FROM f.{name} THEN '{name}' END"
        for name in attributes
    )
    return f"""
        SELECT '{table}' AS table_name, coalesce(s.{key}, f.{key}) AS member_id,
               CASE WHEN s.{key} IS NULL THEN 'added' WHEN f.{key} IS NULL THEN 'dropped'
                    WHEN NOT ({null_safe_equals("s", "f", attributes)}) THEN 'altered' END AS change,
               CASE WHEN change = 'altered' THEN concat_ws(',', {diff_exprs}) END AS changed_columns
        FROM {table} AS s FULL JOIN {latest_dimension_snapshot(table)} AS f ON s.{key} = f.{key}
        WHERE change IS NOT NULL"""


def _completed_dimension_sql(table: str) -> str:
    key = DIMENSIONS[table].names[0]
    return f"""
        SELECT '{table}' AS table_name, {key} AS member_id, origin, * EXCLUDE ({key}, origin)
        FROM (SELECT *, 'stored' AS origin FROM {table}
              UNION ALL
              SELECT * EXCLUDE (fetched_at), if(fetched_at IS NULL, 'placeholder', 'fetched')
              FROM (SELECT {key} FROM fact_sales WHERE {key} IS NOT NULL
                    EXCEPT SELECT {key} FROM {table})
              LEFT JOIN {dimension_snapshots(table)} USING ({key})
              QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC) = 1)"""


ADD_MISSING_MEMBERS = " UNION ALL BY NAME ".join(
    map(_completed_dimension_sql, ["dim_product", "dim_store", "dim_customer"])
)

LOAD_DIMENSIONS = " UNION ALL BY NAME ".join(map(_members_sql, DIMENSIONS))

DIMENSION_CHANGES = " UNION ALL ".join(
    map(_changes_sql, ["dim_product", "dim_store", "dim_customer"])
)

UPSERT_CUSTOMERS = f"""
WITH f AS {latest_dimension_snapshot("dim_customer")}
SELECT f.*, CASE WHEN s.customer_id IS NULL THEN 'inserted'
                 WHEN {null_safe_equals("s", "f", ["country", "language"])} THEN 'unchanged'
                 ELSE 'updated' END AS action
FROM f LEFT JOIN dim_customer AS s ON s.customer_id = f.customer_id
UNION ALL
SELECT *, 'retained' FROM dim_customer ANTI JOIN f USING (customer_id)
"""

PRODUCT_HISTORY = f"""
WITH fetches AS (
    SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS previous_at
    FROM (SELECT DISTINCT fetched_at FROM dimension_bundles)),
listed AS (SELECT * FROM {dimension_snapshots("dim_product")} JOIN fetches USING (fetched_at)),
starts AS (
    SELECT a.* FROM listed AS a
    ANTI JOIN listed AS b
         ON b.fetched_at = a.previous_at AND {null_safe_equals("a", "b", DIM_PRODUCT.names)}),
ends AS (
    SELECT a.product_id, a.fetched_at, min(later.fetched_at) AS valid_to
    FROM starts AS a JOIN fetches AS later ON later.fetched_at > a.fetched_at
    ANTI JOIN listed AS b
         ON b.fetched_at = later.fetched_at AND {null_safe_equals("a", "b", DIM_PRODUCT.names)}
    GROUP BY ALL)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY fetched_at))::INT
     AS version,
       product_name, category, subcategory, brand, unit_cost,
       fetched_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM starts LEFT JOIN ends USING (product_id, fetched_at)
"""

_CALENDAR_COLUMNS = """
strftime(d, '%Y%m%d')::BIGINT AS date_id, d AS full_date, day(d) AS day, month(d) AS month,
year(d) AS year, quarter(d) AS quarter, isodow(d) - 1 AS day_of_week, isodow(d) > 5 AS is_weekend
"""

BUILD_SALES_CALENDAR = f"""
SELECT {_CALENDAR_COLUMNS}
FROM (SELECT min(date) + unnest(range(max(date) - min(date) + 1))::INT AS d FROM {DATED_SALES})
"""

EXTEND_CALENDAR = f"""
SELECT {_CALENDAR_COLUMNS}
FROM (SELECT y, make_date(y, 1, 1) + unnest(range(366))::INT AS d
      FROM (SELECT DISTINCT year(date) AS y FROM {DATED_SALES}))
WHERE year(d) = y AND date_id NOT IN (SELECT stored.date_id FROM dim_date AS stored)
"""
