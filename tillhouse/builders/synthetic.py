"""Synthetic test tables of any size that follow the star schema's value domains.

Output is deterministic across clusters.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import domains
from tillhouse.days import day_count
from tillhouse.frames import conform_to_schema, create_empty_df
from tillhouse.functions.dates import date_to_key, today_key
from tillhouse.functions.draws import (
    Distribution,
    uniform_amounts,
    integers,
    uniform_numbered_labels,
    uniform_choice,
    draw_uniform,
)
from tillhouse.operators.cleaning import with_total_amount
from tillhouse.schemas import DIMENSIONS, FACT_SALES

DEFAULT_SEED = 42
# Number of sales dated today, so that a daily ingest has data to fetch.
SALES_DATED_TODAY = 200


@dataclass(frozen=True)
class DimensionSizes:
    products: int = 50
    stores: int = 100
    customers: int = 2000


def with_random_columns(
    df: DataFrame,
    key_col: str,
    distributions: Mapping[str, Distribution],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add independent random columns; each value depends only on seed, column and key."""
    return df.withColumns(
        {
            name: sample(draw_uniform(seed, f"{key_col}/{name}", key_col))
            for name, sample in distributions.items()
        }
    )


def _generate_random_table(
    spark: SparkSession,
    key_col: str,
    num_rows: int,
    seed: int,
    **distributions: Distribution,
) -> DataFrame:
    return with_random_columns(
        spark.range(1, num_rows + 1).toDF(key_col), key_col, distributions, seed
    )


def synthesize_dimensions(
    spark: SparkSession, sizes: DimensionSizes, seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Generate product, store and customer dimensions with consecutive ids starting at 1."""
    products = _generate_random_table(
        spark,
        "product_id",
        sizes.products,
        seed,
        subcategory=uniform_choice(domains.SUBCATEGORIES),
        brand=uniform_numbered_labels("Brand_", domains.BRAND_COUNT),
        unit_cost=uniform_amounts(*domains.UNIT_COST_RANGE),
    ).withColumns(
        {
            "product_name": F.concat_ws(" ", "subcategory", "product_id"),
            "category": F.lit(domains.CATEGORY),
        }
    )
    stores = _generate_random_table(
        spark,
        "store_id",
        sizes.stores,
        seed,
        city=uniform_numbered_labels("City_", domains.CITY_COUNT),
        state=uniform_numbered_labels("State_", domains.STATE_COUNT),
        country=uniform_choice(domains.COUNTRIES),
    ).withColumn("store_name", F.concat_ws("_", F.lit("Store"), "store_id"))
    customers = _generate_random_table(
        spark,
        "customer_id",
        sizes.customers,
        seed,
        country=uniform_choice(domains.COUNTRIES),
        language=uniform_choice(domains.LANGUAGES),
    )
    tables = {"dim_product": products, "dim_store": stores, "dim_customer": customers}
    return {
        name: conform_to_schema(table, DIMENSIONS[name])
        for name, table in tables.items()
    }


def synthesize_sales(
    spark: SparkSession,
    num_rows: int,
    sizes: DimensionSizes,
    start_date: date,
    end_date: date,
    today: date | None = None,
    num_sales_today: int = SALES_DATED_TODAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a fact table with valid keys, consistent amounts and two order ids per five sales."""
    if num_rows == 0:
        return create_empty_df(spark, FACT_SALES)
    num_orders = (2 * num_rows + 4) // 5
    sales = _generate_random_table(
        spark,
        "sale_id",
        num_rows,
        seed,
        order_id=integers(1, num_orders),
        day_number=integers(0, day_count(start_date, end_date) - 1),
        product_id=integers(1, sizes.products),
        customer_id=integers(1, sizes.customers),
        store_id=integers(1, sizes.stores),
        quantity=integers(*domains.QUANTITY_RANGE),
        unit_price=uniform_amounts(*domains.UNIT_PRICE_RANGE),
        discount=uniform_amounts(*domains.DISCOUNT_RANGE),
        payment_method=uniform_choice(domains.PAYMENT_METHODS),
        device_type=uniform_choice(domains.DEVICE_TYPES),
    )
    random_date_key = date_to_key(
        F.date_add(F.lit(start_date), F.col("day_number").cast("int"))
    )
    date_id = F.when(F.col("sale_id") <= num_sales_today, today_key(today)).otherwise(
        random_date_key
    )
    return conform_to_schema(
        with_total_amount(sales.withColumn("date_id", date_id)), FACT_SALES
    )
