"""Random samples and synthetic test tables, sized from the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import domains
from tillhouse.builders import synthetic
from tillhouse.days import year_bounds
from tillhouse.frames import union_dimensions
from tillhouse.functions.draws import uniform_amounts, integers, uniform_choice
from tillhouse.operators.dedupe import distinct_sales
from tillhouse.operators.sampling import stratified_sample
from tillhouse.plans.workspace import SALES_YEAR
from tillhouse.sources.tables import read_table, read_tables


def seeded_random_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible random quantity, price and payment method for each sale."""
    columns = {
        "drawn_quantity": integers(*domains.QUANTITY_RANGE),
        "drawn_price": uniform_amounts(*domains.UNIT_PRICE_RANGE),
        "drawn_payment": uniform_choice(domains.PAYMENT_METHODS),
    }
    sale_ids = read_table(spark, data_dir, "fact_sales").select("sale_id").distinct()
    return synthetic.with_random_columns(sale_ids, "sale_id", columns)


def build_test_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and union product, store and customer dimensions matching the source row counts."""
    return union_dimensions(
        synthetic.synthesize_dimensions(spark, _dimension_sizes(spark, data_dir))
    )


def build_test_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a source-sized fact table with foreign keys into source-sized dimensions."""
    row_count = read_table(spark, data_dir, "fact_sales").count()
    sizes = _dimension_sizes(spark, data_dir)
    return synthetic.synthesize_sales(
        spark, row_count, sizes, *year_bounds(SALES_YEAR), today=date(2026, 1, 5)
    )


def stratified_sales_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted 2% sample of sales, stratified by store."""
    sales = distinct_sales(
        read_table(spark, data_dir, "fact_sales"), "store_id", "date_id", "total_amount"
    )
    return stratified_sample(
        sales, "store_id", "sale_id", one_in=50, seed=synthetic.DEFAULT_SEED
    )


def _dimension_sizes(spark: SparkSession, data_dir: str) -> synthetic.DimensionSizes:
    tables = read_tables(spark, data_dir, "dim_product", "dim_store", "dim_customer")
    return synthetic.DimensionSizes(*[table.count() for table in tables])
