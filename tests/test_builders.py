"""Test the date dimension, synthetic table builders and sampling."""

import math
from datetime import date

import pandas as pd
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from tests.rows import values
from tillhouse import domains
from tillhouse.builders.calendar import build_dim_date
from tillhouse.builders.synthetic import with_random_columns
from tillhouse.days import day_keys, year_bounds
from tillhouse.functions.draws import integers
from tillhouse.operators.sampling import stratified_sample
from tillhouse.plans import samples
from tillhouse.sources.tables import read_table


def assert_uniform(observations: pd.Series | pd.DataFrame, cardinality: int) -> None:
    counts = observations.value_counts()
    expected = len(observations) / cardinality
    assert len(counts) == cardinality
    assert (counts - expected).abs().max() <= 5 * math.sqrt(expected) + 1


def test_dim_date_covers_full_year(spark):
    calendar = to_sorted_rows(build_dim_date(spark, *year_bounds(2025)))
    assert (len(calendar), sum(row[-1] for row in calendar)) == (365, 104)
    assert calendar[3] == (20250104, date(2025, 1, 4), 4, 1, 2025, 1, 5, True)
    assert calendar[-1] == (20251231, date(2025, 12, 31), 31, 12, 2025, 4, 2, False)


def test_dim_date_is_empty_for_reversed_range(spark):
    assert build_dim_date(spark, date(2025, 1, 2), date(2025, 1, 1)).isEmpty()


def test_random_values_depend_only_on_seed_column_and_key(spark):
    def generate_rows(df, seed: int = 42) -> list[tuple]:
        return to_sorted_rows(
            with_random_columns(df, "id", {"value": integers(1, 10**9)}, seed)
        )

    assert (
        generate_rows(spark.range(50, numPartitions=1))
        == generate_rows(spark.range(100).repartition(7))[:50]
    )
    assert not set(generate_rows(spark.range(50))) & set(
        generate_rows(spark.range(50), seed=43)
    )


def test_random_columns_are_uniform_and_independent(spark, large_dir):
    random_pdf = samples.seeded_random_columns(spark, large_dir).toPandas()
    assert random_pdf.sale_id.is_unique
    assert random_pdf.drawn_price.between(50, 1000).all()
    assert all(round(price, 2) == price for price in random_pdf.drawn_price)
    random_pdf["tenth"] = ((random_pdf.drawn_price - 50) // 95).clip(upper=9)
    assert_uniform(random_pdf.tenth, 10)
    assert_uniform(random_pdf[["drawn_quantity", "drawn_payment"]], 12)
    assert_uniform(random_pdf[["drawn_quantity", "drawn_payment", "tenth"]], 120)


def test_synthetic_dimensions_respect_value_domains(spark, large_dir):
    tables = dict(
        iter(
            samples.build_test_dimensions(spark, large_dir)
            .toPandas()
            .groupby("table_name")
        )
    )
    for name, table in tables.items():
        assert sorted(table.member_id) == list(
            range(1, read_table(spark, large_dir, name).count() + 1)
        )
    products = tables["dim_product"]
    stores = tables["dim_store"]
    customers = tables["dim_customer"]
    assert (
        products.product_name
        == products.subcategory + " " + products.member_id.astype(str)
    ).all()
    assert products.unit_cost.between(20, 300).all()
    assert_uniform(products[["subcategory", "brand"]], 100)
    assert (stores.store_name == "Store_" + stores.member_id.astype(str)).all()
    assert set(stores.state) <= {f"State_{number}" for number in range(1, 21)}
    assert_uniform(customers[["country", "language"]], 50)


def test_synthetic_sales_are_consistent(spark, medium_dir):
    sales = (
        samples.build_test_sales(spark, medium_dir).toPandas().sort_values("sale_id")
    )
    assert list(sales.sale_id) == list(
        range(1, read_table(spark, medium_dir, "fact_sales").count() + 1)
    )
    assert sales.notna().all(axis=None)
    assert set(sales.date_id[:200]) == {20260105}
    assert set(sales.date_id[200:]) == set(day_keys(*year_bounds(2025)))
    assert sales.order_id.between(1, math.ceil(len(sales) * 2 / 5)).all()
    assert set(sales.store_id) == set(
        range(1, read_table(spark, medium_dir, "dim_store").count() + 1)
    )
    assert sales.discount.between(*domains.DISCOUNT_RANGE).all()
    assert_uniform(sales[["quantity", "payment_method", "device_type"]], 24)
    unrounded_totals = sales.quantity * sales.unit_price * (1 - sales.discount)
    assert list(sales.total_amount) == [round(amount, 2) for amount in unrounded_totals]


def test_builders_match_row_counts_of_edge_case_tables(spark, awkward_dir):
    tables = generate_edge_case_tables()
    sale_ids = [row["sale_id"] for row in tables["fact_sales"]]
    random_df = samples.seeded_random_columns(spark, awkward_dir).dropna()
    assert values(random_df) == sorted(set(sale_ids))
    synthetic_sales = samples.build_test_sales(spark, awkward_dir).dropna()
    assert values(synthetic_sales) == list(range(1, len(sale_ids) + 1))
    row_counts = to_sorted_rows(
        samples.build_test_dimensions(spark, awkward_dir).groupBy("table_name").count()
    )
    assert row_counts == [
        (name, len(tables[name]))
        for name in ("dim_customer", "dim_product", "dim_store")
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_stratified_sample_allocates_proportionally_by_store(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sample = samples.stratified_sales_sample(spark, data_dir).toPandas().fillna(0)
    sales = (
        run_sql("SELECT DISTINCT sale_id, store_id, date_id FROM fact_sales", data_dir)
        .to_pandas()
        .fillna(0)
    )
    assert sample.sale_id.is_unique
    assert len(sample.merge(sales)) == len(sample)
    stratum_sizes = sales.groupby("store_id").size()
    assert dict(sample.groupby("store_id").size()) == dict((stratum_sizes + 49) // 50)
    assert dict(sample.groupby("store_id").weight.sum()) == pytest.approx(
        dict(stratum_sizes)
    )

    estimated_shares = sample.groupby(sample.date_id // 100).weight.sum() / len(sales)
    error = estimated_shares.sub(
        (sales.date_id // 100).value_counts(normalize=True), fill_value=0
    )
    assert error.abs().max() <= 3 / math.sqrt(len(sample))


def test_stratified_sample_is_independent_of_partitioning(spark):
    df = spark.range(2000).selectExpr("id", "nullif(id div 900, 1) AS stratum")
    assert_same_rows(
        *[
            stratified_sample(df.repartition(num_partitions), "stratum", "id", 50, 42)
            for num_partitions in (1, 7)
        ]
    )
