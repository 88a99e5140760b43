"""Report tests with hand-computed results: ties, null groups, zero divisors and band boundaries."""

from datetime import date

import pytest

from tests.comparison import to_sorted_rows
from tests.rows import make_df, make_sale
from tillhouse.analytics.margins import brand_margin, aggregate_by_discount_band
from tillhouse.analytics.products import assign_abc_classes, top_products_per_country
from tillhouse.analytics.trends import compute_subcategory_growth
from tillhouse.quality.profiling import measure_dedupe_losses
from tillhouse.schemas import DIM_CUSTOMER, DIM_PRODUCT


@pytest.fixture
def products(spark):
    chair = {
        "product_id": 1,
        "product_name": "Stool",
        "subcategory": "Chair",
        "brand": "Oak",
    }
    return make_df(spark, [chair | {"unit_cost": 10.0}], DIM_PRODUCT)


@pytest.fixture
def sales(spark):
    """Return a factory that builds sales from field overrides and duplicates the first row."""

    def make_sales_df(*overrides: dict):
        rows = [
            make_sale(sale_id, **fields) for sale_id, fields in enumerate(overrides)
        ]
        return make_df(spark, [*rows, rows[0]])

    return make_sales_df


def test_discount_band_upper_bounds_are_inclusive(sales, products):
    discounts = [0.0, 0.1, 0.1001, 0.2, 0.2001, 1.0, 15.0, -0.1, None]
    sales_df = sales(
        *({"discount": discount} for discount in discounts),
        {"quantity": 0},
        {"product_id": 9},
    )
    assert to_sorted_rows(
        aggregate_by_discount_band(sales_df, products).drop(
            "mean_quantity", "list_amount"
        )
    ) == [
        (None, "none", 1, 0.0),
        ("Chair", "high", 2, pytest.approx(120.01)),
        ("Chair", "low", 1, 10.0),
        ("Chair", "medium", 2, pytest.approx(30.01)),
        ("Chair", "none", 1, 0.0),
    ]


def test_margin_excludes_uncosted_sales_and_break_even_is_not_a_loss(sales, products):
    overrides = [{"total_amount": amount} for amount in (10.0, 9.99, 40.01, None)]
    assert to_sorted_rows(
        brand_margin(sales(*overrides, {"product_id": None}), products)
    ) == [
        (None, None, 1, 0, 0, 0, 0, None),
        ("Oak", "Chair", 4, 3, 6000, 3000, 1, 0.5),
    ]


def test_growth_compares_with_previous_calendar_month(sales, products):
    sales_df = sales(
        {"date_id": 20241231},
        {"date_id": 20250101, "total_amount": 150.0},
        {"date_id": 20250101, "total_amount": 50.0, "product_id": None},
        {"date_id": 20250229},
        {"date_id": 20250301, "total_amount": 0.0},
    )
    assert to_sorted_rows(compute_subcategory_growth(sales_df, products)) == [
        (date(2024, 12, 1), "Chair", 10_000, 0, None, 1.0),
        (date(2025, 1, 1), None, 5000, 0, None, 0.25),
        (date(2025, 1, 1), "Chair", 15_000, 10_000, 0.5, 0.75),
        (date(2025, 3, 1), "Chair", 0, 0, None, None),
    ]


def test_top_products_breaks_ties_by_id_and_ranks_unmatched_products(
    spark, sales, products
):
    sales_df = sales(
        *({"product_id": product_id} for product_id in (7, 1, 3, None, None))
    )
    top_products_df = top_products_per_country(
        sales_df, make_df(spark, [], DIM_CUSTOMER), products, top=2
    )
    assert to_sorted_rows(top_products_df) == [
        (None, 2025, 1, 1, 1, "Stool", 1, 10_000),
        (None, 2025, 1, 2, 3, None, 1, 10_000),
    ]


def test_abc_classes_split_exactly_at_cumulative_share_thresholds(sales):
    amounts = {1: 80.0, 2: 15.0, 4: 2.5, 3: 2.5, 5: 0.0, 6: -1.0, None: 9.0}
    sales_df = sales(
        *(
            {"product_id": product_id, "total_amount": amount}
            for product_id, amount in amounts.items()
        )
    )
    assert to_sorted_rows(assign_abc_classes(sales_df)) == [
        (1, 8000, 1, 8000, "A"),
        (2, 1500, 2, 9500, "B"),
        (3, 250, 3, 9750, "C"),
        (4, 250, 4, 10_000, "C"),
    ]


def test_deduplicating_by_order_drops_later_month_of_cross_month_order(sales):
    sales_df = sales(
        {"total_amount": 1.0}, {"total_amount": 2.0}, {"date_id": 20250201}
    )
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    assert to_sorted_rows(measure_dedupe_losses(sales_df)) == [
        ("order", january, 3, 1, 400, 100, 1),
        ("order", february, 1, 0, 10_000, 0, 1),
        ("order_day", january, 3, 1, 400, 100, 1),
        ("order_day", february, 1, 1, 10_000, 10_000, 0),
        ("sale", january, 3, 2, 400, 300, 0),
        ("sale", february, 1, 1, 10_000, 10_000, 0),
    ]
