from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparison import to_sorted_rows
from tests.rows import TWO_DAY_SALES, make_df, make_sale, utc, values
from tillhouse.operators import cleaning
from tillhouse.operators.dedupe import dedupe


def test_dedupe_keeps_lowest_sale_id_per_order_including_null_order(spark):
    deduplicated_df = dedupe(
        make_df(spark, [make_sale(None, 10), *reversed(TWO_DAY_SALES)]).repartition(5)
    )
    assert values(deduplicated_df) == [1, 3, 5, 6]
    assert values(dedupe(deduplicated_df)) == [1, 3, 5, 6]


def test_dedupe_by_sale_id_removes_only_duplicates(spark):
    sales = make_df(spark, TWO_DAY_SALES * 2)
    assert values(dedupe(sales, keys=["sale_id"])) == [1, 2, 3, 4, 5, 6, 7]
    assert values(dedupe(sales, order_by=None), "order_id") == [None, 10, 11, 12]


def test_clean_sales_explodes_array_and_adds_timestamp_and_date_columns(spark):
    nested_df = make_df(spark, [make_sale(1, 1), make_sale(2, 2, 20250229)]).agg(
        F.collect_list(F.struct("*")).alias("array")
    )
    cleaned_df = cleaning.clean_sales(nested_df, at=utc(2026, 1, 1))
    assert "date_id" not in cleaned_df.columns
    result = cleaned_df.select(
        "sale_id", "date", "year", "month", "invalid_date_id", "processed_timestamp"
    )
    assert to_sorted_rows(result) == [
        (1, date(2025, 1, 31), 2025, 1, None, utc(2026, 1, 1)),
        (2, None, None, None, 20250229, utc(2026, 1, 1)),
    ]


def test_total_amount_is_correct_where_builtin_rounding_differs(spark):
    cases = [(1, 559.26, 0.25), (2, 377.75, 0.27), (2, 618.75, 0.25), (3, 711.75, 0.02)]
    sales = [
        make_sale(1, quantity=quantity, unit_price=price, discount=discount)
        for quantity, price, discount in cases
    ]
    totals = values(cleaning.with_total_amount(make_df(spark, sales)), "total_amount")
    assert totals == [419.44, 551.51, 928.12, 2092.55]


@pytest.mark.parametrize(
    ("parameter", "expected"),
    [
        (20250131, [1, 2, 3]),
        ("20250131", [1, 2, 3]),
        ("", [4, 5, 6, 7]),
        (None, [4, 5, 6, 7]),
        ("0", []),
        ("9" * 30, []),
    ],
)
def test_sales_for_date_defaults_to_today(spark, parameter, expected):
    result = values(
        cleaning.sales_for_date(
            make_df(spark, TWO_DAY_SALES), parameter, today=date(2025, 2, 1)
        )
    )
    assert result == expected


@pytest.mark.parametrize("parameter", ["2025-01-31", "today", "1.5"])
def test_rejects_non_integer_date_parameter(spark, parameter):
    with pytest.raises(ValueError):
        cleaning.sales_for_requests(
            make_df(spark, TWO_DAY_SALES), ["20250131", parameter]
        )


def test_batch_counts_include_duplicates(spark):
    result = to_sorted_rows(
        cleaning.count_batch_records(make_df(spark, TWO_DAY_SALES * 2), ["date_id"])
    )
    assert result == [(20250131, 6), (20250201, 8)]
