"""Tests that compare sketch-based estimates with exact values."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import to_sorted_rows, run_sql
from tillhouse.analytics.sketches import estimate_store_overlap
from tillhouse.plans import estimates, estimates_sql


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_customers(spark, data_dir):
    exact = {
        row[:3]: row[3]
        for row in to_sorted_rows(
            run_sql(estimates_sql.EXACT_DISTINCT_CUSTOMERS, data_dir)
        )
    }
    estimated = {
        row[:3]: row[3]
        for row in to_sorted_rows(estimates.approx_distinct_customers(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


def test_order_value_quantiles(spark, data_dir):
    exact = dict(to_sorted_rows(run_sql(estimates_sql.EXACT_ORDER_VALUES, data_dir)))
    quantiles = to_sorted_rows(estimates.approx_order_value_quantiles(spark, data_dir))
    assert {row[:2] for row in quantiles} == {
        (country, percentile)
        for country in exact
        for percentile in (25, 50, 75, 90, 99)
    }
    for country, percentile, order_count, value in quantiles:
        assert order_count == len(exact[country])
        ranks = range(
            bisect_left(exact[country], value) + 1,
            bisect_right(exact[country], value) + 1,
        )
        assert (
            min(abs(rank - percentile * order_count / 100) for rank in ranks)
            <= 0.002 * order_count + 1
        )


def test_heavy_hitters(spark, data_dir):
    [(total_rows,)] = to_sorted_rows(
        run_sql("SELECT count(*) FROM fact_sales", data_dir)
    )
    exact = to_sorted_rows(run_sql(estimates_sql.EXACT_KEY_COUNTS, data_dir))
    actual = to_sorted_rows(estimates.approx_heavy_hitters(spark, data_dir))
    assert actual == [row for row in exact if row[2] * 500 >= total_rows]


def test_store_overlap(spark, data_dir, monkeypatch):
    monkeypatch.setattr("tillhouse.analytics.sketches.STORES_PER_BLOCK", 5)
    buyers_by_store = {
        store_id: set(customer_ids)
        for store_id, customer_ids in to_sorted_rows(
            run_sql(estimates_sql.EXACT_STORE_BUYERS, data_dir)
        )
    }
    pairs = to_sorted_rows(estimates.approx_store_overlap(spark, data_dir))
    assert [pair[:2] for pair in pairs] == list(
        combinations(sorted(buyers_by_store), 2)
    )
    for store_a, store_b, estimated_intersection, estimated_union in pairs:
        exact_union = len(buyers_by_store[store_a] | buyers_by_store[store_b])
        assert (
            abs(
                estimated_intersection
                - len(buyers_by_store[store_a] & buyers_by_store[store_b])
            )
            <= 0.02 * exact_union + 1
        )
        assert abs(estimated_union - exact_union) <= 0.05 * exact_union + 1


def test_store_overlap_beyond_sketch_capacity(spark):
    customer_id_ranges = {1: (0, 200_000), 2: (100_000, 300_000), 3: (0, 200_000)}
    sales_dfs = [
        spark.range(*id_range).selectExpr(
            f"{store_id}L AS store_id", "id AS customer_id"
        )
        for store_id, id_range in customer_id_ranges.items()
    ]
    estimated = np.array(
        to_sorted_rows(
            estimate_store_overlap(sales_dfs[0].union(sales_dfs[1]).union(sales_dfs[2]))
        )
    )
    exact = np.array(
        [(1, 2, 100_000, 300_000), (1, 3, 200_000, 200_000), (2, 3, 100_000, 300_000)]
    )
    assert (abs(estimated - exact) <= 0.02 * exact[:, 3:]).all()
