"""Tests for PageRank iterations: aggregation keys and results with broadcast joins disabled."""

import re

import pytest

from tests.rows import columns, values
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.page_rank import page_rank


def test_iteration_aggregates_single_value_by_single_key(
    spark, no_broadcasts, written_plans
):
    # Basket IDs overlap with item IDs, and item 3 has no edges.
    baskets = Baskets(columns(spark, basket=[0, 0, 1, 1], item=[0, 1, 1, 2]))
    scores_df = page_rank(
        baskets, spark.range(4).toDF("item"), damping=0.5, iterations=1
    )
    assert values(scores_df, "score") == pytest.approx(
        [5 / 32, 7 / 32, 7 / 32, 13 / 32], rel=1e-12
    )
    aggregates = re.findall(
        r"HashAggregate\(keys=\[(.*?)\], functions=\[(.*?)\]", written_plans[-1]
    )
    assert aggregates
    assert not any("," in keys + functions for keys, functions in aggregates)
