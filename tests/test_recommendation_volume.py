"""Tests for the volume of data the recommender shuffles and materializes."""

import random

import numpy as np

from tests.comparison import to_sorted_rows
from tests.rows import columns
from tillhouse.models import recommend, tastes
from tillhouse.storage import ScratchSpace


def test_blockwise_propagation_matches_per_purchase_propagation(spark, configure):
    rng = random.Random(0)
    histories = [
        range(400),
        *(rng.sample(range(450), rng.randint(1, 5)) for _ in range(900)),
    ]
    customer_ids, product_ids = zip(
        *(
            (customer_id, item)
            for customer_id, items in enumerate(histories)
            for item in items
        )
    )
    with ScratchSpace(spark) as scratch:
        history_df = scratch.store(
            columns(spark, customer_id=customer_ids, product_id=product_ids)
        )
        baseline_step = tastes.make_propagation_step(history_df, scratch)
        initial_df = scratch.store(baseline_step(None))
        expected = to_sorted_rows(baseline_step(initial_df))
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        actual = to_sorted_rows(
            tastes.make_propagation_step(history_df, scratch)(initial_df)
        )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-8)


def test_candidates_are_materialized_as_ranges_not_individual_rows(spark, monkeypatch):
    history_df = spark.range(600).selectExpr(
        "id DIV 2 AS customer_id", "id AS product_id"
    )
    products_df = history_df.selectExpr(
        "product_id", "1L AS buyers", "int(product_id % 2) AS cluster"
    )
    row_counts = []
    original_store = ScratchSpace.store

    def store_and_count(scratch: ScratchSpace, df):
        stored_df = original_store(scratch, df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(ScratchSpace, "store", store_and_count)
    with ScratchSpace(spark) as scratch:
        assert (
            recommend.select_top_products(history_df, products_df, 10, scratch).count()
            == 3000
        )
    assert max(row_counts) <= 2 * 600
