"""Evaluate models against held-out sales and simple baselines."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from tests.rows import columns, make_df, make_sale, values
from tillhouse.days import day_keys, to_day_key
from tillhouse.models import recommend
from tillhouse.models.demand import forecast_store_demand
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import segment_customers
from tillhouse.plans import estimates
from tillhouse.plans.estimates import CUTOFF
from tillhouse.plans.shared_sql import CUSTOMER_SALES, DATED_SALES, SALES
from tillhouse.sources.tables import read_table
from tillhouse.storage import ScratchSpace


def query(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (~labels).sum())


def k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = points[random.Random(seed).sample(range(len(points)), 5)]
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances.argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return squared_distances.min(axis=1).sum()


def query_purchases(data_dir: str, comparison_op: str) -> pd.DataFrame:
    pairs_sql = f"SELECT DISTINCT customer_id, product_id FROM {CUSTOMER_SALES}"
    return query(
        f"{pairs_sql} WHERE product_id IS NOT NULL AND date {comparison_op} '{CUTOFF}'",
        data_dir,
    )


@pytest.mark.parametrize(
    "predict",
    [
        lambda sales_df: forecast_store_demand(sales_df, date(2025, 1, 1), CUTOFF).drop(
            "actual"
        ),
        lambda sales_df: predict_repeat_purchases(sales_df, CUTOFF).drop(
            "bought_again"
        ),
        lambda sales_df: recommend.recommend_products(sales_df, CUTOFF),
    ],
    ids=["forecast", "repeat purchase", "recommendations"],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(spark, awkward_dir, predict):
    sales_df = read_table(spark, awkward_dir, "fact_sales")
    assert_same_rows(
        predict(sales_df), predict(sales_df.where(F.col("date_id") <= 20250930))
    )


def test_forecast_outperforms_mean_baseline(spark, large_dir):
    forecast_pdf = estimates.forecast_store_demand(spark, large_dir).toPandas()
    expected_pdf = query(
        f"""SELECT store_id, count(*) FILTER (date_id BETWEEN 20250101 AND 20250930) / 273
             AS baseline,
                   count(*) FILTER (date_id BETWEEN 20251001 AND 20251028) AS actual, 28 AS date
            FROM {DATED_SALES} WHERE store_id IS NOT NULL GROUP BY 1
            HAVING baseline > 0 ORDER BY 1""",
        large_dir,
    )
    store_summary_pdf = forecast_pdf.groupby("store_id", as_index=False).agg(
        {"baseline": "max", "actual": "sum", "date": "count"}
    )
    assert store_summary_pdf.to_numpy() == pytest.approx(expected_pdf.to_numpy())
    assert (forecast_pdf.forecast >= 0).all()
    absolute_errors = (
        forecast_pdf[["forecast", "baseline"]]
        .sub(forecast_pdf.actual, axis=0)
        .abs()
        .sum()
    )
    assert absolute_errors.forecast < 0.95 * absolute_errors.baseline


def test_forecast_learns_weekly_seasonality_despite_dirty_rows_and_outlier_day(spark):
    days = [date(2025, 7, 1) + timedelta(days=offset) for offset in range(120)]
    store_date_pairs = [
        (store_id, to_day_key(day))
        for day in days
        for store_id in (1, 2)
        for _ in range(
            store_id * (5 if day.weekday() == 5 else 1) * (50 if day == CUTOFF else 1)
        )
    ]
    store_date_pairs += [(None, 20250901), (1, None), (1, 20250931), (3, 20251002)]
    sales = [
        make_sale(sale_id, 1, date_key, store_id=store_id)
        for sale_id, (store_id, date_key) in enumerate(store_date_pairs)
    ]
    forecast_pdf = forecast_store_demand(
        make_df(spark, sales + sales[:99]), days[0], CUTOFF
    ).toPandas()
    assert len(forecast_pdf) == 2 * 28
    assert list(forecast_pdf.forecast) == pytest.approx(list(forecast_pdf.actual))


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_repeat_purchase_scores_meet_baseline_auc_and_are_calibrated(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    scores = estimates.repeat_purchase_scores(spark, data_dir)
    expected_sql = f"""SELECT customer_id, max(date) FILTER (date <= '{CUTOFF}') AS last_date,
                       bool_or(date_id BETWEEN 20251001 AND 20251231)
                FROM {CUSTOMER_SALES} GROUP BY 1 HAVING last_date IS NOT NULL"""
    assert_same_rows(scores.drop("probability"), run_sql(expected_sql, data_dir))
    scores = scores.toPandas()
    recency_auc = area_under_curve(scores.last_date, scores.bought_again)
    assert (
        area_under_curve(scores.probability, scores.bought_again) >= recency_auc - 0.01
    )
    assert abs(scores.probability.mean() - scores.bought_again.mean()) <= 0.07


def test_repeat_purchase_probability_defaults_to_half_without_training_data(spark):
    scores_df = predict_repeat_purchases(
        make_df(spark, [make_sale(1, 1, 20250930)]), CUTOFF
    )
    assert values(scores_df, "probability") == [0.5]


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    history_pdf = query_purchases(large_dir, "<=")
    holdout_pdf = query_purchases(large_dir, ">")
    popular_products = list(
        history_pdf.groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_pdf = pd.DataFrame(
        [
            (customer, product)
            for customer, purchased in history_pdf.groupby("customer_id")
            .product_id.agg(set)
            .items()
            for product in [
                product
                for product in popular_products[: len(purchased) + 10]
                if product not in purchased
            ][:10]
        ],
        columns=history_pdf.columns,
    )
    recommendations_pdf = estimates.recommend_products(spark, large_dir).toPandas()
    assert len(recommendations_pdf) == len(baseline_pdf)
    assert len(recommendations_pdf.merge(holdout_pdf)) > 1.2 * len(
        baseline_pdf.merge(holdout_pdf)
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(0)
    product_ranges = [range(start, start + 30) for start in (0, 25, 50)]
    histories = [
        rng.sample(rng.choice(product_ranges), rng.choice([1, 3, 20]))
        for _ in range(40)
    ]
    customer_ids, product_ids = zip(
        *(
            (customer, item)
            for customer, items in enumerate(histories)
            for item in items
        )
    )
    buyer_counts = Counter(product_ids)
    purchases_per_cluster = Counter(product // 25 for product in product_ids)

    def score_product(history: list[int], product: int) -> float:
        affinity = sum(purchased // 25 == product // 25 for purchased in history)
        prior = recommend.PRIOR_PURCHASES * (buyer_counts[product] / len(product_ids))
        return (
            affinity * (buyer_counts[product] / purchases_per_cluster[product // 25])
            + prior
        )

    expected = []
    for customer, history in enumerate(histories):
        ranked = sorted(
            (-score_product(history, product), product)
            for product in buyer_counts.keys() - history
        )
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(ranked[:10], 1)
        ]
    history = columns(spark, customer_id=customer_ids, product_id=product_ids)
    grouped_products = history.groupBy(
        "product_id", F.expr("product_id DIV 25 AS cluster")
    )
    with ScratchSpace(spark) as scratch:
        ranked = recommend.select_top_products(
            history, grouped_products.agg(F.count("*").alias("buyers")), 10, scratch
        )
        assert to_sorted_rows(ranked.drop("score")) == expected


def test_recommendations_capture_long_range_co_purchases(spark):
    rng = random.Random(0)
    date_keys = day_keys(date(2025, 1, 1), CUTOFF)
    # Customers who buy product 1000 or 1001 buy 2000 or 2001, respectively, after 40 other purchases.
    histories = [
        [1000 + cohort, *rng.sample(range(cohort, 240, 2), 40), 2000 + cohort]
        for cohort in [0, 1] * 40
    ]
    sales = [
        make_sale(
            customer * 100 + position,
            1,
            date_keys[position],
            customer_id=customer,
            product_id=product,
        )
        for customer, history in enumerate([[1000], [1001], *histories])
        for position, product in enumerate(history)
    ]
    recommendations_df = recommend.recommend_products(
        make_df(spark, sales), CUTOFF, top=1
    ).where("customer_id < 2")
    assert to_sorted_rows(recommendations_df.select("customer_id", "product_id")) == [
        (0, 2000),
        (1, 2001),
    ]


def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, awkward_dir):
    history_pdf = query_purchases(awkward_dir, "<=")
    recommendations_pdf = estimates.recommend_products(spark, awkward_dir).toPandas()
    assert recommendations_pdf.merge(history_pdf).empty
    assert set(recommendations_pdf.product_id) <= set(history_pdf.product_id)
    for customer, num_purchased in history_pdf.groupby("customer_id").size().items():
        customer_pdf = recommendations_pdf[recommendations_pdf.customer_id == customer]
        ranks = customer_pdf.sort_values(
            ["score", "product_id"], ascending=[False, True]
        )["rank"]
        assert list(ranks) == list(
            range(1, min(10, history_pdf.product_id.nunique() - num_purchased) + 1)
        )


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_segmentation_cost_is_close_to_best_of_ten_k_means_runs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    customers = estimates.customer_segments(spark, data_dir)
    features_sql = f"""SELECT customer_id, count(*),
                        count(*) FILTER (isfinite(discount) AND discount > 0) / count(*),
                        count(*) FILTER (device_type = 'Mobile') / count(*),
                        count(*) FILTER (payment_method = 'CreditCard') / count(*)
                 FROM {SALES} WHERE customer_id IS NOT NULL GROUP BY 1"""
    assert_same_rows(customers.drop("segment"), run_sql(features_sql, data_dir))

    customers = customers.toPandas()
    features_pdf = customers.filter(like="_share").assign(
        activity=np.log(customers.sales)
    )
    features_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    centroids = features_pdf.groupby(customers.segment).mean().to_numpy()
    squared_distances = ((features_pdf.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.97
    cost = squared_distances[np.arange(len(customers)), customers.segment].sum()
    assert cost <= 1.15 * min(
        k_means_cost(features_pdf.to_numpy(), seed) for seed in range(10)
    )


def test_identical_customers_share_one_segment(spark):
    sales_df = make_df(spark, [make_sale(i, customer_id=i) for i in range(3)])
    assert values(segment_customers(sales_df), "segment") == [0, 0, 0]
