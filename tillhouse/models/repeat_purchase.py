"""Repeat-purchase propensity model."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import with_valid_date
from tillhouse.storage import cached, materialize

# Added to the denominator of each rate, so that a single purchase does not inflate it.
SMOOTHING_DAYS = 60


def predict_repeat_purchases(
    sales: DataFrame, cutoff: date, horizon_days: int = 92
) -> DataFrame:
    """Return each customer's ``probability`` of buying within the horizon, and the actual outcome.

    A logistic regression is trained on a snapshot one horizon before the cut-off, so its labels do
    not leak later data. The features are purchase frequency and recency relative to the customer's
    own purchase rate.
    """
    purchases = with_valid_date(sales.filter(F.isnotnull("customer_id")))
    purchase_days = materialize(purchases.select("customer_id", "date").distinct())
    customers = _build_customer_features(purchase_days, cutoff, horizon_days)
    training_set = _build_customer_features(
        purchase_days, cutoff - timedelta(days=horizon_days), horizon_days
    )
    probability = _fit_purchase_probability(training_set).alias("probability")
    return customers.select("customer_id", "last_date", probability, "bought_again")


def _fit_purchase_probability(customers: DataFrame) -> Column:
    """Return the model as an expression of ``features``, or a smoothed rate if a class is empty."""
    label = F.col("bought_again").cast("double").alias("label")
    with cached(
        customers.select(array_to_vector("features").alias("features"), label)
    ) as examples:
        total, positives = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if positives in (0, total):
            return F.lit((positives + 1) / (total + 2))
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)
    terms = [
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_customer_features(
    purchase_days: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build ``features`` and the ``bought_again`` label for customers who bought by ``as_of``."""
    past_date = F.when(F.col("date") <= as_of, F.col("date"))
    in_horizon = F.datediff("date", F.lit(as_of)).between(1, horizon_days)
    lifetime_rate = F.col("visits") / (
        F.datediff(F.lit(as_of), "first_date") + SMOOTHING_DAYS
    )
    active_rate = F.col("visits") / (
        F.datediff("last_date", "first_date") + SMOOTHING_DAYS
    )
    visits_missed = active_rate * F.datediff(F.lit(as_of), "last_date")
    return (
        purchase_days.groupBy("customer_id")
        .agg(
            F.count(past_date).alias("visits"),
            F.min(past_date).alias("first_date"),
            F.max(past_date).alias("last_date"),
            F.bool_or(in_horizon).alias("bought_again"),
        )
        .filter(F.col("visits") > 0)
        .withColumn("features", F.array(F.log(lifetime_rate), F.log1p(visits_missed)))
    )
