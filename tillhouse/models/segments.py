"""Customer segmentation by purchase behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.measures import sale_count
from tillhouse.functions.money import is_finite
from tillhouse.operators.dedupe import distinct_sales
from tillhouse.session import run_concurrently
from tillhouse.storage import cached, materialize, materialize_with_count


def segment_customers(
    sales: DataFrame, num_segments: int = 5, restarts: int = 8, seed: int = 42
) -> DataFrame:
    """Cluster buyers by activity and by their shares of discounted, mobile and credit card sales.

    k-means runs on the distinct standardised feature vectors, weighted by customer count, as these
    are far fewer than the customers. Restarts run concurrently and the lowest-cost model is kept.
    """
    conditions = {
        "discount_share": is_finite("discount") & (F.col("discount") > 0),
        "mobile_share": F.col("device_type") == "Mobile",
        "credit_share": F.col("payment_method") == "CreditCard",
    }
    customers, num_customers = materialize_with_count(
        _build_behaviour_features(sales, conditions)
    )
    if num_customers == 0:
        return customers.withColumn("segment", F.lit(0))

    features = customers.withColumn(
        "habits", array_to_vector(F.array(F.log("sales"), *conditions))
    )
    scaler = StandardScaler(inputCol="habits", outputCol="features", withMean=True).fit(
        features
    )
    distinct_features = materialize(features.groupBy("habits").count())
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        solver="row",
        maxIter=50,
        tol=0.005,
    )
    param_maps = [{kmeans.seed: seed + attempt} for attempt in range(restarts)]
    with cached(scaler.transform(distinct_features)) as training_set:
        models = run_concurrently(
            sales.sparkSession, partial(kmeans.fit, training_set), param_maps
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaler.transform(features)).select(
        *customers.columns, "segment"
    )


def _build_behaviour_features(
    sales: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    flags = [condition.alias(name) for name, condition in conditions.items()]
    return (
        distinct_sales(sales.filter(F.isnotnull("customer_id")), "customer_id", *flags)
        .groupBy("customer_id")
        .agg(
            sale_count(),
            *[(F.count_if(name) / F.count("*")).alias(name) for name in conditions]
        )
    )
