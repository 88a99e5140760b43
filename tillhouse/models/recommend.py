"""Product recommendations from clusters of products that the same customers buy.

Product embeddings come from a few iterations of averaging over buyers' full purchase histories,
which finds the leading singular vectors of the purchase graph, and are then clustered. A product's
score is the customer's affinity for its cluster times the product's share of that cluster's
purchases. All purchases are used, and the cost is linear in their number.
"""

from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.days import to_day_key
from tillhouse.functions.columns import coalesce_zero
from tillhouse.models.tastes import EMBEDDING_COLUMNS, make_propagation_step
from tillhouse.operators.dedupe import with_valid_date
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import with_running_aggregates
from tillhouse.session import parallelism
from tillhouse.storage import ScratchSpace

EMBEDDING_ITERATIONS = 4
PRODUCTS_PER_CLUSTER = 100
MAX_CLUSTERS = 256
# Weight, in purchases, of the prior that smooths customer affinities towards cluster popularity.
PRIOR_PURCHASES = 20
# Id (``shelf``) of the catalogue-wide ranking. Every product is ranked here and in its cluster.
WHOLE_CATALOGUE = -1
# A rank key (``spot``) packs a ranking id into its high bits and a popularity rank into these.
RANK_BITS = 40
CANDIDATES_PER_TASK = 1_000_000


def recommend_products(sales: DataFrame, cutoff: date, top: int = 10) -> DataFrame:
    """Return each customer's ``top`` products, excluding those purchased by the cut-off."""
    past_sales = with_valid_date(sales.filter(F.col("date_id") <= to_day_key(cutoff)))
    with ScratchSpace(sales.sparkSession) as scratch:
        history = scratch.store(
            past_sales.select("customer_id", "product_id").dropna().distinct()
        )
        products = cluster_products(history, scratch)
        return scratch.keep(select_top_products(history, products, top, scratch))


def cluster_products(history: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each product's number of ``buyers`` and its ``cluster``, given distinct purchases."""
    propagate = make_propagation_step(history, scratch)
    embeddings = None
    for iteration in range(EMBEDDING_ITERATIONS):
        embeddings, num_products = scratch.store_measured(
            propagate(embeddings), F.count("*")
        )
        if num_products < 2 * PRODUCTS_PER_CLUSTER:
            return embeddings.select("product_id", "buyers", F.lit(0).alias("cluster"))
        # Skip the final whitening to keep the variance, which is high only where preferences differ.
        embeddings = _centre_embeddings(embeddings)
        embeddings = scratch.store(
            _whiten_embeddings(embeddings)
            if iteration < EMBEDDING_ITERATIONS - 1
            else embeddings
        )
    features = embeddings.withColumn(
        "features", array_to_vector(F.array(*EMBEDDING_COLUMNS, F.lit(1e-9)))
    )
    num_clusters = min(num_products // PRODUCTS_PER_CLUSTER, MAX_CLUSTERS)
    kmeans = KMeans(
        k=num_clusters, distanceMeasure="cosine", weightCol="buyers", maxIter=10, seed=0
    )
    clustered = kmeans.fit(features).transform(features)
    return scratch.store(
        clustered.select("product_id", "buyers", F.col("prediction").alias("cluster"))
    )


def select_top_products(
    history: DataFrame, products: DataFrame, top: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each customer's exact ``top`` unpurchased products by score.

    The highest scores are among the ``top`` most popular unpurchased products of each cluster the
    customer has bought from, and of the whole catalogue. Only those candidates are scored. They are
    shuffled as ranges of rank keys and exploded after repartitioning by customer.
    """
    ranking_ids = F.explode(F.array("cluster", F.lit(WHOLE_CATALOGUE))).alias("shelf")
    ranked = products.select(
        "*", ranking_ids, F.lit(1).alias("place"), (-F.col("buyers")).alias("order")
    )
    ranked = with_running_aggregates(
        ranked, ["shelf"], ["order", "product_id"], sums=["place", "buyers"]
    )
    share = (F.col("buyers") / F.col("buyers_total")).alias("share")
    rank_key = (_base_rank_key() + F.col("place_before")).alias("spot")
    ranked = scratch.store(ranked.select("product_id", "buyers", rank_key, share))

    ranges, num_ranges = scratch.store_measured(
        _find_unpurchased_ranges(history, ranked, top, scratch), F.count("*")
    )
    rank_keys = F.explode(F.sequence("first", "last")).alias("spot")
    candidate_keys = ranges.select("first", "last").distinct().select(rank_keys)
    candidate_products = scratch.store(ranked.join(candidate_keys, "spot", "left_semi"))
    num_partitions = max(
        parallelism(history.sparkSession), num_ranges * top // CANDIDATES_PER_TASK
    )
    candidates = ranges.repartition(num_partitions, "customer_id").select(
        "customer_id", "owned_total", rank_keys
    )
    in_cluster = F.shiftright("spot", RANK_BITS) != WHOLE_CATALOGUE
    affinity_score = F.when(in_cluster, F.col("owned_total") * F.col("share"))
    popularity = F.col("buyers") / products.agg(F.sum("buyers")).scalar()
    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        lookup(candidates, candidate_products, "spot", "inner")
        .withColumn(
            "score", coalesce_zero(affinity_score) + PRIOR_PURCHASES * popularity
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(score_window))
        .filter(F.col("rank") <= top)
        .select("customer_id", "rank", "product_id", "score")
    )


def _base_rank_key() -> Column:
    return F.shiftleft(F.col("shelf").cast("long"), RANK_BITS)


def _find_unpurchased_ranges(
    history: DataFrame, ranked: DataFrame, top: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the first ``top`` unpurchased keys per customer and ranking, as inclusive ranges."""
    rank_keys = scratch.store(
        ranked.groupBy("product_id").agg(F.collect_list("spot").alias("spots"))
    )
    purchased = (
        lookup(history, rank_keys, "product_id")
        .select(
            "customer_id", F.explode("spots").alias("spot"), F.lit(1).alias("owned")
        )
        .withColumn("shelf", F.shiftright("spot", RANK_BITS))
    )
    purchased = with_running_aggregates(
        purchased, ["customer_id", "shelf"], ["spot"], ["owned"], ["spot"]
    )
    rank_key = F.col("spot")
    num_preceding = F.col("owned_before")
    num_purchased = F.col("owned_total")
    # Each purchased product extends the upper bound by one rank.
    upper_bound = _base_rank_key() + (top - 1)
    gap = F.struct(
        F.coalesce(F.col("spot_before") + 1, _base_rank_key()).alias("first"),
        F.least(rank_key - 1, upper_bound + num_preceding).alias("last"),
    )
    tail = F.struct(
        (rank_key + 1).alias("first"), (upper_bound + num_purchased).alias("last")
    )
    ranges = F.inline(F.array(gap, F.when(num_preceding == num_purchased - 1, tail)))
    return purchased.select("customer_id", num_purchased, ranges).filter(
        F.col("first") <= F.col("last")
    )


def _centre_embeddings(embeddings: DataFrame) -> DataFrame:
    means = embeddings.groupBy().avg(*EMBEDDING_COLUMNS).first()
    return embeddings.withColumns(
        {dim: F.col(dim) - means[i] for i, dim in enumerate(EMBEDDING_COLUMNS)}
    )


def _whiten_embeddings(embeddings: DataFrame) -> DataFrame:
    """Apply PCA whitening to centred embeddings so repeated averaging does not collapse them."""
    by_dim = embeddings.select(
        F.posexplode(F.array(EMBEDDING_COLUMNS)).alias("row", "value"),
        *EMBEDDING_COLUMNS,
    ).groupBy("row")
    covariances = sorted(
        by_dim.agg(
            *[F.expr(f"avg(value * {dim})") for dim in EMBEDDING_COLUMNS]
        ).collect()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.array(covariances)[:, 1:])
    whitening_matrix = eigenvectors / np.sqrt(eigenvalues.clip(1e-18))

    def project(weights: np.ndarray) -> Column:
        terms = [
            f"{dim} * {weight:.6e}"
            for dim, weight in zip(EMBEDDING_COLUMNS, weights, strict=True)
        ]
        return F.expr(" + ".join(terms))

    return embeddings.withColumns(
        dict(zip(EMBEDDING_COLUMNS, map(project, whitening_matrix.T), strict=True))
    )
