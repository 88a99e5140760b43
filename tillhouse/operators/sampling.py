"""Deterministic sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import integer_divide
from tillhouse.functions.draws import draw_uniform
from tillhouse.operators.joins import lookup
from tillhouse.storage import materialize

BUCKETS = 4096


def stratified_sample(
    df: DataFrame, stratum: str, key: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's n rows, with a ``weight`` summing to n.

    Selects the rows with the lowest hash of their unique ``key``, so the sample is independent of
    row order and cluster size. A histogram of the hashes identifies the cutoff bucket where each
    stratum reaches its sample size. Only rows up to and including that bucket are sorted, one
    bucket at a time. Null is treated as its own stratum.
    """
    bucketed_df = df.withColumns(
        {"group": F.struct(stratum), "draw": draw_uniform(seed, "sample", key)}
    )
    bucketed_df = bucketed_df.withColumn("bucket", F.floor(F.col("draw") * BUCKETS))

    stratum_window = Window.partitionBy(stratum)
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = integer_divide(stratum_size + (one_in - 1), one_in)
    preceding_count = F.sum("count").over(stratum_window.orderBy("bucket")) - F.col(
        "count"
    )
    cutoff_buckets = materialize(
        bucketed_df.groupBy(stratum, "bucket")
        .count()
        .withColumns(
            {
                "needed": sample_size - preceding_count,
                "weight": stratum_size / sample_size,
            }
        )
        .filter(F.col("needed").between(1, F.col("count")))
        .select(
            F.struct(stratum).alias("group"),
            F.col("bucket").alias("last"),
            "needed",
            "weight",
        )
    )

    rank_in_bucket = F.row_number().over(
        Window.partitionBy(stratum, "bucket").orderBy("draw", key)
    )
    return (
        lookup(bucketed_df, cutoff_buckets, "group", "inner")
        .filter(F.col("bucket") <= F.col("last"))
        .withColumn("place", rank_in_bucket)
        .filter((F.col("bucket") < F.col("last")) | (F.col("place") <= F.col("needed")))
        .select(*df.columns, "weight")
    )
