"""Duplicate detection for large sets of mostly unique hash keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import default_settings
from tillhouse.storage import ScratchSpace

KEYS_PER_SLICE = 50_000
# Each task builds one array per slice and by default falls back to sort-based aggregation at 128
# groups. Raise that threshold and bound memory with small input partitions instead.
LIST_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def find_duplicate_keys(
    df: DataFrame, key: str, scratch: ScratchSpace, keys_per_slice: int = KEYS_PER_SLICE
) -> DataFrame:
    """Return each duplicated value of ``key``, a non-null hash column, with its ``count``.

    Grouping by a nearly unique key shuffles every row individually. Instead, keys are bucketed
    into slices, shuffled as arrays and sorted so that duplicates are adjacent. Skewed slices fall
    back to a regular ``groupBy``, so no array is longer than twice ``keys_per_slice``.

    The input is scanned several times and should be materialized.
    """
    sliced_df = df.select(
        key, F.pmod(key, df.count() // keys_per_slice + 1).alias("slice")
    )
    slice_sizes = sliced_df.groupBy("slice").count()
    skewed_slices = F.broadcast(
        scratch.store(slice_sizes.filter(F.col("count") > 2 * keys_per_slice))
    )
    unskewed_duplicates = (
        sliced_df.join(skewed_slices, "slice", "left_anti")
        .groupBy("slice")
        .agg(F.sort_array(F.collect_list(key)).alias("keys"))
        .select("slice", "keys", F.posexplode_outer("keys").alias("place", key))
        .filter(F.col(key) == F.get("keys", F.col("place") - 1))
        .groupBy("slice", key)
        .agg((F.count("*") + 1).alias("count"))
        .drop("slice")
    )
    skewed_duplicates = (
        sliced_df.join(skewed_slices, "slice", "left_semi")
        .groupBy(key)
        .count()
        .filter("count > 1")
    )
    with default_settings(df.sparkSession, LIST_AGGREGATION_SETTINGS):
        return scratch.store(unskewed_duplicates.unionByName(skewed_duplicates))
