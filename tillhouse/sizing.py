"""Broadcast and partition sizing based on the query planner's size estimates."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from tillhouse.session import default_settings, parallelism, shuffle_partitions

MEGABYTE = 1 << 20
# Spark's default target size for a shuffle partition, and the smallest size that justifies a task.
MAX_TASK_BYTES = 64 * MEGABYTE
MIN_TASK_BYTES = 1 * MEGABYTE
# Parquet data expands about 10x when read into memory.
STORED_BYTES_PER_TASK = 16 * MEGABYTE
# Approximate ratio of shuffle size to Parquet size for the same rows.
SHUFFLE_GROWTH = 4


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the DataFrame's input sources, in bytes."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )


def balanced_write_settings(rows: DataFrame) -> AbstractContextManager:
    """Temporarily tune AQE so that a rebalanced write uses the whole cluster.

    By default, a skewed day or month partition is split only above 64 MB, and small partitions are
    coalesced into one task even though each needs its own file. Large inputs are unaffected.
    """
    bytes_per_task = input_bytes(rows) // parallelism(rows.sparkSession)
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            min(max(bytes_per_task, MIN_TASK_BYTES), MAX_TASK_BYTES)
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16kb",
    }
    return default_settings(rows.sparkSession, settings)


def shuffle_partition_settings(rows: DataFrame) -> AbstractContextManager:
    """Temporarily scale the shuffle partition count to the input, unless the session sets it.

    Intended for cached DataFrames, whose partition count AQE cannot change afterwards.
    """
    num_partitions = max(
        parallelism(rows.sparkSession), input_bytes(rows) // STORED_BYTES_PER_TASK
    )
    return default_settings(
        rows.sparkSession, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def small_task_settings(rows: DataFrame) -> AbstractContextManager:
    """Temporarily limit partition size so that more input yields more tasks, not larger ones.

    Intended for high-cardinality aggregations, whose hash tables take about 20x the bytes a task
    reads. Explicit session settings take precedence.
    """
    spark = rows.sparkSession
    num_partitions = input_bytes(rows) * SHUFFLE_GROWTH // STORED_BYTES_PER_TASK
    settings = {
        "spark.sql.files.maxPartitionBytes": str(STORED_BYTES_PER_TASK),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(STORED_BYTES_PER_TASK),
    }
    # The upper bound excludes sources of unknown size, for which the planner reports the maximum.
    if shuffle_partitions(spark) < num_partitions < 2**24:
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            num_partitions
        )
    return default_settings(spark, settings)
