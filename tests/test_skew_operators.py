"""Tests that compare skew-handling operators with their standard Spark equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.rows import columns
from tillhouse.operators import joins
from tillhouse.operators.dedupe import distinct_sales
from tillhouse.operators.joins import HotKeys, lookup
from tillhouse.operators.running import with_running_aggregates
from tillhouse.session import parallelism
from tillhouse.sources.tables import read_table

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """DataFrame in which about a third of the rows have key 1 and another third have a null key."""
    rng = random.Random(0)
    return columns(
        spark,
        key=[rng.choice([1, None, rng.randint(2, 500)]) for _ in range(ROW_COUNT)],
        day=[rng.choice([None, 1, 2, 3]) for _ in range(ROW_COUNT)],
        id=rng.sample(range(-(10**15), 10**15), ROW_COUNT),
        amount=[rng.choice([None, rng.randint(-50, 100)]) for _ in range(ROW_COUNT)],
    )


def largest_task_share(df) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("partition_by", [["key"], []], ids=["grouped", "global"])
def test_running_aggregates_match_window_functions(spark, skewed, partition_by):
    partition_window = Window.partitionBy(partition_by)
    preceding_window = partition_window.orderBy("day", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = skewed.select(
        "*",
        F.coalesce(F.sum("amount").over(preceding_window), F.lit(0)),
        F.sum("amount").over(partition_window),
        F.max("id").over(preceding_window),
    )
    assert_same_rows(
        with_running_aggregates(
            skewed, partition_by, ["day", "id"], sums=["amount"], maxima=["id"]
        ),
        expected_df,
    )


def test_running_aggregates_spread_hot_keys_across_partitions(spark, skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        largest_task_share(
            with_running_aggregates(skewed, ["key"], ["id"], sums=["amount"])
        )
        < 0.3
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, no_broadcasts, how):
    lookup_df = columns(
        spark, key=list(range(1, 400)), label=[f"key {key}" for key in range(1, 400)]
    )
    assert_same_rows(
        lookup(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_hot_keys_are_estimated_from_sample_of_large_input(
    spark, large_dir, monkeypatch
):
    sales_df = distinct_sales(read_table(spark, large_dir, "fact_sales"), "customer_id")
    sales_df = sales_df.withColumn("customer_id", F.least("customer_id", F.lit(10_000)))
    exact_salts = HotKeys.find(sales_df, "customer_id").salts
    monkeypatch.setattr(joins, "COUNTED_BYTES", 100_000)
    hottest_key = max(exact_salts, key=exact_salts.get)
    estimated_salts = HotKeys.find(sales_df, "customer_id").salts
    assert estimated_salts[hottest_key] == pytest.approx(
        exact_salts[hottest_key], rel=0.1, abs=1
    )


def test_only_hot_keys_are_salted_and_bucket_size_is_bounded(spark, skewed):
    hot_keys = HotKeys.find(skewed, "key")
    assert len(hot_keys.salts) == 2
    max_bucket_size = (
        hot_keys.spread(skewed)
        .groupBy(hot_keys.join_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_size < ROW_COUNT / parallelism(spark) / 2
