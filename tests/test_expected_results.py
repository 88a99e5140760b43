"""Compare every plan that has a SQL equivalent against its reference query."""

import json

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, to_sorted_rows, run_sql
from tillhouse.plans import (
    audits_sql,
    dimensions_sql,
    estimates_sql,
    exchange_sql,
    loading_sql,
    reports_sql,
    streams_sql,
    upkeep_sql,
)
from tillhouse.plans.catalog import PLANS
from tillhouse.plans.shared_sql import RECORDS

SQL_MODULES = [
    loading_sql,
    upkeep_sql,
    dimensions_sql,
    exchange_sql,
    audits_sql,
    reports_sql,
    streams_sql,
    estimates_sql,
]
EXPECTED_SQL = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in PLANS
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_plan_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(PLANS[name](spark, awkward_dir), EXPECTED_SQL[name], awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "historical_load_monthly_revenue",
        "wide_sales_table",
        "price_outliers",
        "margin_at_historic_cost",
        "products_bought_together",
    ],
)
def test_plan_matches_sql_without_broadcast_joins(
    spark, small_dir, no_broadcasts, name
):
    assert_matches_sql(PLANS[name](spark, small_dir), EXPECTED_SQL[name], small_dir)


@pytest.mark.parametrize(
    "name",
    ["recompute_total_amount", "raw_file_manifest", "brand_margin", "import_sales_csv"],
)
def test_plan_matches_sql_without_ansi_mode(spark, awkward_dir, configure, name):
    configure("spark.sql.ansi.enabled", "false")
    assert_matches_sql(PLANS[name](spark, awkward_dir), EXPECTED_SQL[name], awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "ingest_day",
        "upsert_corrected_sales",
        "profile_sales_columns",
        "customer_rfm",
        "frequent_product_sets",
        "raw_zone_gaps",
    ],
)
def test_plan_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(PLANS[name](spark, empty_dir), EXPECTED_SQL[name], empty_dir)


@pytest.mark.parametrize(
    ("name", "sql", "batch"),
    [
        ("daily_load_end_to_end", loading_sql.DAILY_LOAD_UNSTAMPED, ["date"]),
        ("process_raw_files", loading_sql.FILES_PROCESSED_UNSTAMPED, ["file_id"]),
        ("stream_process_raw", loading_sql.FILES_PROCESSED_UNSTAMPED, ["file_id"]),
        ("backfill_processed", loading_sql.YEAR_PROCESSED_UNSTAMPED, []),
    ],
    ids=["days", "files", "stream", "year"],
)
def test_load_matches_sql_with_one_timestamp_per_batch(
    spark, awkward_dir, name, sql, batch
):
    result_df = PLANS[name](spark, awkward_dir)
    assert_matches_sql(result_df.drop("processed_timestamp"), sql, awkward_dir)
    assert result_df.filter(F.isnull("processed_timestamp")).isEmpty()
    timestamp_counts_df = result_df.groupBy(batch).agg(
        F.count_distinct("processed_timestamp").alias("stamps")
    )
    assert timestamp_counts_df.filter("stamps <> 1").isEmpty()


def test_compaction_preserves_rows_and_writes_one_file_per_partition(
    spark, awkward_dir
):
    result_df = PLANS["compact_processed_sales"](spark, awkward_dir)
    assert_matches_sql(
        result_df.drop("files_before", "files_after"),
        upkeep_sql.COMPACTED_ROWS,
        awkward_dir,
    )
    assert all(1 == row.files_after <= row.files_before for row in result_df.collect())


def test_landed_records_match_feed_responses(spark, awkward_dir):
    result_df = PLANS["land_feed_unchanged"](spark, awkward_dir)
    assert_matches_sql(
        result_df.drop("record"), loading_sql.KEPT_OF_LANDED_RECORDS, awkward_dir
    )
    source_records = run_sql(
        f"SELECT file_id, position, record::VARCHAR FROM {RECORDS}", awkward_dir
    )
    landed_df = result_df.select("file_id", "position", "record")
    for actual, expected in zip(
        to_sorted_rows(landed_df), to_sorted_rows(source_records), strict=True
    ):
        assert json.loads(actual[2]) == json.loads(expected[2])
