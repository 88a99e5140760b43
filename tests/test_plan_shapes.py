"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from tillhouse.operators.cleaning import clean_sales, sales_for_date
from tillhouse.plans.catalog import PLANS
from tillhouse.sources.documents import deduplicate_within_documents, parse_documents
from tillhouse.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_batch_cleaning_partially_aggregates_before_single_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(clean_sales(read_table(spark, small_dir, "fact_sales")))
    assert count_shuffles(plan) == 1
    assert "partial_min_by" in plan


def test_per_file_cleaning_parses_once_without_shuffle(spark, small_dir, plan_of):
    plan = plan_of(
        deduplicate_within_documents(
            parse_documents(read_table(spark, small_dir, "raw_files"))
        )
    )
    assert count_shuffles(plan) == 0
    # One from_json for unwrapped documents and one for wrapped ones; only one runs per body.
    assert plan.count("from_json(") == 2


def test_date_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    plan = plan_of(sales_for_date(read_table(spark, small_dir, "fact_sales"), 20250131))
    assert "EqualTo(date_id,20250131)" in plan


def test_reports_prune_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(PLANS["brand_margin"](spark, small_dir))
    assert (
        "struct<sale_id:bigint,product_id:bigint,quantity:bigint,total_amount:double>"
        in plan
    )


def test_dimension_above_broadcast_threshold_uses_salted_join(
    spark, small_dir, plan_of, configure
):
    assert "BroadcastHashJoin" in plan_of(PLANS["brand_margin"](spark, small_dir))
    configure("spark.sql.autoBroadcastJoinThreshold", "1kb")
    plan = plan_of(PLANS["brand_margin"](spark, small_dir))
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(product_id#\d+L, salt", plan)


def test_top_products_applies_partial_limit_before_ranking_shuffle(
    spark, small_dir, plan_of
):
    assert "row_number(), 10, Partial" in plan_of(
        PLANS["top_products_per_country"](spark, small_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "product_abc_classes",
        "rolling_active_customers",
        "store_day_anomalies",
        "approx_store_overlap",
        "dimension_changes",
        "sales_for_date",
        "stream_daily_store_revenue",
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(
    spark, small_dir, written_plans, tmp_path, name
):
    PLANS[name](spark, small_dir).write.parquet(str(tmp_path / "result"))
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow", "".join(written_plans)
    )
