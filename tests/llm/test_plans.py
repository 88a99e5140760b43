"""Test the plans and the pipeline on the sample corpus."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from tests.comparison import assert_same_rows
from tillhouse.llm import plans, plans_sql
from tillhouse.llm.syncmers import compute_fingerprints


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.near_duplicate_groups, plans_sql.NEAR_DUPLICATE_GROUPS),
        (plans.repeated_passages, plans_sql.REPEATED_PASSAGES),
    ],
    ids=["near duplicates", "repeated passages"],
)
def test_plan_matches_duckdb_reference(spark, small_dir, no_broadcasts, plan, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(small_dir, "documents.parquet"))).create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table()
    result = plan(spark, small_dir).toArrow()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(result, expected)


def test_language_model_outperforms_unigrams_on_held_out_documents(spark, medium_dir):
    scores = plans.language_model_scores(spark, medium_dir).where("held_out")
    model_score, baseline_score = scores.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert model_score > 0.97 * baseline_score


def test_language_identification_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = plans.predicted_languages(spark, medium_dir).where("held_out")
    joined_df = predictions.join(plans.read_corpus_table(spark, medium_dir), "doc_id")
    assert joined_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.98


def test_quality_classifier_recall_on_held_out_documents(spark, medium_dir):
    predictions = plans.quality_scores(spark, medium_dir).where("held_out")
    joined_df = predictions.join(
        plans.read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    recalls = (
        joined_df.groupBy("quality")
        .agg(F.avg(F.expr("int(quality = predicted)")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)


@pytest.mark.parametrize(
    "plan",
    [
        plans.source_mix,
        plans.texts_without_repeated_lines,
        lambda spark, data_dir: compute_fingerprints(
            plans.read_corpus_table(spark, data_dir)
        ),
    ],
    ids=["mixing", "lines", "fingerprints"],
)
def test_native_operators_avoid_python_execution_and_cross_joins(
    spark, small_dir, written_plans, tmp_path, plan
):
    plan(spark, small_dir).write.parquet(str(tmp_path / "result"))
    for operator in (
        "Python",
        "Arrow",
        "Pandas",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    ):
        assert not any(operator in query_plan for query_plan in written_plans)
