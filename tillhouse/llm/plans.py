"""Run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``benchmark`` (item_id, text). Each model holds out one fold of the documents from training.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import coalesce_zero
from tillhouse.llm.corpus import assign_fold, coalesce_empty, spread
from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.language_id import train_language_model
from tillhouse.llm.line_batches import BatchedLineMatching
from tillhouse.llm.line_dedup import LineMatching, dedupe_lines
from tillhouse.llm.maxent import train_maxent
from tillhouse.llm.mixing import MixSettings, mix_sources, repeating_weights
from tillhouse.llm.near_duplicates import find_near_duplicate_components
from tillhouse.llm.quality import QualityModel, train_quality_model
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.sharding import assign_shards, stored_size
from tillhouse.storage import join_path

MIN_QUALITY = 0.3
MIXING = MixSettings(repeating_weights([5, 2, 1]), volume=1.5, max_epochs=2)
SHARDS = 24


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = assign_fold(5) == 1
    model = train_maxent(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match for each."""
    docs = read_corpus_table(spark, data_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    best_match = F.max(
        F.struct("similarity", "score", "item_id", "start", "end")
    ).alias("best")
    summary = leaks.groupBy("doc_id").agg(F.count("*").alias("n_items"), best_match)
    return (
        docs.select("doc_id")
        .join(summary, "doc_id", "left")
        .select(
            "doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            coalesce_zero("n_items").alias("n_items"),
            coalesce_zero("best.similarity").alias("similarity"),
            coalesce_zero("best.score").alias("alignment_score"),
            "best.item_id",
            F.col("best.start").alias("start_word"),
            F.col("best.end").alias("end_word"),
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity on 5-word shingles."""
    return find_near_duplicate_components(read_corpus_table(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to byte-balanced shards by source, language and size."""
    metadata = spread(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "source",
        "lang",
        stored_size("text").alias("size"),
        F.crc32(coalesce_empty("text")).alias("text_crc32"),
        F.xxhash64("text").alias("text_key"),
    )
    assignments = assign_shards(
        metadata, "size", ["source", "lang", F.log("size")], "text_key", SHARDS
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = assign_fold(4) == 2
    predictions = train_language_model(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the weighted mix samples from each document."""
    return mix_sources(read_corpus_table(spark, data_dir), MIXING).taken()


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on ``docs`` using 80% of the labels in ``data_dir``."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~_is_quality_test_fold()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``MIN_QUALITY``."""
    docs = read_corpus_table(spark, data_dir)
    scored = quality_model(spark, docs, data_dir).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_quality_test_fold().alias("held_out"), "score", predicted
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    return _remove_repeated_lines(read_corpus_table(spark, data_dir), LineMatching())


def texts_without_repeated_lines_batched(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Like :func:`texts_without_repeated_lines`, but uses less CPU and needs Python on executors."""
    return _remove_repeated_lines(
        read_corpus_table(spark, data_dir), BatchedLineMatching()
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats on removing every 50-byte substring seen in an earlier document."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _remove_repeated_lines(docs: DataFrame, matcher: LineMatching) -> DataFrame:
    return dedupe_lines(docs, matcher).withColumn("n_removed", F.size("removed_lines"))


def _is_quality_test_fold() -> Column:
    return assign_fold(5) == 0
