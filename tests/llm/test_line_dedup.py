import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import to_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    reference_component_roots,
    generate_text,
)
from tillhouse.llm.line_batches import BatchedLineMatching
from tillhouse.llm.line_dedup import TRIM_CHARS, LineMatching, dedupe_lines

parametrize_matching = pytest.mark.parametrize(
    "matching", [LineMatching, BatchedLineMatching]
)


def reference_dedupe_lines(texts: list) -> list[tuple]:
    shingle_sets = {
        (doc_id, line_no): {
            line[start : start + 8] for start in range(max(len(line) - 7, 1))
        }
        for doc_id, text in enumerate(texts)
        for line_no, raw_line in enumerate((text or "").split("\n"))
        if (line := raw_line.strip(TRIM_CHARS))
    }
    edges = [
        (left, right)
        for (left, left_set), (right, right_set) in combinations(
            shingle_sets.items(), 2
        )
        if 100 * len(left_set & right_set) >= 80 * len(left_set | right_set)
    ]
    duplicates = {
        node
        for node, root in reference_component_roots(shingle_sets, edges).items()
        if node != root
    }
    results = []
    for doc_id, text in enumerate(texts):
        lines = text.split("\n") if text else []
        removed = tuple(
            line_no for line_no in range(len(lines)) if (doc_id, line_no) in duplicates
        )
        deduped = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append((doc_id, text and deduped, len(lines), removed))
    return results


@parametrize_matching
def test_dedupe_lines_matches_brute_force(spark, matching):
    rng = random.Random(0)
    base = generate_text(0, 45)
    edit_chain = [generate_text(1, 40)]
    for seed in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 1))
    lines = [
        *(replace_random_words(base, seed, seed % 5) for seed in range(80)),
        *edit_chain,
    ]
    lines += [
        *(generate_text(seed, 12) for seed in range(2, 60)),
        *["Home", " Home\r", "home", "", " "] * 4,
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)
    ] + EDGE_CASE_TEXTS
    result = dedupe_lines(make_corpus(spark, texts), matching(lines_per_tile=8))
    assert to_sorted_rows(result) == reference_dedupe_lines(texts)


@parametrize_matching
def test_handles_long_lines_duplicate_rows_and_null_ids(spark, matching):
    long_line = generate_text(0, 20_000)
    texts = [
        f"{long_line}\nend",
        f"start\n{replace_random_words(long_line, 0, 50)}",
        "end\nown",
        "end\nown",
        "end",
    ]
    result = dedupe_lines(make_corpus(spark, texts, [1, 2, 3, 3, None]), matching())
    assert to_sorted_rows(result.select("doc_id", "text")) == [
        (None, "end"),
        (1, texts[0]),
        (2, "start"),
        (3, "own"),
        (3, "own"),
    ]


@parametrize_matching
def test_handles_empty_input(spark, matching):
    assert dedupe_lines(make_corpus(spark, []), matching()).isEmpty()


@parametrize_matching
def test_jaccard_threshold_uses_exact_character_shingle_counts(spark, matching):
    cjk_text = "".join(chr(0x4E00 + offset) for offset in range(107))
    cases = [
        (cjk_text, cjk_text[:87]),
        (cjk_text, cjk_text[:86]),
        ("ab", "ab\x00"),
        ("ab" * 9, "ab" * 90),
    ]
    rows = [(i, 0, *lines) for i, lines in enumerate(cases)]
    pairs = spark.createDataFrame(
        rows, "node long, root long, line string, other string"
    )
    assert to_sorted_rows(matching().near_pairs(pairs)) == [(0, 0), (3, 0)]


@parametrize_matching
def test_duplicate_shingles_count_once_on_either_side(spark, matching):
    cjk_text = "".join(chr(0x4E00 + offset) for offset in range(99))
    cases = [(cjk_text + "-" * 8, cjk_text[start:] + "-" * 60) for start in (20, 21)]
    rows = [
        (i, step, *lines[::step]) for i, lines in enumerate(cases) for step in (1, -1)
    ]
    pairs = spark.createDataFrame(
        rows, "node long, root long, line string, other string"
    )
    assert sorted(to_sorted_rows(matching().near_pairs(pairs))) == [(0, -1), (0, 1)]


def test_signature_hashes_each_shingle_once(spark, written_plans, tmp_path):
    lines = spark.createDataFrame([(0, generate_text(0, 40))], "node long, line string")
    LineMatching().buckets(lines).write.parquet(str(tmp_path / "buckets"))
    assert written_plans[0].count("xxhash64(substring(points") == 1


def test_skips_exact_comparison_for_dissimilar_lines_in_hot_bucket(
    spark, no_broadcasts
):
    pair_counts = []

    class SingleBucketMatching(LineMatching):
        def buckets(self, lines):
            return lines.select("node", F.lit(0).alias("bucket")).distinct()

        def near_pairs(self, pairs):
            pair_counts.append(pairs.count())
            return super().near_pairs(pairs)

    texts = [
        f"{generate_text(0, 20)} {generate_text(seed, 20)}" for seed in range(1, 31)
    ]
    texts.append(f"{texts[0]} end")
    assert to_sorted_rows(
        dedupe_lines(make_corpus(spark, texts), SingleBucketMatching())
    ) == reference_dedupe_lines(texts)
    assert sum(pair_counts) == 1


def test_skips_exact_comparison_for_long_lines_of_dissimilar_length(
    spark, no_broadcasts
):
    pair_counts = []

    class SingleBucketMatching(LineMatching):
        def buckets(self, lines):
            return lines.select("node", F.lit(0).alias("bucket")).distinct()

        def near_pairs(self, pairs):
            pair_counts.append(pairs.count())
            return super().near_pairs(pairs)

    cjk_text = "".join(chr(0x4E00 + offset) for offset in range(20_007))
    texts = [
        cjk_text[: shingles + 7] for shingles in (6_000, 9_000, 12_799, 16_000, 20_000)
    ]
    assert to_sorted_rows(
        dedupe_lines(make_corpus(spark, texts), SingleBucketMatching())
    ) == reference_dedupe_lines(texts)
    assert sum(pair_counts) == 1


def test_unmatched_lines_are_shuffled_about_once(spark):
    sc = spark.sparkContext
    job_group = "unrelated lines"
    num_lines = 20_000
    docs = spark.range(num_lines).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = dedupe_lines(docs)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    shuffle_records = sum(
        store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )
    assert num_lines <= shuffle_records < 2 * num_lines
    assert result.filter("size(removed_lines) = 0").count() == num_lines


def test_batched_matching_handles_invalid_utf8(spark):
    # Synthetic line ending in an invalid UTF-8 byte.
    line = F.lit(generate_text(0, 40).encode() + b"\xff").cast("string")
    pairs = (
        spark.range(1)
        .toDF("node")
        .withColumns(
            {"root": F.col("node"), "line": line, "other": F.lit(generate_text(0, 40))}
        )
    )
    assert BatchedLineMatching().near_pairs(pairs).count() == 1
    assert BatchedLineMatching().buckets(pairs).count() == BatchedLineMatching.bands


@pytest.mark.parametrize("shingles", [10, 50, 400])
def test_batched_lsh_finds_candidate_pairs_at_threshold(shingles):
    rng = random.Random(shingles)
    lines = ["".join(rng.choices("abcdefghé 椅", k=shingles + 7)) for _ in range(5000)]
    original_keys = BatchedLineMatching().band_keys(pa.array(lines))
    suffix_keys = BatchedLineMatching().band_keys(
        pa.array([line[shingles // 5 :] for line in lines])
    )
    assert (original_keys == suffix_keys).any(axis=1).mean() > 0.99
    assert not (original_keys[1:] == original_keys[:-1]).any()


def test_batched_lsh_has_low_false_negative_rate_at_threshold():
    rng = random.Random(0)
    lines = ["".join(rng.choices("abcdefghé 椅", k=57)) for _ in range(40_000)]
    original_keys = BatchedLineMatching().band_keys(pa.array(lines))
    suffix_keys = BatchedLineMatching().band_keys(
        pa.array([line[10:] for line in lines])
    )
    assert (original_keys != suffix_keys).all(axis=1).mean() < 0.003
