import pytest
import xxhash
from pyspark.sql import functions as F

from tests.comparison import to_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus, generate_text
from tillhouse.llm.syncmers import (
    WHOLE_TEXT,
    SyncmerSettings,
    find_copied_spans,
    compute_fingerprints,
    jaccard_similarity,
)

SPARK_HASH_SEED = 42


def signed_hash(text: str) -> int:
    return int.from_bytes(
        xxhash.xxh64_digest(text.encode("utf-32-be"), SPARK_HASH_SEED), signed=True
    )


def closed_syncmers(text: str | None, k: int, s: int) -> list[tuple]:
    text = text or ""
    smer_hashes = [
        signed_hash(text[start : start + s]) for start in range(len(text) - s + 1)
    ]
    anchors = [
        (start, signed_hash(text[start : start + k]))
        for start in range(len(text) - k + 1)
        if min(smer_hashes[start : start + k - s + 1])
        in (smer_hashes[start], smer_hashes[start + k - s])
    ]
    return [(WHOLE_TEXT, signed_hash(text))] * (0 < len(text) < 2 * k - s - 1) + anchors


@pytest.mark.parametrize(
    "syncmers",
    [SyncmerSettings(), SyncmerSettings(9, 3), SyncmerSettings(4, 3)],
    ids=str,
)
def test_anchors_match_brute_force(spark, syncmers):
    texts = [*EDGE_CASE_TEXTS, "a" * 60, "🪑椅é " * 20, generate_text(0, 8000)]
    texts += [generate_text(1, 20)[:length] for length in range(20, 45)]
    ids = [None, *range(1, len(texts))]
    result = compute_fingerprints(make_corpus(spark, texts, ids), syncmers).collect()
    assert {row.doc_id: list(map(tuple, row.anchors)) for row in result} == {
        doc_id: closed_syncmers(text, syncmers.k, syncmers.s)
        for doc_id, text in zip(ids, texts, strict=True)
    }


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(0, 600)
    third = len(text) // 3
    texts = [
        text,
        text,
        text[:-third] + generate_text(1, 600)[:third],
        generate_text(2, 600),
        None,
        "",
    ]
    hashes = compute_fingerprints(make_corpus(spark, texts)).select(
        "doc_id", "anchors.hash"
    )
    next_hashes = hashes.selectExpr("doc_id - 1 AS doc_id", "hash AS other")
    similarities = hashes.join(next_hashes, "doc_id").select(
        "doc_id", jaccard_similarity("hash", "other")
    )
    assert [score for _, score in to_sorted_rows(similarities)] == pytest.approx(
        [1, 0.5, 0, 0, 1], abs=0.06
    )


def test_copied_span_reports_offsets_in_both_documents(spark):
    passage = generate_text(0, 60)
    origin_prefix = generate_text(1, 10)
    copy_prefix = generate_text(2, 90)
    texts = [
        f"{origin_prefix}|{passage}|",
        f"{copy_prefix}#{passage}#{generate_text(3, 40)}",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_corpus(spark, texts)
    (span,) = find_copied_spans(docs.union(docs.filter(F.col("doc_id") == 1))).collect()
    assert (span.doc_id, span.origin_id) == (1, 0)
    assert span.start - span.origin_start == len(copy_prefix) - len(origin_prefix)
    assert texts[1][span.start : span.end] in passage
    assert span.end - span.start > len(passage) - 32


def test_empty_corpus_has_no_copied_spans(spark):
    assert find_copied_spans(make_corpus(spark, [])).isEmpty()
