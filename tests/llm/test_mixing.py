from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.texts import make_corpus
from tillhouse.llm.mixing import (
    MixSettings,
    mix_sources,
    named_weights,
    permute_index,
    repeating_weights,
)

MIXING = MixSettings(
    repeating_weights([5, 2, 1]), volume=1.5, block_tokens=16, blocks_per_shard=100
)
# Sources are sorted by code point with nulls last, so their weights are 5, 2, 1, 5 and 2.
SIZES = {
    "B": [40, 60],
    "a": [250] * 8,
    "hot": [5000, *[50] * 40],
    "é": [0],
    None: [300] * 3,
}
# Three sources are capped at twice their size, leaving 15,000 - 200 - 4,000 - 1,800 for "hot".
TARGETS = {"B": 200, "a": 4000, "hot": 9000, "é": 0, None: 1800}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(source, size) for source, sizes in SIZES.items() for size in sizes]
    texts = [
        " ".join(f"{doc_id}:{position}" for position in range(size)) or None
        for doc_id, (_, size) in enumerate(rows)
    ]
    return make_corpus(spark, texts, source=[source for source, _ in rows])


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, MIXING)


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permute_index_is_bijective_and_depends_on_key(spark, size):
    permuted_cols = [
        permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2)
    ]
    first, second = zip(*spark.range(size).select(permuted_cols).collect(), strict=True)
    assert sorted(first) == sorted(second) == list(range(size))
    assert sum(left == right for left, right in zip(first, second, strict=True)) < 8


def test_sources_meet_token_targets_within_half_a_block(mix):
    sampled = mix.taken().collect()
    assert {row.source: row.target for row in sampled} == pytest.approx(TARGETS)
    assert all(row.size <= row.taken <= 2 * row.size for row in sampled)
    for source, target in TARGETS.items():
        assert (
            abs(sum(row.taken for row in sampled if row.source == source) - target) <= 8
        )


def test_blocks_contain_exactly_the_sampled_tokens(mix):
    blocks = mix.blocks().collect()
    token_counts = Counter(token for block in blocks for token in block.tokens)
    tokens_per_doc = Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    )
    assert tokens_per_doc == {
        row.doc_id: row.taken for row in mix.taken().collect() if row.taken
    }
    assert max(token_counts.values()) == 2
    assert sum(len(block.tokens) != 16 for block in blocks) <= 2 * len(SIZES)
    assert sorted(block.shard * 100 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    hot_counts = Counter(block.shard for block in blocks if block.source == "hot")
    assert all(45 < hot_counts[shard] < 75 for shard in range(9))
    assert len({hot_counts[shard] for shard in range(9)}) > 1


def test_documents_appear_once_per_epoch(docs, mix):
    mixed = mix.documents()
    assert mixed.columns == docs.columns
    assert mixed.subtract(docs).isEmpty()
    counts = dict(to_sorted_rows(mixed.groupBy("source").count()))
    assert 41 < counts.pop("hot") < 82
    assert counts == {"B": 4, "a": 16, None: 6}


@pytest.mark.parametrize("fraction", [0.2, 0.8, 1.2])
def test_document_sampling_meets_targets_without_length_bias(spark, fraction):
    sizes_by_source = {"long": [400] * 100, "mixed": [400, 8] * 200}
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    docs = make_corpus(
        spark, ["w " * size for _, size in rows], source=[source for source, _ in rows]
    )
    totals = {source: float(sum(sizes)) for source, sizes in sizes_by_source.items()}
    settings = MixSettings(named_weights(totals), volume=fraction, block_tokens=16)
    mixed = mix_sources(docs, settings).documents().collect()
    for source, sizes in sizes_by_source.items():
        sampled_sizes = [len(row.text.split()) for row in mixed if row.source == source]
        assert abs(sum(sampled_sizes) - fraction * totals[source]) <= max(sizes) / 2
        for size in set(sizes):
            assert sampled_sizes.count(size) / sizes.count(size) == pytest.approx(
                fraction, abs=0.1
            )


def test_mix_is_unaffected_by_duplicate_rows_null_ids_and_partitioning(docs, mix):
    null_id_docs = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert_same_rows(
        mix_sources(docs.union(docs).union(null_id_docs), MIXING).spans, mix.spans
    )


def test_excludes_sources_without_weight(docs):
    sampled = mix_sources(
        docs, MixSettings(named_weights({"a": 1.0}), volume=0.128)
    ).taken()
    assert to_sorted_rows(
        sampled.filter("taken > 0").groupBy("source").sum("taken")
    ) == [("a", 1280)]


def test_handles_empty_input(spark):
    assert mix_sources(make_corpus(spark, [], source=[]), MIXING).taken().isEmpty()
