"""Test union-find, odd sketches and near-duplicate components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import to_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    reference_component_roots,
    generate_text,
    words_of,
)
from tests.rows import columns, values
from tillhouse.llm.batches import RaggedArray
from tillhouse.llm.near_duplicates import (
    OddSketchSettings,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tillhouse.llm.union_find import find_roots
from tillhouse.storage import ScratchSpace


def reference_components(texts: list) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    edges = [
        (left, right)
        for (left, left_set), (right, right_set) in combinations(
            enumerate(shingle_sets), 2
        )
        if left_set
        and 100 * len(left_set & right_set) >= 85 * len(left_set | right_set)
    ]
    roots = reference_component_roots(range(len(texts)), edges)
    return [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in roots.items()
    ]


@pytest.mark.parametrize("few_links", [0, 1000], ids=["shuffled", "in one task"])
def test_union_find_handles_shuffled_chain_star_and_cycles(
    spark, monkeypatch, few_links
):
    monkeypatch.setattr("tillhouse.llm.union_find.FEW_LINKS", few_links)
    chain = random.Random(0).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 200)),
    ]
    edges += [(700, 700), (801, 800), (800, 801)]
    nodes, roots = zip(*edges, strict=True)
    with ScratchSpace(spark) as scratch:
        result = to_sorted_rows(
            find_roots(columns(spark, node=nodes, root=roots), scratch)
        )
    expected_roots = reference_component_roots({*nodes, *roots}, edges)
    assert result == sorted(
        pair for pair in expected_roots.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("shared", [170, 180, 196, 200])
def test_similar_pairs_have_accurate_estimates_and_share_an_lsh_band(shared):
    settings = OddSketchSettings()
    rng = np.random.default_rng(0)
    num_exclusive = (200 - shared) // 2
    unions = rng.integers(0, 2**64, (300, 200), np.uint64)
    left, right = (
        settings.min_hashes(RaggedArray.of_matrix(shingles))
        for shingles in (unions[:, num_exclusive:], unions[:, : 200 - num_exclusive])
    )
    differing_bits = np.bitwise_count(
        settings.odd_sketches(left) ^ settings.odd_sketches(right)
    )
    estimates = settings.estimate(differing_bits.sum(axis=1))
    assert estimates.mean() == pytest.approx(shared / 200, abs=0.005)
    assert estimates.std() < 0.025
    assert estimates.min() > settings.least_estimate
    assert (settings.band_keys(left) == settings.band_keys(right)).any(axis=1).all()


@pytest.mark.parametrize(
    "sketching",
    [
        OddSketchSettings(),
        OddSketchSettings(sketches_per_block=8, shingles_per_block=900),
    ],
    ids=["whole groups", "tiled groups"],
)
def test_components_match_brute_force(spark, sketching):
    base = generate_text(0, 130)
    edit_chain = [generate_text(1, 100)]
    for seed in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 1))
    numbers = [str(number) for number in range(24)]
    # Overlaps of 17 and 16 out of 20 shingles: exactly at the Jaccard threshold and just below it.
    borderline = [" ".join(words) for words in (numbers, numbers[:21], numbers[4:])]
    texts = [
        *(replace_random_words(base, seed, seed % 4) for seed in range(90)),
        *edit_chain,
        *borderline,
    ]
    texts += [*EDGE_CASE_TEXTS, None, "", "Tie\tTIE", "tie tie tie", "äb c 椅子 🪑\x00"]
    random.Random(0).shuffle(texts)
    result = find_near_duplicate_components(make_corpus(spark, texts), sketching)
    assert to_sorted_rows(result) == reference_components(texts)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    long_text = generate_text(0, 120_000)
    texts = [
        long_text,
        replace_random_words(long_text, 0, 500),
        "same",
        "same",
        "same",
        "same",
        None,
        None,
    ]
    docs = make_corpus(spark, texts, [2, 1, 5, 5, 6, None, 7, 8])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [None, 1, 5, 7, 8]


def test_empty_corpus_has_no_components(spark):
    assert find_near_duplicate_components(make_corpus(spark, [])).isEmpty()
