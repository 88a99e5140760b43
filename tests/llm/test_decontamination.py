import random

import numpy as np
import pyarrow as pa

from tests.comparison import to_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus, generate_text
from tests.rows import values
from tillhouse.llm.batches import RaggedArray
from tillhouse.llm.decontamination import LeakSearchSettings, drop_leaks, find_leaks

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    generate_text(100, 30),
    generate_text(101, 16),
    generate_text(102, 400),
    *EDGE_CASE_TEXTS,
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")


def best_local_score(text: list, pattern: list) -> int:
    prev_row, best_score = [0] * (len(text) + 1), 0
    for pattern_token in pattern:
        row = [0]
        for i, text_token in enumerate(text):
            diagonal = prev_row[i] + (2 if pattern_token == text_token else -1)
            row.append(max(0, diagonal, prev_row[i + 1] - 1, row[-1] - 1))
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def test_batched_alignment_matches_reference_smith_waterman():
    rng = random.Random(0)
    texts, patterns = (
        [rng.choices(range(2, 8), k=rng.randint(1, max_length)) for _ in range(150)]
        for max_length in (50, 20)
    )
    scores, starts, ends = LeakSearchSettings().align(
        *map(RaggedArray.of_lists, map(pa.array, (texts, patterns)))
    )
    assert scores.tolist() == list(map(best_local_score, texts, patterns))
    spans = [
        text[start:end] for text, start, end in zip(texts, starts, ends, strict=True)
    ]
    assert np.array_equal(scores, list(map(best_local_score, spans, patterns)))


def test_finds_copies_edits_and_excerpts_but_ignores_incidental_overlap(spark):
    words = BENCHMARK_ITEMS[0].split()
    leaks = {
        "exact": (BENCHMARK_ITEMS[0], 0),
        "case and punctuation": ("“" + ",\n".join(words).upper() + "”", 0),
        "reworded": (
            " ".join("other" if i % 4 == 3 else word for i, word in enumerate(words)),
            0,
        ),
        "cut and padded": (
            " ".join(words[:9] + words[12:20] + ["so", "to", "say"] + words[20:]),
            0,
        ),
        "short item": (BENCHMARK_ITEMS[1], 1),
        "item of four words": (BENCHMARK_ITEMS[7], 7),
        "excerpt": (" ".join(BENCHMARK_ITEMS[2].split()[180:200]), 2),
    }
    clean_texts = [
        " ".join(words[:5]),
        " ".join(sorted(words)),
        generate_text(7, 5000),
        "ÄB c 椅子",
    ]
    clean_texts += [text for text in EDGE_CASE_TEXTS if text != BENCHMARK_ITEMS[7]]
    texts = [
        f"{generate_text(1, 150)} {leak} {generate_text(2, 40)}"
        for leak, _ in leaks.values()
    ] + clean_texts
    matches_df = find_leaks(make_corpus(spark, texts), make_benchmark(spark))
    assert to_sorted_rows(matches_df.select("doc_id", "item_id")) == [
        (doc_id, item_id) for doc_id, (_, item_id) in enumerate(leaks.values())
    ]
    assert to_sorted_rows(matches_df)[0] == (0, 0, 60, 1.0, 150, 180)


def test_short_items_of_common_words_require_full_match(spark):
    items = [[f"w{size}x{i}" for i in range(size)] for size in range(3, 8)]
    common_words = " ".join(f"{word} " * 200 for item in items for word in item)
    copies = [f"so {' '.join(item)} to" for item in items]
    texts = [*copies, *(" ".join(item[:-1]) for item in items), common_words]
    matches_df = find_leaks(
        make_corpus(spark, texts), make_benchmark(spark, list(map(" ".join, items)))
    )
    assert to_sorted_rows(matches_df) == [
        (i, i, 2 * len(item), 1.0, 1, 1 + len(item)) for i, item in enumerate(items)
    ]


def test_drops_all_documents_containing_a_frequently_leaked_item(spark):
    texts = [
        *(f"{seed} {BENCHMARK_ITEMS[1]}" for seed in range(500)),
        f"{generate_text(0, 150_000)} {BENCHMARK_ITEMS[0]}",
    ]
    docs = make_corpus(
        spark, [*texts, "clean", "clean", None], [None, *range(500), 600, 600, 601]
    )
    clean_df = drop_leaks(docs, make_benchmark(spark).union(make_benchmark(spark)))
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id") == [600, 600, 601]


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert find_leaks(
        make_corpus(spark, BENCHMARK_ITEMS), make_benchmark(spark, [])
    ).isEmpty()
    assert find_leaks(
        make_corpus(spark, []), make_benchmark(spark, EDGE_CASE_TEXTS)
    ).isEmpty()
