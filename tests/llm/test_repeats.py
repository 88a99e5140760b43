"""Test the external priority queue, induced sorting and repeat removal against brute force."""

import heapq
import os
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    generate_text,
)
from tillhouse.llm.induced_sort import END_SYMBOL, sort_suffixes
from tillhouse.llm.repeats import RepeatSearchSettings, remove_repeats
from tillhouse.llm.spill_queue import FAN_IN, QueueLimits, SpillQueue, SpillDirectory


def reference_remove_repeats(rows: list[tuple], window: int = 50) -> list[tuple]:
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[start : start + window], doc_id)
    results = []
    for doc_id, data in rows:
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + window]] < doc_id:
                removal_mask[start : start + window] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.item)
            if is_removed
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~removal_mask].tobytes()
        results.append(
            (doc_id, len(data), retained_bytes, [(run[0], run[-1] + 1) for run in runs])
        )
    return sorted(results, key=repr)


def collect_repeat_results(
    docs, settings: RepeatSearchSettings | None = None
) -> list[tuple]:
    rows = remove_repeats(docs, settings).collect()
    results = [(*row[:2], bytes(row.kept), list(map(tuple, row.spans))) for row in rows]
    return sorted(results, key=repr)


def test_spill_queue_matches_heap_across_spills_and_merges(tmp_path):
    rng, heap = random.Random(0), []
    with SpillDirectory(
        str(tmp_path), QueueLimits(memory_bytes=200, block_rows=32)
    ) as spill_dir:
        queue = SpillQueue(spill_dir)
        for _ in range(150):
            keys = [rng.randrange(5000) for _ in range(rng.randint(10, 40))]
            queue.push(pa.record_batch({"key": keys}))
            heap = sorted(heap + keys)
            assert queue.pop(7)["key"].to_pylist() == [
                heapq.heappop(heap) for _ in range(7)
            ]
        assert [key for block in queue for key in block["key"].to_pylist()] == sorted(
            heap
        )
        assert spill_dir.spilled_runs > 2 * FAN_IN
    assert os.listdir(tmp_path) == []


@pytest.mark.parametrize(
    "letters", [b"a", b"ab", b"aaaab", b"abcd", bytes(range(1, 255))], ids=len
)
@pytest.mark.parametrize(
    ("memory_bytes", "block_rows"), [(1500, 24), (1 << 20, 1 << 14)]
)
def test_suffix_order_and_lcp_match_brute_force(
    tmp_path, letters, memory_bytes, block_rows
):
    rng, max_lcp = random.Random(1), 20
    strings = [bytes(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(40)] * 2
    blocks = (
        pa.record_batch(
            {
                "symbol": np.array([*string, END_SYMBOL], np.uint8),
                "position": np.arange(len(string) + 1),
                "owner": np.full(len(string) + 1, string_id),
            }
        )
        for string_id, string in enumerate(strings)
    )
    with SpillDirectory(
        str(tmp_path), QueueLimits(memory_bytes, block_rows)
    ) as spill_dir:
        rows = pa.Table.from_batches(
            sort_suffixes(blocks, spill_dir, max_lcp)
        ).to_pylist()
    assert (spill_dir.spilled_runs > 0) == (memory_bytes < 10_000)

    suffixes = [strings[row["owner"]][row["position"] :] for row in rows]
    expected_suffixes = [
        string[start:] for string in strings for start in range(len(string))
    ]
    assert suffixes == sorted(expected_suffixes, reverse=True)
    assert len({(row["owner"], row["position"]) for row in rows}) == len(rows)
    prefixes = [
        os.path.commonprefix(pair)
        for pair in zip(suffixes, [b"", *suffixes], strict=False)
    ]
    assert [row["common"] for row in rows] == [
        min(len(prefix), max_lcp) for prefix in prefixes
    ]


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchSettings(),
        RepeatSearchSettings(
            segment_bytes=90, shard_bytes=3000, queues=QueueLimits(20_000, 512)
        ),
        RepeatSearchSettings(window=13),
    ],
    ids=["default", "spilling", "short window"],
)
def test_repeat_removal_matches_brute_force(spark, search):
    base = generate_text(0, 80)
    digits = "".join(map(str, range(100, 140)))
    texts = [
        *(replace_random_words(base, seed, seed) for seed in range(6)),
        base,
        f"{generate_text(1, 20)} {generate_text(2, 15)} {generate_text(2, 15)}",
        f"{generate_text(2, 15)}!{generate_text(2, 15)}",
        *(
            digits,
            f"<{digits[:49]}>",
            f"({digits[60:110]})",
            digits[:30],
            digits[30:60],
        ),
        *("a" * 49, "a" * 200, "a" * 120 + "b" + "a" * 50, "椅" * 30, "椄" + "椅" * 17),
        *EDGE_CASE_TEXTS,
    ]
    ids = random.Random(0).sample(range(-20, 20), len(texts))
    rows = [*zip(ids, texts, strict=True), (None, base), (30, base), (30, base)]
    rows += [
        (31, generate_text(3, 30)),
        (31, generate_text(3, 40)),
        (32, generate_text(3, 50)),
    ]
    ids, texts = zip(*rows, strict=True)
    assert collect_repeat_results(
        make_corpus(spark, texts, ids), search
    ) == reference_remove_repeats(rows, search.window)


def test_repeat_removal_handles_skewed_anchor_shared_by_all_documents(spark, configure):
    configure("spark.sql.shuffle.partitions", "8")
    phrase = generate_text(0, 30)[:48]
    rows = [
        (doc_id, f"{generate_text(doc_id, 2)}{phrase}{generate_text(-doc_id, 2)}")
        for doc_id in range(1, 300)
    ]
    ids, texts = zip(*rows, strict=True)
    result = collect_repeat_results(
        make_corpus(spark, texts, ids), RepeatSearchSettings(min_hot_documents=2)
    )
    assert result == reference_remove_repeats(rows)


def test_repeat_removal_handles_long_and_periodic_texts(spark):
    long_text = generate_text(0, 60_000)
    texts = [
        "ab " * 100_000,
        long_text,
        f"new {'ab ' * 90_000}{long_text[200_000:230_000]} end",
    ]
    assert collect_repeat_results(
        make_corpus(spark, texts)
    ) == reference_remove_repeats(list(enumerate(texts)))


def test_removes_repeats_at_both_ends_of_multi_slice_text(spark):
    passage = generate_text(0, 40)
    texts = [passage[100:155], f"{passage * 2}{generate_text(1, 300_000)}{passage * 2}"]
    assert collect_repeat_results(
        make_corpus(spark, texts)
    ) == reference_remove_repeats(list(enumerate(texts)))


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["no rows", "no windows"])
def test_repeat_removal_handles_empty_corpus_and_short_texts(spark, texts):
    assert collect_repeat_results(
        make_corpus(spark, texts)
    ) == reference_remove_repeats(list(enumerate(texts)))
