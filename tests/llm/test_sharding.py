import random
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus, generate_text
from tests.rows import columns, get_file_mtimes
from tillhouse.llm.sharding import assign_shards, shard_documents, write_shards


def group_by_shard(rows: list) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_shards_are_balanced_with_disjoint_bounding_boxes(spark):
    rng = random.Random(0)
    sizes = [rng.randint(1, 9) for _ in range(900)]
    x, y = ([rng.expovariate(rate) for _ in sizes] for rate in (1, 0.001))
    points = columns(spark, number=range(900), x=x, y=y, size=sizes)
    sharded_df = assign_shards(points, "size", ["x", "y"], "number", target_bytes=800)
    shards = group_by_shard(sharded_df.collect())
    assert sorted(shards) == list(range(6))
    assert all(
        abs(sum(row.size for row in shard_rows) - sum(sizes) / 6) <= 9
        for shard_rows in shards.values()
    )
    for low, high in combinations(sorted(shards), 2):
        assert any(
            max(row[axis] for row in shards[low])
            < min(row[axis] for row in shards[high])
            for axis in "xy"
        )
    assert (
        len(
            {
                max(row.y for row in shard_rows) < max(y) / 4
                for shard_rows in shards.values()
            }
        )
        == 2
    )


def test_strings_with_long_common_prefix_are_sharded_in_sort_order(spark):
    sources = [
        None,
        *(f"crawl_of_the_year_{suffix}" for suffix in ("2023", "2024", "é")),
    ]
    docs = make_corpus(spark, [f"text {i:03}" for i in range(200)], source=sources * 50)
    shards = group_by_shard(shard_documents(docs, ["source"], shards=4).collect())
    assert [{row.source for row in shards[shard]} for shard in range(4)] == [
        {source} for source in sources
    ]


def test_splits_skewed_sources_and_large_duplicate_groups_but_not_small_groups(
    spark, tmp_path
):
    texts = [
        *(generate_text(seed % 150, 10) for seed in range(300)),
        *[generate_text(-1, 10) + "!"] * 200,
        *EDGE_CASE_TEXTS,
    ]
    sources = [["hot", "hot", "cold", None, ""][i % 5] for i in range(len(texts))]
    docs = make_corpus(
        spark, texts, [None, *range(1, len(texts))], source=sources, lang=sources[::-1]
    )
    docs = docs.union(docs.filter(F.col("doc_id") == 7))
    sharded_df = shard_documents(docs, shards=4)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs.drop("shard", "slot"))

    rows = sharded_df.collect()
    sizes = [
        sum(len((row.text or "").encode()) + 8 for row in shard_rows)
        for shard_rows in group_by_shard(rows).values()
    ]
    assert len(sizes) == 4 and max(sizes) < 1.05 * min(sizes)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == [texts[300]]

    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(get_file_mtimes(tmp_path)) == 4


def test_sharding_handles_oversized_document_and_empty_corpus(spark):
    docs = make_corpus(spark, ["long " * 400_000, "short"], source=["a", "b"])
    assert (
        len(
            group_by_shard(
                shard_documents(docs, ["source"], shards=3).drop("text").collect()
            )
        )
        == 2
    )
    assert shard_documents(docs.limit(0), ["source"], shards=3).isEmpty()
