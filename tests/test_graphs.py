"""Compare market basket and graph operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.comparison import to_sorted_rows
from tests.rows import columns
from tillhouse import sizing
from tillhouse.operators.baskets import TILE_ITEMS, Baskets
from tillhouse.operators.components import connected_components
from tillhouse.operators.page_rank import page_rank
from tillhouse.plans.reports import linked_customer_groups
from tillhouse.session import shuffle_partitions


def reference_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.fixture(scope="module")
def contents() -> list[set[int]]:
    """Return the items of four large overlapping baskets and many small baskets."""
    rng = random.Random(0)
    basket_sizes = [50, 45, 40, 40, *[rng.randint(1, 6) for _ in range(200)]]
    return [*[set(rng.sample(range(60), size)) for size in basket_sizes], {60}]


@pytest.fixture(scope="module", params=[TILE_ITEMS, 2], ids=["whole", "tiled"])
def baskets(spark, contents, request) -> Baskets:
    rows = [
        (basket_id, item) for basket_id, items in enumerate(contents) for item in items
    ]
    basket_ids, items = zip(*rows, *rows[:50], (None, 1), (1, None), strict=True)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tillhouse.operators.baskets.TILE_ITEMS", request.param)
        return Baskets(columns(spark, basket=basket_ids, item=items))


def test_frequent_pairs(baskets, contents):
    pair_counts = Counter(
        pair for items in contents for pair in combinations(sorted(items), 2)
    )
    assert dict(to_sorted_rows(baskets.frequent_sets(3, max_size=2))) == {
        pair: count for pair, count in pair_counts.items() if count >= 3
    }


def test_frequent_itemsets_of_any_size(baskets, contents):
    expected, frequent_itemsets = {}, [(item,) for item in range(61)]
    while frequent_itemsets:
        candidates = [
            (*items, item)
            for items in frequent_itemsets
            for item in range(items[-1] + 1, 61)
        ]
        support_counts = {
            items: sum(basket.issuperset(items) for basket in contents)
            for items in candidates
        }
        frequent_itemsets = [
            items for items in candidates if support_counts[items] >= 5
        ]
        expected |= {items: support_counts[items] for items in frequent_itemsets}
    assert max(map(len, expected)) >= 4
    assert dict(to_sorted_rows(baskets.frequent_sets(5))) == expected


def test_only_oversized_baskets_are_tiled(spark):
    rng = random.Random(1)
    basket_sizes = [TILE_ITEMS + 20] * 40 + [rng.randint(1, 6) for _ in range(200)]
    contents = [sorted(rng.sample(range(4000), size)) for size in basket_sizes]
    basket_ids, items = zip(
        *(
            (basket_id, item)
            for basket_id, basket in enumerate(contents)
            for item in basket
        )
    )
    baskets = Baskets(columns(spark, basket=basket_ids, item=items))
    tile_counts_df = baskets.members.selectExpr("basket < 40", "tiles").distinct()
    assert to_sorted_rows(tile_counts_df) == [(False, 1), (True, 2)]
    pair_counts = Counter(
        pair for basket in contents for pair in combinations(basket, 2)
    )
    frequent_pairs = {pair: count for pair, count in pair_counts.items() if count >= 3}
    assert dict(to_sorted_rows(baskets.frequent_sets(3, max_size=2))) == frequent_pairs
    assert dict(to_sorted_rows(baskets.neighbour_counts())) == Counter(
        item for pair in pair_counts for item in pair
    )


def test_pair_counting_parallelism_scales_with_input_size(
    spark, monkeypatch, configure
):
    baskets = Baskets(
        spark.range(12_000).selectExpr("id DIV 4 AS basket", "id % 4000 AS item")
    )
    monkeypatch.setattr(
        sizing, "STORED_BYTES_PER_TASK", sizing.input_bytes(baskets.members) // 8
    )
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    pairs_df = baskets.frequent_sets(3, max_size=2)
    assert len(pairs_df.inputFiles()) > shuffle_partitions(spark)
    assert to_sorted_rows(pairs_df.groupBy("support").count()) == [(3, 6000)]


def test_neighbour_counts(baskets, contents):
    neighbour_pairs = {pair for items in contents for pair in permutations(items, 2)}
    assert dict(to_sorted_rows(baskets.neighbour_counts())) == Counter(
        item for item, _ in neighbour_pairs
    )


def test_page_rank(spark, baskets, contents):
    num_items = 62
    weights = np.zeros((num_items, num_items))
    for items in contents:
        for pair in permutations(items, 2):
            weights[pair] += 1
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(num_items, 1 / num_items)
    for _ in range(5):
        expected = 0.15 / num_items + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    scores_df = page_rank(
        baskets, spark.range(num_items).toDF("item"), damping=0.85, iterations=5
    )
    assert [score for _, score in to_sorted_rows(scores_df)] == pytest.approx(
        expected, rel=1e-12
    )


def test_basket_containing_all_items_avoids_pair_explosion(spark):
    num_items = 100_000
    large_basket_df = spark.range(num_items).selectExpr("0L AS basket", "id AS item")
    baskets = Baskets(
        large_basket_df.union(columns(spark, basket=[1, 1, 2, 2], item=[7, 9, 7, 9]))
    )
    assert to_sorted_rows(baskets.frequent_sets(3)) == [((7, 9), 3)]
    assert to_sorted_rows(baskets.neighbour_counts().groupBy("neighbours").count()) == [
        (num_items - 1, num_items)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(300)] + [
        (-1, node) for node in range(1000, 1500)
    ]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    src_nodes, dst_nodes = zip(*edges, *edges[:20], (5000, 5000), strict=True)
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        columns(spark, node=src_nodes, other=dst_nodes)
    ).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        edges
    )


def test_linked_customer_groups(spark, awkward_dir):
    customers_by_order = defaultdict(set)
    for row in generate_edge_case_tables()["fact_sales"]:
        if row["customer_id"] is not None:
            order_key = (
                ("alone", row["sale_id"])
                if row["order_id"] is None
                else row["order_id"]
            )
            customers_by_order[order_key].add(row["customer_id"])
    groups = reference_components(list(customers_by_order.values()))
    expected = sorted(
        (customer, min(group), len(group)) for group in groups for customer in group
    )
    assert to_sorted_rows(linked_customer_groups(spark, awkward_dir)) == expected
