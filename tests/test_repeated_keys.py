import random
from collections import Counter

import pytest

from tests.comparison import to_sorted_rows
from tillhouse.operators.repeated_keys import find_duplicate_keys
from tillhouse.storage import ScratchSpace


@pytest.mark.parametrize("keys_per_slice", [1, 100, 50_000])
def test_counts_are_exact_for_rare_and_frequent_keys(spark, keys_per_slice):
    rng = random.Random(0)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(3000)]
    keys += [
        *rng.choices(keys, k=500),
        *[keys[0]] * 2000,
        *[-(2**63), 0, 2**63 - 1] * 2,
    ]
    rng.shuffle(keys)
    df = spark.createDataFrame([(key,) for key in keys], "key long")
    with ScratchSpace(spark) as scratch:
        actual = to_sorted_rows(
            find_duplicate_keys(scratch.store(df), "key", scratch, keys_per_slice)
        )
    assert sorted(actual) == sorted(
        key_count for key_count in Counter(keys).items() if key_count[1] > 1
    )


@pytest.mark.parametrize("size", [0, 1, 500])
def test_returns_no_rows_when_keys_are_unique(spark, size):
    with ScratchSpace(spark) as scratch:
        assert find_duplicate_keys(spark.range(size), "id", scratch).isEmpty()
