"""Deterministic pseudorandom values.

``rand(seed)`` depends on partitioning, so its output varies between clusters. These functions hash
the seed, a salt and the row key instead, so reruns and task retries always produce the same value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName

# Maps a uniform sample in [0, 1) to a value from the target distribution.
Distribution = Callable[[Column], Column]


def draw_uniform(seed: int, salt: str, key: ColumnOrName) -> Column:
    """Return a uniform sample in [0, 1). Samples with different salts are independent."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), key), 11) / 2.0**53


def integers(low: int, high: int) -> Distribution:
    """Return a uniform distribution over the integers from ``low`` to ``high`` inclusive."""
    if high < low:
        raise ValueError(f"no integers from {low} to {high}")
    return lambda sample: F.floor(sample * (high - low + 1)) + low


def uniform_amounts(low: float, high: float) -> Distribution:
    """Return a uniform distribution over two-decimal amounts from ``low`` to ``high`` inclusive."""
    cents_dist = integers(round(low * 100), round(high * 100))
    return lambda sample: cents_dist(sample) / 100


def uniform_choice(values: Sequence) -> Distribution:
    """Return a uniform distribution over the given values."""
    index_dist = integers(0, len(values) - 1)
    return lambda sample: F.lit(list(values))[index_dist(sample).cast("int")]


def uniform_numbered_labels(prefix: str, count: int) -> Distribution:
    """Return a uniform distribution over the labels ``<prefix>1`` to ``<prefix><count>``."""
    suffix_dist = integers(1, count)
    return lambda sample: F.concat(F.lit(prefix), suffix_dist(sample).cast("string"))
