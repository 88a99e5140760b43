"""Many-to-one joins that handle skewed join keys, such as the guest account."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.draws import draw_uniform
from tillhouse.session import parallelism
from tillhouse.sizing import MEGABYTE, fits_broadcast, input_bytes

# Keys outside the top 100 each hold under 1% of the rows and are left to AQE skew handling.
MAX_HOT_KEYS = 100
# Split each hot key into salt buckets of at most a quarter of a task's target row count.
PIECES_PER_TASK = 4
COUNTED_BYTES = 64 * MEGABYTE


@dataclass(frozen=True)
class HotKeys:
    """Salt counts for the skewed values of a join key, indexed by key hash.

    Salt counts are proportional to a key's share of the rows, so replication on the other side
    of the join is bounded by the cluster size.
    """

    key: str
    salts: dict[int, int]

    @classmethod
    def find(cls, rows: DataFrame, key: str) -> HotKeys:
        """Detect hot keys from a sample of a few million rows.

        The sample affects only salting, never the join result. It filters on a hash of the row ID,
        which Spark pushes down below earlier shuffles, so detection costs little more than a scan.
        """
        row_id = "sale_id" if "sale_id" in rows.columns else F.struct(rows.columns)
        fraction = COUNTED_BYTES / max(input_bytes(rows), 1)
        sample = (
            rows
            if fraction >= 1
            else rows.filter(draw_uniform(0, "hot keys", row_id) < fraction)
        )
        counts = sample.groupBy(F.xxhash64(key).alias("hash")).count()
        share = F.col("count") / counts.agg(F.sum("count")).scalar()
        num_salts = F.least(
            "count", F.ceil(share * PIECES_PER_TASK * parallelism(rows.sparkSession))
        )
        hot_keys = counts.select("hash", num_salts.alias("salts")).filter(
            F.col("salts") > 1
        )
        return cls(
            key, dict(hot_keys.orderBy(F.desc("salts"), "hash").take(MAX_HOT_KEYS))
        )

    @property
    def join_keys(self) -> list[str]:
        return [self.key, "salt"] if self.salts else [self.key]

    def spread(self, rows: DataFrame) -> DataFrame:
        """Salt the rows of each hot key, deterministically across retries."""
        if not self.salts:
            return rows
        return rows.withColumn(
            "salt", F.pmod(F.xxhash64(*rows.columns), self._salt_count)
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each hot key's row once per salt value."""
        if not self.salts:
            return table
        return table.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), self._salt_count - 1))
        )

    @cached_property
    def _salt_count(self) -> Column:
        salt_counts = F.map_from_arrays(
            F.lit(list(self.salts)), F.lit(list(self.salts.values()))
        )
        return F.coalesce(
            salt_counts.cast("map<long, long>")[F.xxhash64(self.key)], F.lit(1)
        )


def lookup(rows: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join distinct rows to a lookup table that has one row per key.

    Broadcast the table if it is small enough. Otherwise, use a shuffle join and salt the hot
    keys.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    hot_keys = HotKeys.find(rows, key)
    return (
        hot_keys.spread(rows)
        .join(hot_keys.replicate(table), hot_keys.join_keys, how)
        .drop("salt")
    )


def with_attributes(
    rows: DataFrame, dimension: DataFrame, *columns: str, **renamed_columns: str
) -> DataFrame:
    """Left join dimension columns on the dimension's ID; null or unmatched IDs yield nulls.

    ``store_country="country"`` adds the dimension's ``country`` aliased as ``store_country``.
    """
    key = dimension.columns[0]
    aliases = [F.col(source).alias(name) for name, source in renamed_columns.items()]
    return lookup(rows, dimension.select(key, *columns, *aliases), key)


def matching(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other_df``, using a null-safe left semi join."""
    return _filter_by_keys(rows, other_df, keys, "left_semi")


def anti_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is absent from ``other_df``, using a null-safe left anti join."""
    return _filter_by_keys(rows, other_df, keys, "left_anti")


def _filter_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    distinct_keys = other_df.select(F.struct(*keys).alias("known_key")).distinct()
    return rows.join(distinct_keys, F.struct(*keys) == F.col("known_key"), how)
