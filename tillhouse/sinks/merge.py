"""Idempotent merge operations on stored tables.

Only affected partitions are read and rewritten. Key comparisons are null-safe. The input is read
more than once, so callers should materialize it first if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import conform_to_schema
from tillhouse.operators.joins import matching, anti_join
from tillhouse.operators.sieve import KeyBitmapFilter
from tillhouse.sinks.table import ParquetTable
from tillhouse.sizing import fits_broadcast
from tillhouse.storage import ScratchSpace


def append_missing(table: ParquetTable, df: DataFrame, keys: Sequence[str]) -> None:
    """Append the rows whose key is not already in the table."""
    table.append(anti_join(df, table.read(), keys))


def upsert(table: ParquetTable, changes_df: DataFrame, keys: Sequence[str]) -> None:
    """Insert or replace rows by key. ``changes_df`` must have one row per key.

    An update may move a row to another partition. For large tables, only rows that may match a
    changed key are shuffled.
    """
    partition_cols = table.partition_by
    changes_df = conform_to_schema(changes_df, table.schema)
    with ScratchSpace(table.spark) as scratch:
        key_filter = (
            None
            if fits_broadcast(table.read())
            else KeyBitmapFilter(changes_df, keys, scratch)
        )
        split_candidates = key_filter.split if key_filter else lambda df: (df, None)
        matched_df = matching(split_candidates(table.read())[0], changes_df, keys)
        partitions = table.partitions_of(
            changes_df.select(*partition_cols).union(matched_df.select(*partition_cols))
        )
        if table.stored(partitions):
            candidates_df, unaffected_df = split_candidates(table.read(partitions))
            unmatched_df = anti_join(candidates_df, changes_df, keys)
            table.replace(
                unmatched_df.union(changes_df), partitions, carried=unaffected_df
            )
        elif partitions:
            table.append(changes_df)


def add_totals(
    table: ParquetTable, amounts_df: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add one batch's amounts to the stored totals. Batch ids must be increasing.

    Each row tracks the last batch applied to it in ``last_batch``, so replays are not counted
    twice. ``keys`` must include the partition columns.
    """
    measures = [name for name in amounts_df.columns if name not in keys]
    batch_df = amounts_df.withColumn("last_batch", F.lit(batch_id).cast("long"))
    partitions = table.partitions_of(batch_df)
    if not table.stored(partitions):
        table.append(batch_df)
        return
    existing_df = table.read(partitions)
    unapplied_df = anti_join(
        batch_df, existing_df.filter(F.col("last_batch") >= batch_id), keys
    )
    totals_df = (
        existing_df.unionByName(unapplied_df)
        .groupBy(*keys)
        .agg(
            F.max("last_batch").alias("last_batch"),
            *[F.sum(name).alias(name) for name in measures]
        )
    )
    table.replace(totals_df, partitions)
