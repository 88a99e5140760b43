"""Tests for scratch space and for Parquet tables under crashes and reruns."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparison import to_sorted_rows
from tests.rows import columns, get_file_mtimes, stopped_at
from tillhouse import storage
from tillhouse.schemas import BIGINT, INT, STRING, struct_of
from tillhouse.session import default_settings
from tillhouse.sinks.merge import add_totals, append_missing, upsert
from tillhouse.sinks.table import ParquetTable


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    table = ParquetTable(
        spark,
        str(tmp_path / "table"),
        struct_of(id=BIGINT, value=BIGINT, part=INT),
        ("part",),
    )
    table.append(
        columns(spark, id=[1, 2, 3, None], value=[10, 20, 30, 40], part=[1, 1, 2, None])
    )
    return table


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df, row_count = storage.materialize_with_count(spark.range(5))
    assert row_count == 5
    assert all(
        path.startswith(checkpoint_dir.as_uri())
        for path in materialized_df.inputFiles()
    )
    with storage.staged(spark.range(5)) as staged_df:
        assert staged_df.count() == 5
    assert list(checkpoint_dir.glob("tillhouse-stage-*")) == []


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_mtimes = get_file_mtimes(table.path, "part=2")
    upsert(
        table,
        columns(spark, id=[1, None, 5], value=[11, 41, 50], part=[1, None, 3]),
        ["id"],
    )
    assert to_sorted_rows(table.read()) == [
        (None, 41, None),
        (1, 11, 1),
        (2, 20, 1),
        (3, 30, 2),
        (5, 50, 3),
    ]
    assert get_file_mtimes(table.path, "part=2") == unaffected_mtimes
    assert get_file_mtimes(f"{table.path}.meta") == {}


def test_upsert_empties_partition_when_all_its_keys_move(spark, table):
    upsert(table, columns(spark, id=[3, None], value=[30, 40], part=[1, 1]), ["id"])
    assert to_sorted_rows(spark.read.parquet(table.path).groupBy("part").count()) == [
        (1, 4)
    ]


def test_crash_before_rewrite_commits_leaves_table_unchanged(spark, table):
    initial_mtimes = get_file_mtimes(table.path)
    with stopped_at(storage.StoragePath, "create"):
        upsert(table, columns(spark, id=[1], value=[11], part=[1]), ["id"])
    assert get_file_mtimes(table.recover().path) == initial_mtimes


def test_recovery_completes_interrupted_publish_exactly_once(spark, table):
    with stopped_at(ParquetTable, "_publish"):
        upsert(table, columns(spark, id=[1], value=[11], part=[1]), ["id"])
    # Simulate the worst-case crash: old files are deleted but new ones are not yet published.
    for path in get_file_mtimes(table.path, "part=1"):
        Path(path).unlink()
    assert to_sorted_rows(table.read()) == [
        (None, 40, None),
        (1, 11, 1),
        (2, 20, 1),
        (3, 30, 2),
    ]
    assert to_sorted_rows(table.recover().read(["part=1"])) == [(1, 11, 1), (2, 20, 1)]

    table.append(columns(spark, id=[6], value=[60], part=[1]))
    assert table.recover().read(["part=1"]).count() == 3


def test_replace_rejects_rows_outside_target_partitions(spark, table):
    initial_mtimes = get_file_mtimes(table.path)
    with pytest.raises(ValueError, match="part=2"):
        table.replace(columns(spark, id=[1, 9], value=[0, 0], part=[1, 2]), ["part=1"])
    assert get_file_mtimes(table.recover().path) == initial_mtimes


def test_append_missing_skips_existing_keys_in_any_partition(spark, table):
    append_missing(
        table, columns(spark, id=[3, None, 4], value=[0, 0, 0], part=[1, 1, 1]), ["id"]
    )
    assert to_sorted_rows(table.read().filter("value = 0")) == [(4, 0, 1)]


def test_upsert_with_older_schema_preserves_added_columns(spark, table):
    initial_mtimes = get_file_mtimes(table.path)
    table.widen(struct_of(note=STRING))
    table.append(columns(spark, id=[7], value=[70], part=[1], note=["new"]))
    assert initial_mtimes.items() <= get_file_mtimes(table.path).items()

    upsert(table, columns(spark, id=[1], value=[11], part=[1]), ["id"])
    assert to_sorted_rows(table.read(["part=1"])) == [
        (1, 11, 1, None),
        (2, 20, 1, None),
        (7, 70, 1, "new"),
    ]


def test_add_totals_is_idempotent_per_batch(spark, tmp_path):
    totals_table = ParquetTable(
        spark,
        str(tmp_path / "totals"),
        struct_of(id=BIGINT, value=BIGINT, last_batch=BIGINT),
    )
    for batch_id in (0, 0, 1, 1):
        add_totals(
            totals_table,
            columns(spark, id=[None, batch_id], value=[5, 7]),
            ["id"],
            batch_id,
        )
    assert to_sorted_rows(totals_table.read().drop("last_batch")) == [
        (None, 10),
        (0, 7),
        (1, 7),
    ]


def test_scratch_tables_are_deleted_on_exit_unless_retained(spark):
    with storage.ScratchSpace(spark) as scratch:
        stored_df = scratch.store(columns(spark, id=[1]))
        retained_df = scratch.keep(stored_df)
        scratch_files = stored_df.inputFiles()
    assert to_sorted_rows(retained_df) == [(1,)]
    assert not any(storage.StoragePath(spark, path).exists() for path in scratch_files)


def test_default_settings_apply_until_last_overlapping_context_exits(spark):
    first_context, second_context = (
        default_settings(spark, {"tillhouse.trial": value}) for value in "12"
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get("tillhouse.trial") == "1"
    assert spark.conf.get("tillhouse.trial", None) is None
