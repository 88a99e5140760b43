"""Tests for streaming restarts, out-of-order input and crashes before the checkpoint commit."""

import os
from datetime import date
from pathlib import Path

import pytest

from tests.comparison import to_sorted_rows
from tests.rows import (
    TWO_DAY_SALES,
    columns,
    write_raw_file,
    get_file_mtimes,
    make_df,
    objects,
    make_bundle_pages,
    make_sale,
    stopped_at,
    utc,
    values,
)
from tillhouse.jobs.ingest import ingest_day
from tillhouse.schemas import DIM_PRODUCT, DIM_STORE, FILE_EVENTS, RAW_FILES
from tillhouse.sinks import batch_log, landing
from tillhouse.sinks.table import ParquetTable
from tillhouse.sources.raw_zone import RawZone
from tillhouse.streaming import live_tables, notifications
from tillhouse.streaming.raw_files import reject_empty_files, stream_process
from tillhouse.streaming.runner import StreamConfig, read_parquet_stream
from tillhouse.streaming.uploads import stream_uploads


@pytest.fixture
def progress(tmp_path) -> StreamConfig:
    return StreamConfig(str(tmp_path / "progress"))


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to a source directory and reads it as a stream."""

    def append_and_read_stream(df):
        df.write.mode("append").parquet(str(tmp_path / "inbox"))
        return read_parquet_stream(spark, str(tmp_path / "inbox"), df.schema)

    return append_and_read_stream


def uncommit_last_batch(stream_config: StreamConfig) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the batch commits."""
    last_commit = max(Path(stream_config.folder, "commits").glob("[0-9]*"))
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


def test_files_are_processed_exactly_once_across_restarts_and_replays(
    spark, raw_root, raw, processed, progress
):
    def run_stream() -> list[tuple]:
        stream_process(spark, raw_root, processed.root, progress)
        return to_sorted_rows(
            processed.sales.read().select("sale_id", "processed_timestamp")
        )

    ingest_day(spark, make_df(spark, TWO_DAY_SALES), raw_root, utc(2025, 1, 31))
    first_run_rows = run_stream()
    assert [sale_id for sale_id, _ in first_run_rows] == [1, 3]

    os.utime(
        write_raw_file(raw, "year=2025/month=02/day=01/months old.json", TWO_DAY_SALES),
        (1e9, 1e9),
    )
    # Simulate corrupt files.
    write_raw_file(raw, "cut.json", "[{")
    write_raw_file(raw, "blank.json", "")
    second_run_rows = run_stream()
    assert [sale_id for sale_id, _ in second_run_rows] == [1, 1, 3, 3, 5, 6]
    assert set(first_run_rows) < set(second_run_rows)

    uncommit_last_batch(progress)
    for path in get_file_mtimes(processed.sales.path, "year=2025/month=2"):
        Path(path).unlink()
    assert run_stream() == second_run_rows
    reject_empty_files(spark, raw_root, processed.root)
    assert values(processed.rejected_files.read(), "object_key") == [
        "blank.json",
        "cut.json",
    ]


def test_running_stream_picks_up_new_files(spark, raw_root, raw, processed, tmp_path):
    query = stream_process(
        spark,
        raw_root,
        processed.root,
        StreamConfig(str(tmp_path / "progress"), "1 second"),
    )
    try:
        ingest_day(spark, make_df(spark, TWO_DAY_SALES), raw_root, utc(2025, 2, 1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(processed.sales.read()) == [4, 5, 6]


def test_catch_up_lists_files_on_executors_and_shares_checkpoint_with_running_stream(
    spark, raw_root, raw, processed, progress
):
    def catch_up() -> None:
        with pytest.MonkeyPatch.context() as patch:
            patch.delattr(RawZone, "stream_files")
            stream_process(spark, raw_root, processed.root, progress)

    write_raw_file(raw, "year=2025/a b+[1]%20.json", [make_sale(1)])
    catch_up()
    write_raw_file(raw, "year=2025/c d+[2]%20.json", [make_sale(2)])
    query = stream_process(
        spark, raw_root, processed.root, StreamConfig(progress.folder, "1 second")
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(processed.sales.read()) == [1, 2]
    catch_up()
    assert values(processed.sales.read()) == [1, 2]


def test_resumes_from_checkpoint_of_direct_raw_zone_stream(
    spark, raw_root, raw, processed, progress
):
    write_raw_file(raw, "seen.json", [make_sale(1)])
    progress.for_each_batch(raw.stream_files(), lambda batch_df, _: batch_df.collect())
    write_raw_file(raw, "new.json", [make_sale(2)])
    stream_process(spark, raw_root, processed.root, progress)
    assert values(processed.sales.read()) == [2]


def test_notifications_are_processed_exactly_once_despite_crash_before_logging(
    spark, raw, processed, progress, arrive
):
    write_raw_file(raw, "year=2025/a b+.json", TWO_DAY_SALES)
    object_keys = {
        1: "year%3D2025/a%20b+.json",
        2: "year=2025/a b%2B.json",
        3: "gone.json",
        4: "dimensions/dim_date.json",
    }
    events_stream = arrive(
        make_df(
            spark,
            [
                {"event_id": event_id, "object_key": key}
                for event_id, key in object_keys.items()
            ]
            * 2,
            FILE_EVENTS,
        )
    )

    def run_stream() -> None:
        notifications.process_notified(
            events_stream, raw.named, processed.root, progress
        )

    with stopped_at(notifications, "append_missing"):
        run_stream()
    run_stream()
    assert to_sorted_rows(processed.sales.read().groupBy("event_id").count()) == [
        (1, 4),
        (2, 4),
    ]
    run_log_df = (
        notifications.run_log(spark, processed.root)
        .read()
        .drop("object_key", "file_id")
    )
    assert to_sorted_rows(run_log_df) == [
        (1, "processed", 7, 4),
        (2, "processed", 7, 4),
        (3, "missing", 0, 0),
        (4, "ignored", 0, 0),
    ]


def test_store_revenue_ignores_late_duplicates(spark, tmp_path, progress, arrive):
    for sales in ([make_sale(1), make_sale(2, 2, None)], [make_sale(1), make_sale(3)]):
        stream = arrive(make_df(spark, sales))
        live_tables.track_store_revenue(stream, str(tmp_path), progress)
    uncommit_last_batch(progress)
    live_tables.track_store_revenue(stream, str(tmp_path), progress)
    assert to_sorted_rows(live_tables.STORE_REVENUE.read(spark, str(tmp_path))) == [
        (None, 1, 1, 1, 10_000),
        (date(2025, 1, 31), 1, 2, 2, 20_000),
    ]


def test_weekly_demand_is_idempotent_on_batch_replay(spark, tmp_path, progress, arrive):
    dimension_dfs = make_df(spark, [], DIM_PRODUCT), make_df(spark, [], DIM_STORE)
    stream = arrive(make_df(spark, [make_sale(1), make_sale(2)]))
    for _ in range(2):
        live_tables.track_weekly_demand(stream, *dimension_dfs, str(tmp_path), progress)
        uncommit_last_batch(progress)
    assert (
        values(live_tables.WEEKLY_DEMAND.read(spark, str(tmp_path)), "sales") == [2] * 7
    )


@pytest.mark.parametrize(
    "write",
    ["_publish", "overwrite"],
    ids=["before the totals", "between the two tables"],
)
def test_correction_retracts_revenue_from_original_date_despite_crash(
    spark, tmp_path, progress, arrive, write
):
    files_df = objects(
        spark,
        [make_sale(1, 1, 20250131)],
        [make_sale(1, 1, 20250301, total_amount=7.0)],
    )
    live_tables.track_corrected_revenue(
        arrive(files_df.filter("file_id = 1")), str(tmp_path), progress
    )
    stream = arrive(files_df.filter("file_id = 2"))
    with stopped_at(ParquetTable, write):
        live_tables.track_corrected_revenue(stream, str(tmp_path), progress)
    live_tables.track_corrected_revenue(stream, str(tmp_path), progress)
    actual = to_sorted_rows(live_tables.CORRECTED_REVENUE.read(spark, str(tmp_path)))
    assert actual == [(date(2025, 3, 1), 1, 700)]


def test_older_page_does_not_overwrite_newer_page(spark, tmp_path, progress, arrive):
    initial_products_df = make_df(
        spark,
        [{"product_id": 1, "brand": "stored"}, {"product_id": 2, "brand": "stored"}],
        DIM_PRODUCT,
    )
    for month, brand in ((6, None), (3, "older")):
        stream = arrive(
            make_bundle_pages(
                spark, (month, {"dim_product": [{"product_id": 1, "brand": brand}]})
            )
        )
        live_tables.track_products(stream, initial_products_df, str(tmp_path), progress)
    uncommit_last_batch(progress)
    live_tables.track_products(stream, initial_products_df, str(tmp_path), progress)
    current_products_df = live_tables.CURRENT_PRODUCTS.read(spark, str(tmp_path))
    actual = to_sorted_rows(
        current_products_df.select("product_id", "brand", "fetched_at")
    )
    assert actual == [(1, None, utc(2025, 6, 1)), (2, "stored", None)]


def test_landed_day_is_processed_in_one_batch_regardless_of_max_files(
    spark, raw_root, processed, progress, monkeypatch
):
    monkeypatch.setattr(landing, "PART_RECORDS", 1)
    ingest_day(spark, make_df(spark, TWO_DAY_SALES[:2]), raw_root, utc(2025, 1, 31))
    query = stream_process(spark, raw_root, processed.root, progress, max_files=1)
    assert query.lastProgress.batchId == 1
    assert values(processed.sales.read()) == [1]


def test_reupload_with_same_object_key_replaces_rows(
    spark, raw_root, raw, processed, progress
):
    def upload_and_process(mtime: int, body: list | str) -> list[int]:
        os.utime(write_raw_file(raw, "year=2025/day.json", body), (mtime, mtime))
        stream_uploads(spark, raw_root, processed.root, progress.folder)
        return values(processed.sales.read())

    write_raw_file(raw, "other.json", [make_sale(9)])
    # The "[{" bodies simulate truncated uploads.
    assert upload_and_process(1, "[{") == [9]
    assert (
        upload_and_process(2, TWO_DAY_SALES)
        == upload_and_process(3, "[{")
        == [1, 3, 5, 6, 9]
    )
    with stopped_at(batch_log.BatchLog, "add"):
        upload_and_process(4, [make_sale(1, 1, 20250301)])
    assert upload_and_process(4, [make_sale(1, 1, 20250301)]) == [1, 9]
    assert processed.rejected_files.read().count() == 2


def test_customer_profile_updates_are_idempotent_and_append_only(
    spark, tmp_path, progress, arrive
):
    root = str(tmp_path / "tables")
    initial_sales = [make_sale(1, 1, 20250301, store_id=7), make_sale(2, customer_id=2)]
    live_tables.track_customer_profiles(
        arrive(make_df(spark, initial_sales)), root, progress
    )
    initial_mtimes = get_file_mtimes(root)
    stream = arrive(make_df(spark, [initial_sales[0], make_sale(3)]))
    for _ in range(2):
        live_tables.track_customer_profiles(stream, root, progress)
        uncommit_last_batch(progress)
    assert to_sorted_rows(live_tables.CUSTOMER_PROFILES.read(spark, root))[0] == (
        1,
        2,
        20_000,
        date(2025, 1, 31),
        date(2025, 3, 1),
        1,
        7,
        "Mobile",
    )
    assert initial_mtimes.items() < get_file_mtimes(root).items()


def test_batch_log_compacts_periodically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_log, "FAN_IN", 2)
    log = batch_log.BatchLog(
        spark, str(tmp_path / "log"), columns(spark, id=[0]).schema, "id"
    )
    for batch_id in (0, 1, 2, 3, 4, 4):
        log.add(columns(spark, id=[batch_id]), batch_id)
    assert values(spark.read.parquet(log.path), "batch") == [3, 3, 3, 3, 4]
    assert values(log.read(), "id") == [0, 1, 2, 3, 4]
    assert values(log.look_up(columns(spark, id=[1, 4, 9]), before=4), "id") == [1]


def test_notification_matching_is_idempotent_on_batch_replay(
    spark, tmp_path, progress, arrive
):
    objects(spark, [], []).write.parquet(str(tmp_path / "files"))
    files_stream = read_parquet_stream(spark, str(tmp_path / "files"), RAW_FILES)
    event = {"event_id": 5, "object_key": "1.json", "event_time": utc(2025, 1, 1)}
    events_stream = arrive(make_df(spark, [event] * 3, FILE_EVENTS))
    for _ in range(2):
        notifications.match_notifications(
            files_stream, events_stream, str(tmp_path), progress
        )
        uncommit_last_batch(progress)
    assert to_sorted_rows(notifications.write_match_outcomes(spark, str(tmp_path))) == [
        (1, 5, "matched", 0),
        (2, None, "file_only", None),
    ]
