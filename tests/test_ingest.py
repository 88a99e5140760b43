import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.comparison import assert_same_rows, to_sorted_rows
from tests.rows import (
    TWO_DAY_SALES,
    write_raw_file,
    get_file_mtimes,
    make_df,
    make_sale,
    utc,
    values,
)
from tillhouse.jobs.ingest import (
    IngestReport,
    backfill_raw,
    ingest_day,
    build_landing_manifest,
    resume_backfill,
)
from tillhouse.schemas import FACT_SALES
from tillhouse.sinks import landing
from tillhouse.sources.feed import Feed


def test_ingest_day_uses_utc_date_in_replay_year(spark, raw_root, raw):
    now = datetime(2027, 2, 1, 8, tzinfo=timezone(timedelta(hours=9)))
    report = ingest_day(
        spark, make_df(spark, TWO_DAY_SALES), raw_root, now, replay_year=2025
    )
    assert report == IngestReport(
        "success", 20250131, "year=2025/month=01/day=31/sales_2025-01-31.json", 3
    )
    assert values(raw.landed("year=2025/month=01/day=31")) == [1, 2, 3]


def test_replays_leap_day_in_non_leap_year(spark, raw_root):
    report = ingest_day(
        spark,
        make_df(spark, [make_sale(1, 1, 20250229)]),
        raw_root,
        utc(2028, 2, 29),
        replay_year=2025,
    )
    assert (report.date_id, report.records) == (20250229, 1)


def test_rerun_overwrites_day_partition_and_empty_feed_clears_it(spark, raw_root, raw):
    backfill_raw(
        spark,
        make_df(spark, TWO_DAY_SALES),
        raw_root,
        date(2025, 1, 31),
        date(2025, 2, 1),
    )
    february_mtimes = get_file_mtimes(raw.root, "year=2025/month=02")

    ingest_day(spark, make_df(spark, [make_sale(9)]), raw_root, utc(2025, 1, 31))
    assert values(raw.landed("")) == [4, 5, 6, 7, 9]
    assert (
        ingest_day(spark, make_df(spark, []), raw_root, utc(2025, 1, 31)).records == 0
    )
    assert values(raw.landed("")) == [4, 5, 6, 7]
    assert get_file_mtimes(raw.root, "year=2025/month=02") == february_mtimes


def test_failed_fetch_leaves_raw_data_unchanged(spark, raw_root, raw):
    def fail_in_february(url: str, timeout: float):
        return 500 if url.endswith("0201") else 200, iter([b'[{"sale_id": 99}]'])

    date_range = date(2025, 1, 31), date(2025, 2, 1)
    backfill_raw(spark, make_df(spark, TWO_DAY_SALES), raw_root, *date_range)
    with pytest.raises(Exception, match="status 500"):
        backfill_raw(
            spark,
            Feed("https://feed.invalid", send=fail_in_february),
            raw_root,
            *date_range,
        )
    assert values(raw.landed("")) == [1, 2, 3, 4, 5, 6, 7]


def test_task_failing_mid_response_is_retried_without_duplicates(spark, raw_root, raw):
    def disconnect_on_first_attempt(url: str, timeout: float):
        def stream_chunks():
            yield json.dumps(
                [{"sale_id": sale_id} for sale_id in range(25_000)]
            ).encode()[:-1]
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionResetError
            yield b"]"

        return 200, stream_chunks()

    feed = Feed("https://feed.invalid", send=disconnect_on_first_attempt)
    assert ingest_day(spark, feed, raw_root, utc(2025, 1, 31)).records == 25_000
    assert values(raw.landed("")) == list(range(25_000))


def test_array_layout_writes_one_document_per_file(spark, raw_root, raw):
    date_range = date(2025, 1, 30), date(2025, 2, 1)
    backfill_raw(
        spark, make_df(spark, TWO_DAY_SALES), raw_root, *date_range, layout="array"
    )
    documents = [
        json.loads(Path(path).read_text()) for path in sorted(get_file_mtimes(raw.root))
    ]
    assert documents == [[], TWO_DAY_SALES[:3], TWO_DAY_SALES[3:]]
    assert_same_rows(
        raw.landed("").select(FACT_SALES.names), make_df(spark, TWO_DAY_SALES)
    )
    assert values(build_landing_manifest(spark, raw_root, *date_range), "records") == [
        0,
        3,
        4,
    ]


def test_paginates_records_in_order_without_materializing(
    spark, raw, monkeypatch, written_plans
):
    monkeypatch.setattr(landing, "PAGE_RECORDS", 3)
    records_df = spark.range(10, numPartitions=1).selectExpr(
        "20250101 + id % 2 AS day_key", "to_json(struct(id AS sale_id)) AS record"
    )
    assert landing.land_raw(records_df, raw, [20250101, 20250102], "array") == {
        20250101: 2,
        20250102: 2,
    }
    pages = [
        json.loads(Path(path).read_text()) for path in sorted(get_file_mtimes(raw.root))
    ]
    assert [[record["sale_id"] for record in page] for page in pages] == [
        [0, 2, 4],
        [6, 8],
        [1, 3, 5],
        [7, 9],
    ]
    assert written_plans == []


def test_reversed_date_range_writes_no_files(spark, raw_root):
    backfill_raw(
        spark,
        make_df(spark, TWO_DAY_SALES),
        raw_root,
        date(2025, 2, 1),
        date(2025, 1, 31),
    )
    assert get_file_mtimes(raw_root) == {}


def test_resume_backfill_writes_only_missing_and_corrupt_partitions(
    spark, raw_root, raw
):
    feed_df = make_df(
        spark, [make_sale(day, day, 20250100 + day) for day in range(1, 7)]
    )
    # Simulate the files left by an interrupted backfill.
    existing_files = {
        "01/a.json": [make_sale(8), make_sale(8)],
        "02/a.json": [],
        "03/a.json": "[{",
        "04/a.json": "",
        "05/a.json.tmp": [],
    }
    paths = [
        write_raw_file(raw, f"year=2025/month=01/day={name}", body)
        for name, body in existing_files.items()
    ]
    mtimes_before = get_file_mtimes(raw.root)

    report_df = resume_backfill(
        spark, feed_df, raw_root, date(2025, 1, 1), date(2025, 1, 7)
    )
    expected_actions = [
        "kept",
        "kept",
        "replaced",
        "replaced",
        "replaced",
        "landed",
        "landed",
    ]
    expected_counts = [2, 0, 1, 1, 1, 1, 0]
    assert [row[1:] for row in to_sorted_rows(report_df)] == list(
        zip(expected_actions, expected_counts, strict=True)
    )
    mtimes_after = get_file_mtimes(raw.root)
    assert (
        sorted(path for path, _ in mtimes_before.items() & mtimes_after.items())
        == paths[:2]
    )

    report_df = resume_backfill(
        spark, feed_df, raw_root, date(2025, 1, 1), date(2025, 1, 7)
    )
    assert [row[1:] for row in to_sorted_rows(report_df)] == [
        ("kept", count) for count in expected_counts
    ]
    assert get_file_mtimes(raw.root) == mtimes_after
