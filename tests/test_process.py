import json
from datetime import date
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, to_sorted_rows
from tests.rows import (
    TWO_DAY_SALES,
    write_raw_file,
    get_file_mtimes,
    make_df,
    objects,
    make_sale,
    utc,
    values,
)
from tillhouse.jobs.ingest import backfill_raw
from tillhouse.jobs.process import (
    CleaningSettings,
    daily_load,
    process_objects,
    process_raw,
)
from tillhouse.schemas import RAW_FILES
from tillhouse.sinks import landing
from tillhouse.sources.feed import Feed
from tillhouse.sources.raw_zone import read_raw

JANUARY_FILE = "year=2025/month=01/day=31/sales [1], (2)+.json"


@pytest.fixture
def mixed_zone(spark, raw_root, raw, monkeypatch):
    """Raw zone with one single-file day, one multi-part day and synthetic invalid files."""
    monkeypatch.setattr(landing, "PART_RECORDS", 1)
    backfill_raw(
        spark,
        make_df(spark, TWO_DAY_SALES),
        raw_root,
        date(2025, 2, 1),
        date(2025, 2, 2),
    )
    write_raw_file(raw, JANUARY_FILE, {"array": TWO_DAY_SALES[:3]})
    invalid_files = {
        "cut.json": '[{"sale_id": 8}, {',
        "blank.json": "",
        "upload.json.tmp": [make_sale(9, 9)],
    }
    for name, body in invalid_files.items():
        write_raw_file(raw, f"year=2025/month=11/day=01/{name}", body)
    return raw


@pytest.mark.parametrize(
    ("cleaning", "expected"),
    [
        (CleaningSettings(), [1, 3, 4, 5, 6]),
        (CleaningSettings(scope="batch"), [1, 3, 5, 6]),
        (CleaningSettings(keys=("sale_id",)), [1, 2, 3, 4, 5, 6, 7]),
    ],
    ids=["per file", "per batch", "lossless"],
)
def test_cleaning_settings_control_deduplication(
    spark, mixed_zone, processed, cleaning, expected
):
    process_raw(spark, mixed_zone.root, processed.root, utc(2026, 1, 1), cleaning)
    assert to_sorted_rows(
        processed.sales.read().select("sale_id", "processed_timestamp")
    ) == [(sale_id, utc(2026, 1, 1)) for sale_id in expected]
    assert values(processed.rejected_files.read(), "object_key") == [
        "year=2025/month=11/day=01/blank.json",
        "year=2025/month=11/day=01/cut.json",
        "year=2025/month=11/day=01/upload.json.tmp",
    ]


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        ("", [1, 2, 3, 4, 5, 6, 7]),
        ("year=2025/", [1, 2, 3, 4, 5, 6, 7]),
        ("year=2025/month=0", []),
        ("year=2025/month=02", [4, 5, 6, 7]),
        (JANUARY_FILE, [1, 2, 3]),
        ("gone.json", []),
    ],
)
def test_read_raw_matches_exact_directory_or_file_path(
    spark, mixed_zone, path, expected
):
    assert values(read_raw(spark, f"{mixed_zone.root}/{path}")) == expected


def test_external_and_corrupt_part_files_are_unwrapped_or_rejected(
    spark, raw_root, raw, processed
):
    backfill_raw(
        spark,
        make_df(spark, TWO_DAY_SALES),
        raw_root,
        date(2025, 1, 31),
        date(2025, 1, 31),
    )
    # Simulate part files named by other writers, including truncated ones.
    key_template = (
        "year=2025/month=03/day=01/part-0000{}-00000000-0000-0000-0000-000000000000{}"
    )
    write_raw_file(
        raw,
        key_template.format(0, "-c000.json"),
        {"array": [make_sale(8, 8), make_sale(9, 9)]},
    )
    write_raw_file(raw, key_template.format(1, ".c000.json"), '[{"sale_id": 10}, {')
    write_raw_file(raw, key_template.format(2, ".c000.txt"), '{"sale_id": 11}\n{"sale_')
    process_raw(spark, raw.root, processed.root)
    assert values(processed.sales.read()) == [1, 3, 8, 9]
    assert processed.rejected_files.read().count() == 2


def test_unknown_and_mistyped_feed_fields_are_preserved(
    spark, raw_root, raw, processed
):
    records = [
        make_sale(
            1,
            quantity="n/a",
            payment_method=5,
            coupon_code="A",
            Sale_ID=[1],
            unset=None,
        )
    ]
    response_body = json.dumps(records, indent=1).encode()
    feed = Feed(
        "https://feed.invalid", send=lambda url, timeout: (200, iter([response_body]))
    )
    daily_load(
        spark, feed, raw_root, processed.root, date(2025, 1, 31), date(2025, 1, 31)
    )
    assert [
        json.loads(Path(path).read_text()) for path in get_file_mtimes(raw.root)
    ] == records
    (row,) = processed.sales.read().collect()
    assert (row.sale_id, row.quantity, row.payment_method) == (1, None, None)
    assert json.loads(row.other_fields) == {"coupon_code": "A", "Sale_ID": [1]}


def test_missing_input_path_raises(spark, raw, processed):
    with pytest.raises(FileNotFoundError):
        process_raw(spark, f"{raw.root}/year=2031", processed.root)


def test_reruns_duplicate_rows_unless_mode_is_append_new(spark, raw, processed):
    path = write_raw_file(raw, "loose.json", TWO_DAY_SALES)
    process_raw(spark, path, processed.root)
    initial_mtimes = get_file_mtimes(processed.sales.path)
    process_raw(
        spark, path, processed.root, cleaning=CleaningSettings(mode="append_new")
    )
    assert values(processed.sales.read()) == [1, 3, 5, 6]
    process_raw(spark, path, processed.root)
    assert values(processed.sales.read()) == [1, 1, 3, 3, 5, 5, 6, 6]
    assert initial_mtimes.items() <= get_file_mtimes(processed.sales.path).items()


def test_empty_batch_does_not_raise(spark, processed):
    process_objects(objects(spark, [], {"array": []}), processed.root)
    assert processed.sales.read().isEmpty()


def test_invalid_cleaning_scope_raises():
    with pytest.raises(ValueError, match="scope"):
        CleaningSettings(scope="week")


def test_daily_load_reports_counts_and_processes_only_requested_dates(
    spark, raw_root, processed
):
    sales_df = make_df(spark, TWO_DAY_SALES)
    daily_load(
        spark, sales_df, raw_root, processed.root, date(2025, 1, 31), date(2025, 1, 31)
    )
    counts_df = daily_load(
        spark, sales_df, raw_root, processed.root, date(2025, 2, 1), date(2025, 2, 2)
    )
    assert to_sorted_rows(counts_df) == [(date(2025, 2, 1), 4), (date(2025, 2, 2), 0)]
    assert values(processed.sales.read()) == [1, 3, 4, 5, 6]


def test_restore_objects_preserves_ids_and_keys_and_prevents_path_traversal(
    spark, raw, tmp_path
):
    keys = ["a.json", "a.json", "../../up.json", "_hidden/.x:%41.json", "5@b.json"]
    rows = [
        {"file_id": index - 1, "object_key": key, "body": "é" * index}
        for index, key in enumerate(keys)
    ]
    archived_df = make_df(spark, rows, RAW_FILES).drop("landed_at")
    landing.restore_objects(archived_df, raw)
    assert_same_rows(raw.objects("").select(archived_df.columns), archived_df)
    assert get_file_mtimes(tmp_path) == get_file_mtimes(raw.root)
