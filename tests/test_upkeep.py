"""Idempotency and crash recovery tests for upserts, reprocessing, compaction and summaries."""

import re
from datetime import date
from pathlib import Path

import pytest

from tests.comparison import to_sorted_rows
from tests.rows import (
    write_raw_file,
    get_file_mtimes,
    make_df,
    objects,
    make_sale,
    stopped_at,
    utc,
    values,
)
from tillhouse.jobs.erasure import erase_customers
from tillhouse.jobs.ingest import ingest_day
from tillhouse.jobs.maintenance import compact_sales, reprocess_days, upsert_sales
from tillhouse.jobs.summary import MonthlySummary
from tillhouse.operators.cleaning import to_processed_sales
from tillhouse.operators.sieve import KeyBitmapFilter
from tillhouse.schemas import DIM_CUSTOMER
from tillhouse.sinks.snapshots import snapshot_json, snapshot_parquet
from tillhouse.sinks.table import ParquetTable
from tillhouse.storage import StoragePath, ScratchSpace

STORED_SALES = [
    make_sale(1, 1, 20250110),
    make_sale(2, 2, 20250131),
    make_sale(3, 3, 20250201),
    make_sale(4, 4, 20250301),
    make_sale(5, 5, 0),
]


@pytest.fixture
def zone(spark, processed):
    processed.sales.append(
        to_processed_sales(make_df(spark, STORED_SALES), utc(2025, 6, 1))
    )
    return processed


def test_upsert_moves_corrected_sales_and_rerun_is_noop(spark, zone):
    march_mtimes = get_file_mtimes(zone.sales.path, "year=2025/month=3")
    files_df = objects(
        spark,
        [make_sale(3, 3, 20250202), STORED_SALES[3], make_sale(None)],
        [make_sale(3, 3, 20250401), make_sale(5, 5, -1), make_sale(6)],
    )
    assert to_sorted_rows(upsert_sales(files_df, zone.root)) == [
        (3, "updated"),
        (4, "unchanged"),
        (5, "updated"),
        (6, "inserted"),
    ]
    month_by_sale_id = dict(
        to_sorted_rows(zone.sales.read().select("sale_id", "month"))
    )
    assert month_by_sale_id == {1: 1, 2: 1, 3: 4, 4: 3, 5: None, 6: 1}
    assert get_file_mtimes(zone.sales.path, "year=2025/month=3") == march_mtimes

    mtimes_after_upsert = get_file_mtimes(zone.sales.path)
    assert set(values(upsert_sales(files_df, zone.root), "action")) == {"unchanged"}
    assert get_file_mtimes(zone.sales.path) == mtimes_after_upsert


def test_upsert_into_large_table_copies_unaffected_rows_without_shuffle(
    spark, zone, no_broadcasts, written_plans
):
    files_df = objects(
        spark,
        [make_sale(2, 2, 20250401), STORED_SALES[3], make_sale(5, 5, -1), make_sale(6)],
    )
    with stopped_at(ParquetTable, "_publish"):
        upsert_sales(files_df, zone.root)
    assert "hashpartitioning" not in written_plans[-1]
    expected = [(1, 1), (2, 4), (3, 2), (4, 3), (5, None), (6, 1)]
    assert to_sorted_rows(zone.sales.read().select("sale_id", "month")) == expected
    assert set(values(upsert_sales(files_df, zone.root), "action")) == {"unchanged"}
    assert to_sorted_rows(zone.sales.read().select("sale_id", "month")) == expected


def test_bitmap_filter_nulls_column_only_for_unmatched_keys(spark):
    df = spark.range(2000).selectExpr(
        "nullif(id, 0) AS key", "id AS value", "id < 200 AS known"
    )
    with ScratchSpace(spark) as scratch:
        masked_df = KeyBitmapFilter(df.filter("known"), ["key"], scratch).blank_others(
            df, "value"
        )
        assert masked_df.count() == 2000
        assert to_sorted_rows(masked_df.filter("known")) == to_sorted_rows(
            df.filter("known")
        )
        assert masked_df.filter("NOT known AND value IS NOT NULL").count() < 180


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr(
        "nullif(id, 0) AS key", "id % 10 = 0 AS is_known"
    )
    with ScratchSpace(spark) as scratch:
        matched, unmatched = KeyBitmapFilter(
            df.filter("is_known"), ["key"], scratch
        ).split(df)
        matched, unmatched = (
            dict(to_sorted_rows(split_df.groupBy("is_known").count()))
            for split_df in (matched, unmatched)
        )
    assert matched[True] == 5000
    assert matched[False] < 4500
    assert unmatched == {False: 45_000 - matched[False]}


def test_append_distinct_deduplicates_with_single_shuffle(
    spark, processed, written_plans
):
    processed.sales.append_distinct(
        to_processed_sales(make_df(spark, STORED_SALES * 2)), "sale_id"
    )
    assert values(processed.sales.read()) == [1, 2, 3, 4, 5]
    assert len(re.findall("Exchange", written_plans[-1])) == 1


@pytest.mark.parametrize(
    "newest", [20.0, 100.0], ids=["a correction", "the stored values"]
)
def test_upserting_older_file_does_not_overwrite_newer_values(spark, zone, newest):
    files_df = objects(
        spark, *([make_sale(2, 2, total_amount=amount)] for amount in (10.0, newest))
    )
    upsert_sales(files_df.filter("file_id = 2"), zone.root)
    assert to_sorted_rows(upsert_sales(files_df.filter("file_id = 1"), zone.root)) == [
        (2, "unchanged")
    ]
    assert values(zone.sales.read().filter("sale_id = 2"), "total_amount") == [newest]


@pytest.mark.parametrize(
    "months", [None, ["year=2025/month=1"]], ids=["all", "one month"]
)
def test_compaction_preserves_corrections_and_null_sale_ids(spark, zone, months):
    corrections = [
        make_sale(1, 1, 20250110, quantity=2),
        make_sale(2, 2, 20250202),
        *[make_sale(None)] * 2,
    ]
    zone.sales.append(to_processed_sales(make_df(spark, corrections), utc(2025, 7, 1)))
    zone.sales.append(
        to_processed_sales(make_df(spark, STORED_SALES[:2]), utc(2025, 8, 1))
    )
    expected = to_sorted_rows(zone.current_sales())
    compact_sales(spark, zone.root, months)
    assert values(zone.sales.read()) == [None, None, 1, 1, 2, 2, 3, 4, 5]
    assert to_sorted_rows(zone.current_sales()) == expected


def test_erasure_changes_only_customer_ids_and_recovers_from_crash(
    spark, raw_root, raw, zone
):
    target_sale = make_sale(
        9, 9, 20250301, customer_id=77, device_type='"customer_id": 77', store_id=77
    )
    zone.sales.append(to_processed_sales(make_df(spark, [target_sale])))
    customers_df = make_df(
        spark, [{"customer_id": 1}, {"customer_id": 77}], DIM_CUSTOMER
    )
    snapshot_json(customers_df, raw_root, "dim_customer")
    snapshot_parquet(customers_df, zone.root, "dim_customer")
    ingest_day(spark, make_df(spark, [target_sale]), raw_root, utc(2025, 3, 1))
    wrapped_file = Path(
        write_raw_file(
            raw, "a.json", {"array": [target_sale, make_sale(8, customer_id=770)]}
        )
    )
    expected = wrapped_file.read_text().replace(
        ' "customer_id": 77,', ' "customer_id": null,'
    )
    # The second file is deliberately truncated.
    other_paths = [
        write_raw_file(raw, "b.json", STORED_SALES),
        write_raw_file(raw, "c.json", '[{"customer_id": 77'),
    ]
    unaffected_mtimes = get_file_mtimes(zone.sales.path, "year=2025/month=1")
    unaffected_mtimes |= {path: get_file_mtimes(raw.root)[path] for path in other_paths}

    with stopped_at(ParquetTable, "_publish"):
        erase_customers(customers_df.filter("customer_id = 77"), raw_root, zone.root)
    unreadable_df = erase_customers(
        customers_df.filter("customer_id = 77"), raw_root, zone.root
    )
    assert values(unreadable_df, "object_key") == ["c.json"]
    assert wrapped_file.read_text() == expected
    assert to_sorted_rows(raw.landed("").select("customer_id", "store_id")) == [
        (None, 77)
    ]
    assert values(zone.sales.read(), "customer_id") == [None, 1, 1, 1, 1, 1]
    assert values(zone.dimension("dim_customer").read(), "customer_id") == [1]
    assert values(
        spark.read.json(f"{raw_root}/dimensions/dim_customer"), "customer_id"
    ) == [1]
    assert (
        unaffected_mtimes.items()
        <= (get_file_mtimes(zone.root) | get_file_mtimes(raw.root)).items()
    )


def test_interrupted_upsert_is_completed_by_next_run(spark, zone):
    files_df = objects(spark, [make_sale(1, 1, 20250202)])
    with stopped_at(ParquetTable, "_publish"):
        upsert_sales(files_df, zone.root)
    upsert_sales(files_df, zone.root)
    actual = to_sorted_rows(zone.sales.read().select("sale_id", "month"))
    assert actual == [(1, 2), (2, 1), (3, 2), (4, 3), (5, None)]


def test_reprocessing_preserves_other_days_in_affected_months(spark, zone):
    march_mtimes = get_file_mtimes(zone.sales.path, "year=2025/month=3")
    feed_df = make_df(
        spark,
        [
            make_sale(7, 7, 20250130),
            make_sale(8, 7, 20250130),
            make_sale(9, 9, 20250301),
        ],
    )
    for _ in range(2):
        reprocess_days(spark, feed_df, zone.root, date(2025, 1, 25), date(2025, 2, 7))
        assert values(zone.sales.read()) == [1, 4, 5, 7]
    assert get_file_mtimes(zone.sales.path, "year=2025/month=3") == march_mtimes


def test_compaction_keeps_earliest_duplicate(spark, zone):
    zone.sales.append(
        to_processed_sales(make_df(spark, STORED_SALES[:2]), utc(2025, 7, 1))
    )
    report_df = compact_sales(spark, zone.root)
    assert to_sorted_rows(report_df.filter("month = 1")) == [
        (2025, 1, 4, 2, 20_000, 2, 1)
    ]
    assert values(zone.sales.read(), "processed_timestamp") == [utc(2025, 6, 1)] * 5
    assert compact_sales(spark, zone.root).filter("rows_before <> rows_after").isEmpty()


def test_stored_sales_round_trip_to_feed_schema(spark, zone):
    corrected_sale = make_sale(1, 1, None, quantity=3)
    zone.sales.append(
        to_processed_sales(
            make_df(spark, [corrected_sale, make_sale(None)]), utc(2025, 7, 1)
        )
    )
    assert to_sorted_rows(zone.current_sales()) == to_sorted_rows(
        make_df(spark, [corrected_sale, *STORED_SALES[1:]])
    )


def test_date_range_read_prunes_month_partitions(zone):
    sales_df = zone.sales_between(date(2025, 1, 20), date(2025, 2, 1))
    assert values(sales_df) == [2, 3]
    assert {path.split("/")[-2] for path in sales_df.inputFiles()} == {
        "month=1",
        "month=2",
    }


@pytest.mark.parametrize("marker", [1, 2], ids=["before recording", "after adding"])
def test_monthly_summary_counts_each_sale_once_despite_crash(spark, tmp_path, marker):
    summary = MonthlySummary(spark, str(tmp_path))
    summary.load(make_df(spark, STORED_SALES[:2]))
    files_df = objects(
        spark,
        [make_sale(2), make_sale(6), make_sale(7, 7, 20241231)],
        [make_sale(6, total_amount=1.0)],
    )
    with stopped_at(StoragePath, "create", call=2 * marker - 1):
        summary.refresh(files_df)
    summary.refresh(files_df)
    assert to_sorted_rows(summary.read()) == [
        (2024, 12, 1, 1, 10_000, 1),
        (2025, 1, 1, 3, 30_000, 1),
    ]
