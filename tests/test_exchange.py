"""Round-trip tests for the import and export formats shared with external systems."""

import json
import math
import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import (
    EDGE_CASE_STRINGS,
    generate_edge_case_tables,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.rows import columns, objects, make_sale, values
from tillhouse.builders.calendar import build_dim_date
from tillhouse.jobs.imports import import_sales, read_export_lines
from tillhouse.jobs.process import CleaningSettings, process_objects
from tillhouse.plans import exchange
from tillhouse.plans.exchange_sql import IMPORT_SALES_CSV
from tillhouse.schemas import DIMENSIONS, FACT_SALES, STRING, struct_of
from tillhouse.sinks.catalog import register_tables
from tillhouse.sinks.exports import publish_bundle, write_csv_table
from tillhouse.sources.bundles import (
    parse_member_records,
    read_pages,
    split_pages,
    read_table_bundle,
)
from tillhouse.sources.csv_files import read_csv_table
from tillhouse.sources.tables import read_dimensions


def to_json_record(row: dict) -> dict:
    def encode_value(value):
        if isinstance(value, float) and not math.isfinite(value):
            return None
        return value.isoformat() if isinstance(value, date) else value

    return {name: encode_value(value) for name, value in row.items()}


def group_sales_by(*keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(
        generate_edge_case_tables()["fact_sales"], key=lambda row: row["sale_id"]
    ):
        groups[tuple(row[key] for key in keys)].append(to_json_record(row))
    return groups


def test_payloads_contain_ordered_rows_per_group(spark, awkward_dir):
    payloads = exchange.publish_sales_payloads(spark, awkward_dir).collect()
    result = {(row.date_id, row.store_id): json.loads(row.payload) for row in payloads}
    assert result == group_sales_by("date_id", "store_id")
    assert all(
        row.records == len(json.loads(row.payload)) and "\n" not in row.payload
        for row in payloads
    )


def test_pagination_fills_pages_and_covers_all_daily_records(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(exchange, "FEED_PAGE_RECORDS", 30)
    pages = exchange.publish_paged_payloads(spark, awkward_dir).collect()
    assert {(row.date_id, row.page): json.loads(row.payload) for row in pages} == {
        (date_id, start // 30): records[start : start + 30]
        for (date_id,), records in group_sales_by("date_id").items()
        for start in range(0, len(records), 30)
    }


def test_bundle_records_deserialize_to_source_rows(spark, awkward_dir):
    tables = generate_edge_case_tables()
    records = to_sorted_rows(exchange.publish_dimension_bundle(spark, awkward_dir))
    assert [(*record[:3], json.loads(record[3])) for record in records] == sorted(
        (name, next(iter(row.values())), position, to_json_record(row))
        for position, name in enumerate(DIMENSIONS, start=1)
        for row in tables[name]
    )


def test_bundle_round_trip_preserves_tables(spark, small_dir, tmp_path):
    dimensions = read_dimensions(spark, small_dir)
    publish_bundle(dimensions, str(tmp_path), page_records=100)
    pages_df = read_pages(spark, str(tmp_path))
    assert pages_df.count() > 5
    assert parse_member_records(split_pages(pages_df)).count() == sum(
        df.count() for df in dimensions.values()
    )
    for name, df in read_table_bundle(spark, str(tmp_path)).items():
        assert_same_rows(df, dimensions[name])


def test_csv_round_trip_preserves_strings_in_any_column(spark, tmp_path):
    strings = [
        None,
        *[
            prefix + suffix
            for prefix in EDGE_CASE_STRINGS
            for suffix in EDGE_CASE_STRINGS
        ],
        "\r",
        "\n",
        ",",
    ]
    df = columns(spark, first=strings, middle=strings, last=strings[::-1])
    for _ in range(2):
        write_csv_table(df, str(tmp_path))
    assert to_sorted_rows(
        read_csv_table(spark, str(tmp_path), df.schema)
    ) == to_sorted_rows(df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_line_endings_are_detected_from_header(spark, tmp_path, line_end):
    lines = ["customer_id,country,language", '1,"U\nK",en', "2,,", ""]
    (tmp_path / "customers.csv").write_bytes(line_end.join(lines).encode())
    df = read_csv_table(spark, str(tmp_path), DIMENSIONS["dim_customer"])
    assert to_sorted_rows(df) == [(1, "U\nK", "en"), (2, None, None)]


def test_csv_round_trip_preserves_doubles_exactly(spark, tmp_path):
    numbers = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        2e23,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    df = columns(spark, id=list(range(len(numbers))), number=numbers)
    write_csv_table(df, str(tmp_path))
    assert to_sorted_rows(
        read_csv_table(spark, str(tmp_path), df.schema)
    ) == to_sorted_rows(df)


def test_csv_reader_infers_schema_and_rejects_mismatched_header(spark, tmp_path):
    write_csv_table(
        build_dim_date(spark, date(2025, 1, 1), date(2025, 1, 9)), str(tmp_path)
    )
    inferred_types = dict(read_csv_table(spark, str(tmp_path)).dtypes)
    assert (inferred_types["full_date"], inferred_types["is_weekend"]) == (
        "date",
        "boolean",
    )
    with pytest.raises(Exception, match="CSV header"):
        read_csv_table(spark, str(tmp_path), FACT_SALES).collect()


def test_import_loads_valid_sales_and_quarantines_malformed_lines(spark, tmp_path):
    # Synthetic export with one valid line and two malformed lines.
    lines = [
        ",".join(FACT_SALES.names),
        "1,2,3,4,5,6,7,8,0,56,PayPal,",
        "",
        "1,2",
        "x" + "," * 11,
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    sales_df, quarantine_df = import_sales(
        read_export_lines(spark, str(tmp_path / "export.csv")), str(tmp_path / "out")
    )
    assert values(sales_df.filter(F.isnull("device_type")), "total_amount") == [56.0]
    assert to_sorted_rows(quarantine_df.drop("line_id")) == [
        ("export.csv", lines[3], "bad_shape"),
        ("export.csv", lines[4], "bad_value"),
    ]


def test_catalog_tables_pick_up_new_partitions_and_columns(spark, processed):
    register_tables(processed, "analysts")
    assert spark.table("analysts.dim_store").isEmpty()
    process_objects(objects(spark, [make_sale(1)]), processed.root)
    register_tables(processed, "analysts")
    assert values(spark.table("analysts.fact_sales")) == [1]

    coupon_settings = CleaningSettings(new_fields=struct_of(coupon_code=STRING))
    next_batch_df = objects(
        spark, [make_sale(2, 2), make_sale(3, 3, 20250901, coupon_code="AUTUMN")]
    )
    process_objects(next_batch_df, processed.root, cleaning=coupon_settings)
    register_tables(processed, "analysts")
    result_df = spark.sql("SELECT sale_id, month, coupon_code FROM analysts.fact_sales")
    assert to_sorted_rows(result_df) == [(1, 1, None), (2, 1, None), (3, 9, "AUTUMN")]


def test_csv_import_matches_reference_sql_on_fuzzed_lines(spark, tmp_path):
    rng = random.Random(0)
    tokens = [*'",\\#-.e a17\t\r\n\0é', '""', '"']

    def generate_line() -> str:
        fields = [*["1"] * 10, "a", "b"]
        fuzzed_value = "".join(rng.choices(tokens, k=rng.randint(0, 4)))
        fields[rng.choice([0, 7, 10, 11])] = rng.choice(
            [fuzzed_value, f'"{fuzzed_value}"']
        )
        return ",".join(fields)

    lines = [
        {"line_id": line_id, "file_name": "a.csv", "line_text": generate_line()}
        for line_id in range(5000)
    ]
    data_dir = write_tables(tmp_path, {"export_lines": lines})
    assert_matches_sql(
        exchange.import_sales_csv(spark, data_dir), IMPORT_SALES_CSV, data_dir
    )
