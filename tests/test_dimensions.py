import json
from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, to_sorted_rows
from tests.rows import (
    get_file_mtimes,
    make_df,
    make_bundle_pages,
    make_sale,
    utc,
    values,
)
from tillhouse.builders.calendar import build_dim_date
from tillhouse.functions.text import original_name
from tillhouse.jobs import dimensions
from tillhouse.schemas import DIM_CUSTOMER, DIMENSIONS
from tillhouse.sinks.snapshots import snapshot_parquet
from tillhouse.sources.bundles import (
    parse_member_records,
    read_table_bundle,
    split_pages,
)


def customers(*countries: str | None) -> dict:
    """Build a ``dim_customer`` payload with IDs starting at 1; a country of "-" skips that ID."""
    records = [
        {"customer_id": customer_id, "country": country}
        for customer_id, country in enumerate(countries, start=1)
    ]
    return {"dim_customer": [record for record in records if record["country"] != "-"]}


def test_load_overwrites_both_snapshots_and_records_rejected_pages(
    spark, raw_root, processed
):
    schemas = {"dim_customer": DIM_CUSTOMER}
    dimensions.load_dimensions(
        spark,
        make_bundle_pages(spark, (1, customers("UK", "UK"))),
        raw_root,
        processed.root,
        schemas,
    )
    updated_pages = make_bundle_pages(
        spark,
        (1, customers("UK", "UK")),
        (2, customers("USA")),
        (2, customers(None)),
        (2, '{"data": {'),
    )
    for _ in range(2):
        dimensions.load_dimensions(
            spark, updated_pages, raw_root, processed.root, schemas
        )

    assert to_sorted_rows(processed.dimension("dim_customer").read()) == [
        (1, None, None)
    ]
    raw_json = "".join(
        Path(path).read_text()
        for path in get_file_mtimes(raw_root, "dimensions/dim_customer")
    )
    assert json.loads(raw_json) == {"customer_id": 1, "country": None, "language": None}
    assert values(processed.rejected_pages.read(), "bundle_id") == [3]


def test_fetch_without_valid_pages_preserves_snapshots(spark, raw_root, processed):
    snapshot_parquet(
        make_df(spark, [{"customer_id": 1}], DIM_CUSTOMER),
        processed.root,
        "dim_customer",
    )
    # Synthetic error responses.
    error_pages = make_bundle_pages(spark, (1, "busy"), (1, '{"error": "busy"}'))
    report = dimensions.load_dimensions(spark, error_pages, raw_root, processed.root)
    assert report == dimensions.LoadReport("nothing_loaded", [], 2)
    assert processed.dimension("dim_customer").read().count() == 1


def test_infers_schema_for_undeclared_tables(spark):
    first = {"id": 1, "rate": 1, "note": None, "code": 5}
    second = {"id": 2, "rate": 0.25, "active": True, "code": "x"}
    duplicate_page = (1, {"dim_tax": [first, first], "../up": [first]})
    tables = read_table_bundle(
        spark,
        make_bundle_pages(
            spark, duplicate_page, duplicate_page, (1, {"dim_tax": [second]})
        ),
    )
    assert list(tables) == [*DIMENSIONS, "../up", "dim_tax"]
    assert tables["dim_tax"].columns == ["active", "code", "id", "note", "rate"]
    assert to_sorted_rows(tables["dim_tax"]) == [
        *[(None, "5", 1, None, 1.0)] * 2,
        (True, "x", 2, None, 0.25),
    ]


def test_page_truncated_at_any_offset_yields_no_records(spark):
    body = json.dumps(
        {
            "data": {**customers("UK"), "dim_store": [{"store_id": 1}]},
            "tables": ["dim_store"],
        }
    )
    truncated_pages = make_bundle_pages(
        spark, *[(1, body[:end]) for end in range(len(body))]
    )
    assert parse_member_records(split_pages(truncated_pages)).isEmpty()


def test_json_encoded_strings_are_not_parsed_as_records_or_tables(spark):
    data = {
        "dim_store": ['{"store_id":3}', {"store_id": 4}, [5]],
        "dim_product": '[{"product_id":1}]',
    }
    records = parse_member_records(split_pages(make_bundle_pages(spark, (1, data))))
    assert to_sorted_rows(records.select("member_id", "position")) == [(4, 1)]


def test_load_supports_arbitrary_table_names_and_schemas(spark, raw_root, processed):
    rows = [{"a.b": 1, "A": 2**63, "a": [1], "": 1.0, "`": True}, {}]
    pages = make_bundle_pages(
        spark, (1, {"../_up": rows, "dim-empty": [{}], "none": []})
    )
    dimensions.load_dimensions(spark, pages, raw_root, processed.root, {})
    stored_tables = {
        original_name(table_dir.name): spark.read.parquet(str(table_dir))
        for table_dir in Path(processed.root, "dimensions").iterdir()
    }
    assert {name: table.count() for name, table in stored_tables.items()} == {
        "../_up": 2,
        "dim-empty": 1,
        "none": 0,
    }
    assert list(map(original_name, stored_tables["../_up"].columns)) == [
        "",
        "A",
        "`",
        "a",
        "a.b",
    ]
    assert to_sorted_rows(stored_tables["../_up"].filter(F.isnotnull("a"))) == [
        (1.0, 2.0**63, True, "[1]", 1)
    ]


def test_add_missing_members_is_idempotent(spark, processed):
    snapshot_parquet(
        make_df(spark, [{"customer_id": 1}], DIM_CUSTOMER),
        processed.root,
        "dim_customer",
    )
    mtimes_before = get_file_mtimes(processed.root)
    sales = make_df(
        spark,
        [make_sale(1, customer_id=customer_id) for customer_id in (1, 2, 2, -3, None)],
    )
    pages = make_bundle_pages(
        spark, (1, customers("UK", "UK", "UK")), (2, customers("USA", "USA")), (3, {})
    )
    for _ in range(2):
        dimensions.add_missing_members(sales, pages, processed.root)
    assert to_sorted_rows(
        processed.dimension("dim_customer").read().drop("language")
    ) == [(-3, None, "placeholder"), (1, None, None), (2, "USA", "fetched")]
    assert mtimes_before.items() <= get_file_mtimes(processed.root).items()


def test_merge_retains_members_missing_from_source_and_is_idempotent(spark, processed):
    existing_df = make_df(
        spark, customers("UK", "UK", "UK")["dim_customer"], DIM_CUSTOMER
    )
    snapshot_parquet(existing_df, processed.root, "dim_customer")
    pages = make_bundle_pages(spark, (1, customers("UK", None, "-", "USA")))
    for expected in (
        ["unchanged", "updated", "retained", "inserted"],
        ["unchanged", "unchanged", "retained", "unchanged"],
    ):
        actions = dimensions.merge_dimension(pages, processed.root, "dim_customer")
        assert [action for _, action in to_sorted_rows(actions)] == expected
        result = [
            row[1] for row in to_sorted_rows(processed.dimension("dim_customer").read())
        ]
        assert result == ["UK", None, "UK", "USA"]


def test_incremental_scd2_history_matches_batch_load(spark, tmp_path):
    fetches = [
        (1, customers("UK", None)),
        (2, customers("UK", "-")),
        (3, customers("UK", "-")),
        (4, customers("USA", None)),
    ]
    incremental_root = str(tmp_path / "stepwise")
    batch_root = str(tmp_path / "at once")
    for fetch in [*fetches, fetches[1], fetches[3]]:
        dimensions.update_history(
            make_bundle_pages(spark, fetch), incremental_root, "dim_customer"
        )
    dimensions.update_history(
        make_bundle_pages(spark, *fetches), batch_root, "dim_customer"
    )

    history = dimensions.get_history_table(
        spark, incremental_root, "dim_customer"
    ).read()
    assert_same_rows(
        history, dimensions.get_history_table(spark, batch_root, "dim_customer").read()
    )
    assert to_sorted_rows(history.drop("language")) == [
        (1, 1, "UK", utc(2025, 1, 1), utc(2025, 4, 1), False),
        (1, 2, "USA", utc(2025, 4, 1), None, True),
        (2, 1, None, utc(2025, 1, 1), utc(2025, 2, 1), False),
        (2, 2, None, utc(2025, 4, 1), None, True),
    ]


def test_extend_calendar_preserves_existing_dates(spark, processed):
    snapshot_parquet(
        build_dim_date(spark, date(2024, 1, 1), date(2024, 1, 31)),
        processed.root,
        "dim_date",
    )
    mtimes_before = get_file_mtimes(processed.root)
    sales = make_df(spark, [make_sale(1, 1, 20240615), make_sale(2, 2, 20250229)])
    assert [
        dimensions.extend_calendar(sales, processed.root).count() for _ in range(2)
    ] == [335, 0]
    assert_same_rows(
        processed.dimension("dim_date").read(),
        build_dim_date(spark, date(2024, 1, 1), date(2024, 12, 31)),
    )
    assert mtimes_before.items() <= get_file_mtimes(processed.root).items()
