import inspect
import json
from pathlib import Path

import pytest

from tests.comparison import to_sorted_rows
from tests.rows import TWO_DAY_SALES, write_raw_file, make_df, make_sale, values
from tillhouse.cli import COMMANDS, OPTIONS, main
from tillhouse.schemas import DIMENSIONS, FILE_EVENTS


def run(command: str, **options) -> None:
    main(
        [
            command,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert "usage: tillhouse" in capsys.readouterr().out


@pytest.mark.parametrize("command", COMMANDS)
def test_every_required_parameter_has_an_option(command):
    _, *parameters = inspect.signature(COMMANDS[command]).parameters.values()
    assert {param.name for param in parameters if param.default is param.empty} <= set(
        OPTIONS
    )


def test_end_to_end_from_data_generation_to_sql_query(spark, tmp_path, capsys):
    csv, feed, raw, processed = (
        tmp_path / name for name in ("csv", "feed", "raw", "processed")
    )
    run("generate", csv_root=csv, year=2025, sales=2000)
    run("publish", csv_root=csv, feed_folder=feed)
    run(
        "load-dimensions",
        bundle=feed / "dimension_tables",
        raw_root=raw,
        processed_root=processed,
    )
    run(
        "ingest-day",
        source=feed,
        raw_root=raw,
        now="2031-03-01T12:00",
        replay_year=2025,
    )
    load_report, ingest_report = map(json.loads, capsys.readouterr().out.splitlines())
    assert load_report == {
        "status": "success",
        "tables": list(DIMENSIONS),
        "rejected_pages": 0,
    }
    run(
        "process",
        input_path=raw / "fact_sales",
        processed_root=processed,
        keys="sale_id",
    )
    join_query = (
        "SELECT sale_id FROM fact_sales JOIN dim_date ON date = full_date "
        "JOIN dim_store USING (store_id)"
    )
    run(
        "sql",
        processed_root=processed,
        statement=join_query,
        output=tmp_path / "answer",
    )

    generated_count = (
        spark.read.csv(str(csv / "fact_sales"), header=True)
        .filter("date_id = '20250301'")
        .count()
    )
    assert (
        0
        < generated_count
        == ingest_report["records"]
        == spark.read.parquet(str(tmp_path / "answer")).count()
    )


def test_maintenance_commands(spark, raw, processed, tmp_path):
    path = write_raw_file(raw, "year=2025/month=02/day=01/sales.json", TWO_DAY_SALES)
    (tmp_path / "page.json").write_text(
        json.dumps({"data": {"dim_store": [{"store_id": 4}]}})
    )
    run("upsert", input_path=path, processed_root=processed.root)
    run("compact", processed_root=processed.root, months="year=2025/month=2")
    run("extend-calendar", processed_root=processed.root)
    run(
        "merge-dimension",
        bundle=tmp_path / "page.json",
        processed_root=processed.root,
        table="dim_store",
    )
    run(
        "refresh-summary",
        input_path=path,
        processed_root=processed.root,
        output=tmp_path / "out",
    )

    assert values(processed.sales.read()) == [1, 2, 3, 4, 5, 6, 7]
    assert processed.dimension("dim_date").read().count() == 365
    assert values(processed.dimension("dim_store").read(), "store_id") == [4]
    assert values(spark.read.parquet(str(tmp_path / "out")), "sales") == [3, 4]


def test_schema_evolution_notification_and_erasure_commands(
    spark, tmp_path, raw_root, raw, processed
):
    path = write_raw_file(
        raw, "a.json", [make_sale(1, customer_id=7, coupon_code="A", note=1)]
    )
    root_args = ["--raw-root", raw_root, "--processed-root", processed.root]
    field_args = ["--new-fields", "coupon_code string", "--keep-other-fields"]
    main(["process", "--input-path", path, *root_args[2:], *field_args])

    events_dir, progress_dir, erasure_csv = (
        str(tmp_path / name) for name in ("events", "progress", "ids.csv")
    )
    make_df(
        spark, [{"event_id": 1, "object_key": "a.json"}], FILE_EVENTS
    ).write.parquet(events_dir)
    main(
        [
            "process-notified",
            "--events-folder",
            events_dir,
            "--progress-folder",
            progress_dir,
            *root_args,
        ]
    )
    Path(erasure_csv).write_text("customer_id\n7\n")
    main(["erase", "--customers-csv", erasure_csv, *root_args])
    stored_df = processed.sales.read().select(
        "event_id", "customer_id", "coupon_code", "other_fields"
    )
    assert to_sorted_rows(stored_df) == [
        (None, None, "A", '{"note":1}'),
        (1, None, None, None),
    ]
