"""Command-line interface with one subcommand per job. Options map to the job's parameters."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.builders.calendar import build_dim_date
from tillhouse.builders.synthetic import (
    DEFAULT_SEED,
    DimensionSizes,
    synthesize_dimensions,
    synthesize_sales,
)
from tillhouse.days import year_bounds
from tillhouse.functions.dates import date_to_key
from tillhouse.jobs import dimensions, erasure, imports, ingest, maintenance, process
from tillhouse.jobs.summary import MonthlySummary
from tillhouse.plans.catalog import PLANS
from tillhouse.schemas import (
    DIM_CUSTOMER,
    DIMENSIONS,
    FILE_EVENTS,
    STAR_TABLES,
    select_fields,
)
from tillhouse.session import build_session
from tillhouse.sinks.catalog import register_tables, register_views
from tillhouse.sinks.exports import export_csv, publish_bundle, publish_feed
from tillhouse.sinks.processed_zone import ProcessedZone
from tillhouse.sources.bundles import read_pages
from tillhouse.sources.csv_files import read_csv_table
from tillhouse.sources.feed import BUNDLE_RESOURCE
from tillhouse.sources.raw_zone import RawZone, split_input_path
from tillhouse.storage import StoragePath, join_path
from tillhouse.streaming import notifications
from tillhouse.streaming.raw_files import reject_empty_files, stream_process
from tillhouse.streaming.runner import StreamConfig, read_parquet_stream
from tillhouse.streaming.uploads import stream_uploads


def generate(
    spark: SparkSession,
    csv_root: str,
    year: int,
    sales: int = 10_000,
    products: int = DimensionSizes.products,
    stores: int = DimensionSizes.stores,
    customers: int = DimensionSizes.customers,
    seed: int = DEFAULT_SEED,
) -> None:
    """Generate a synthetic star schema of the given size and write it as five CSV tables."""
    sizes = DimensionSizes(products, stores, customers)
    tables = {
        "fact_sales": synthesize_sales(
            spark, sales, sizes, *year_bounds(year), seed=seed
        ),
        "dim_date": build_dim_date(spark, *year_bounds(year)),
        **synthesize_dimensions(spark, sizes, seed),
    }
    export_csv(tables, csv_root)


def publish(spark: SparkSession, csv_root: str, feed_folder: str) -> None:
    """Publish the five CSV tables as a file-based feed of sales and dimensions."""
    tables = {}
    for name, schema in STAR_TABLES.items():
        table_dir = StoragePath(spark, csv_root) / name
        path = table_dir.path if table_dir.exists() else f"{table_dir.path}.csv"
        tables[name] = read_csv_table(spark, path, schema)
    publish_feed(tables.pop("fact_sales"), feed_folder)
    publish_bundle(tables, join_path(feed_folder, BUNDLE_RESOURCE))


def process_raw(
    spark: SparkSession,
    input_path: str,
    processed_root: str,
    at: datetime | None = None,
    scope: str = process.CleaningSettings.scope,
    keys: Sequence[str] = process.CleaningSettings.keys,
    mode: str = process.CleaningSettings.mode,
    new_fields: str | None = None,
    keep_other_fields: bool = False,
) -> None:
    """Clean a raw file or directory tree and append the result to the processed table."""
    extra_schema = StructType.fromDDL(new_fields) if new_fields else StructType()
    settings = process.CleaningSettings(
        scope, tuple(keys), mode, extra_schema, keep_other_fields
    )
    process.process_raw(spark, input_path, processed_root, at, settings)


def stream(
    spark: SparkSession,
    raw_root: str,
    processed_root: str,
    progress_folder: str,
    interval: str | None = None,
    max_files: int | None = None,
    keep_other_fields: bool = False,
) -> None:
    """Clean each raw file that has arrived since the last run, exactly once."""
    config = StreamConfig(progress_folder, interval)
    settings = process.CleaningSettings(keep_other_fields=keep_other_fields)
    query = stream_process(spark, raw_root, processed_root, config, max_files, settings)
    reject_empty_files(spark, raw_root, processed_root)
    query.awaitTermination()


def process_notified(
    spark: SparkSession,
    events_folder: str,
    raw_root: str,
    processed_root: str,
    progress_folder: str,
    interval: str | None = None,
) -> None:
    """Clean the file referenced by each new notification and log the runs."""
    events_df = read_parquet_stream(spark, events_folder, FILE_EVENTS)
    raw_zone = RawZone.under(spark, raw_root)
    config = StreamConfig(progress_folder, interval)
    notifications.process_notified(
        events_df, raw_zone.named, processed_root, config
    ).awaitTermination()


def add_missing_members(spark: SparkSession, bundle: str, processed_root: str) -> None:
    """Add products, stores and customers referenced by sales but missing from the dimensions."""
    sales_df = ProcessedZone(spark, processed_root).sales.read()
    dimensions.add_missing_members(sales_df, read_pages(spark, bundle), processed_root)


def erase(
    spark: SparkSession, customers_csv: str, raw_root: str, processed_root: str
) -> DataFrame:
    """Erase customers from the raw and processed zones and report unparsable raw files."""
    customers_df = read_csv_table(
        spark, customers_csv, select_fields(DIM_CUSTOMER, ["customer_id"])
    )
    return erasure.erase_customers(customers_df, raw_root, processed_root)


def upsert(spark: SparkSession, input_path: str, processed_root: str) -> DataFrame:
    """Upsert corrected sales from raw files into the processed table."""
    actions_df = maintenance.upsert_sales(
        _read_raw_objects(spark, input_path), processed_root
    )
    return actions_df.groupBy("action").count()


def refresh_summary(
    spark: SparkSession, input_path: str, processed_root: str
) -> DataFrame:
    """Incrementally update the summary by month and store with new sales from raw files."""
    summary = MonthlySummary(spark, join_path(processed_root, "monthly_summary"))
    summary.refresh(_read_raw_objects(spark, input_path))
    return summary.read()


def merge_dimension(
    spark: SparkSession, bundle: str, processed_root: str, table: str
) -> DataFrame:
    """Upsert a bundle into a dimension, retaining absent members, and update its history."""
    pages_df = read_pages(spark, bundle)
    dimensions.update_history(pages_df, processed_root, table)
    return (
        dimensions.merge_dimension(pages_df, processed_root, table)
        .groupBy("action")
        .count()
    )


def extend_calendar(spark: SparkSession, processed_root: str) -> DataFrame:
    """Add missing dates to the date dimension for every year with stored sales."""
    sales_df = ProcessedZone(spark, processed_root).sales.read()
    return dimensions.extend_calendar(
        sales_df.select(date_to_key("date").alias("date_id")), processed_root
    )


def import_csv(spark: SparkSession, input_path: str, import_root: str) -> DataFrame:
    """Import CSV sales exports and quarantine lines that do not match the fact schema."""
    _, quarantine_df = imports.import_sales(
        imports.read_export_lines(spark, input_path), import_root
    )
    return quarantine_df.groupBy("status").count()


def register(spark: SparkSession, processed_root: str, database: str) -> None:
    """Register the processed tables in the catalog, or sync their new partitions and columns."""
    register_tables(ProcessedZone(spark, processed_root), database)


def sql(spark: SparkSession, processed_root: str, statement: str) -> DataFrame:
    """Run SQL over the processed fact_sales table and the four dimensions."""
    register_views(ProcessedZone(spark, processed_root))
    return spark.sql(statement)


def plan(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined job, check, report or model on a directory of source tables."""
    return PLANS[name](spark, data_dir)


def _read_raw_objects(spark: SparkSession, input_path: str) -> DataFrame:
    root, path = split_input_path(input_path)
    raw_zone = RawZone(spark, root)
    if not raw_zone.exists(path):
        raise FileNotFoundError(input_path)
    return raw_zone.objects(path)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


COMMANDS = {
    "generate": generate,
    "publish": publish,
    "ingest-day": ingest.ingest_day,
    "backfill-raw": ingest.backfill_raw,
    "resume-backfill": ingest.resume_backfill,
    "process": process_raw,
    "backfill-processed": process.backfill_processed,
    "daily-load": process.daily_load,
    "historical-load": process.historical_load,
    "load-dimensions": dimensions.load_dimensions,
    "merge-dimension": merge_dimension,
    "extend-calendar": extend_calendar,
    "stream": stream,
    "stream-uploads": stream_uploads,
    "process-notified": process_notified,
    "add-missing-members": add_missing_members,
    "erase": erase,
    "upsert": upsert,
    "reprocess": maintenance.reprocess_days,
    "compact": maintenance.compact_sales,
    "refresh-summary": refresh_summary,
    "import-csv": import_csv,
    "register": register,
    "sql": sql,
    "plan": plan,
}

OPTIONS = {
    "source": {"help": "the feed's HTTP(S) address or folder"},
    "bundle": {"help": "the feed's HTTP(S) address, or the path of bundle pages"},
    "raw_root": {"help": "root of the raw zone"},
    "processed_root": {"help": "root of the processed zone"},
    "input_path": {"help": "one file, or a folder at any depth"},
    "prefix": {"help": "a folder of the raw zone, such as a year's"},
    "csv_root": {"help": "folder with one CSV folder or <table>.csv file per table"},
    "feed_folder": {"help": "folder to publish to"},
    "import_root": {"help": "folder for the imported sales and the quarantine"},
    "progress_folder": {"help": "where the stream saves its progress"},
    "data_dir": {"help": "folder with one <table>.parquet per source table"},
    "first_day": {"type": date.fromisoformat, "help": "yyyy-MM-dd, included"},
    "last_day": {"type": date.fromisoformat, "help": "yyyy-MM-dd, included"},
    "year": {"type": int},
    "months": {
        "nargs": "+",
        "help": "partitions such as year=2025/month=1; by default all",
    },
    "replay_year": {"type": int, "help": "fetch today's month and day of this year"},
    "now": {
        "type": _parse_timestamp,
        "help": "the clock, in UTC unless it has an offset",
    },
    "at": {"type": _parse_timestamp, "help": "the processing time to stamp"},
    "table": {"choices": list(DIMENSIONS)},
    "layout": {"choices": ["lines", "array"]},
    "scope": {"choices": ["file", "batch"], "help": "what is deduplicated together"},
    "keys": {"nargs": "+", "help": "the columns that make records duplicates"},
    "mode": {"choices": ["append", "append_new"]},
    "new_fields": {
        "help": 'further feed fields to store as columns, such as "coupon_code string"'
    },
    "keep_other_fields": {
        "action": "store_true",
        "help": "store all undeclared fields as JSON",
    },
    "max_files": {"type": int, "help": "the most files in one batch"},
    "events_folder": {"help": "folder in which notifications arrive as Parquet files"},
    "customers_csv": {"help": "CSV with the one column customer_id"},
    "interval": {
        "help": 'keep running and look for files this often, such as "1 minute"'
    },
    "database": {"help": "the catalog database that holds the table names"},
    "statement": {"help": "Spark SQL"},
    "name": {
        "choices": sorted(PLANS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    **{
        name: {"type": int}
        for name in ("sales", "products", "stores", "customers", "seed")
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Load, clean and analyse retail sales."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in OPTIONS:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **OPTIONS[parameter.name],
                )
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--output",
                help="write the result to this new Parquet folder, not the screen",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    output_path = options.pop("output", None)
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if output_path is not None:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show()
    elif result is not None:
        print(json.dumps(dataclasses.asdict(result)))
