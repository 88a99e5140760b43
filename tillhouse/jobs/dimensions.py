"""Load, merge and diff dimension snapshots, and maintain their SCD Type 2 history."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.builders.calendar import find_missing_calendar_days
from tillhouse.frames import union_dimensions
from tillhouse.functions.columns import concat_matching_names
from tillhouse.operators.dedupe import keep_last
from tillhouse.operators.joins import lookup
from tillhouse.schemas import (
    BOOLEAN,
    DIMENSIONS,
    INT,
    STRING,
    TIMESTAMP,
    merge_schemas,
    select_fields,
    struct_of,
)
from tillhouse.session import run_concurrently
from tillhouse.sinks.merge import append_missing
from tillhouse.sinks.processed_zone import ProcessedZone
from tillhouse.sinks.snapshots import snapshot_json, snapshot_parquet
from tillhouse.sinks.table import ParquetTable
from tillhouse.sources.bundles import (
    FETCH_ORDER,
    BundleSource,
    latest_members_per_fetch,
    parse_dimension_snapshots,
    latest_fetch,
    parse_member_records,
    select_dimension,
    read_pages,
    split_pages,
    parse_tables,
)
from tillhouse.storage import (
    materialize,
    materialize_with_count,
    materialize_measured,
    staged,
)

# Dimensions whose members are referenced by foreign keys in sales.
MEMBER_TABLES = ("dim_product", "dim_store", "dim_customer")


@dataclass(frozen=True)
class LoadReport:
    status: str
    tables: list[str]
    rejected_pages: int


def load_dimensions(
    spark: SparkSession,
    bundle: BundleSource,
    raw_root: str,
    processed_root: str,
    tables: Mapping[str, StructType] = DIMENSIONS,
) -> LoadReport:
    """Overwrite each table's raw JSON and processed Parquet snapshots with the latest fetch.

    Tables not declared in ``tables`` are loaded with inferred schemas. Unparsable pages are
    skipped and recorded in the processed zone's ``rejected_pages`` table. If the fetch has no
    valid pages, the snapshots are left unchanged and the status is ``nothing_loaded``.
    """
    pages_df, valid_count, rejected_count = materialize_measured(
        split_pages(latest_fetch(read_pages(spark, bundle))),
        F.count_if("is_good"),
        F.count_if(~F.col("is_good")),
    )
    if rejected_count:
        rejected_table = ProcessedZone(spark, processed_root).rejected_pages
        append_missing(
            rejected_table, pages_df.filter("NOT is_good"), ["bundle_id", "fetched_at"]
        )

    fetched_tables = parse_tables(pages_df, tables) if valid_count else {}
    write_tasks = [
        partial(write_snapshot, df, root, name)
        for name, df in fetched_tables.items()
        for write_snapshot, root in (
            (snapshot_json, raw_root),
            (snapshot_parquet, processed_root),
        )
    ]
    run_concurrently(spark, operator.call, write_tasks)
    return LoadReport(
        "success" if valid_count else "nothing_loaded",
        list(fetched_tables),
        rejected_count,
    )


def merge_dimension(
    pages_df: DataFrame, processed_root: str, table_name: str
) -> DataFrame:
    """Upsert the latest fetch into a stored dimension.

    Members absent from the fetch are retained because historical sales may reference them.
    Returns each member's id with its ``action``: inserted, retained, updated or unchanged.
    """
    table = (
        ProcessedZone(pages_df.sparkSession, processed_root)
        .dimension(table_name)
        .recover()
    )
    key, *attributes = DIMENSIONS[table_name].names
    stored_df = table.read().select(key, F.struct(attributes).alias("stored"))
    fetched_df = parse_dimension_snapshots(latest_fetch(pages_df), table_name).select(
        key, F.struct(attributes).alias("fetched")
    )
    action = _classify_change(
        only_fetched="inserted", only_stored="retained", different="updated"
    )
    merged_df = materialize(
        stored_df.join(fetched_df, key, "full")
        .select(
            key,
            F.coalesce("fetched", "stored").alias("member"),
            action.otherwise("unchanged").alias("action"),
        )
        .select(key, "member.*", "action")
    )
    table.replace(merged_df)
    return merged_df.select(key, "action")


def add_missing_members(
    sales_df: DataFrame, pages_df: DataFrame, processed_root: str
) -> None:
    """Add products, stores and customers referenced by sales but missing from the dimensions.

    Members found in any fetch get their latest attributes and an ``origin`` of ``fetched``. The
    rest get null attributes and an ``origin`` of ``placeholder``. Existing files are not rewritten,
    so their rows have a null ``origin``.
    """
    processed_zone = ProcessedZone(sales_df.sparkSession, processed_root)
    schemas = {name: DIMENSIONS[name] for name in MEMBER_TABLES}
    tables = {name: processed_zone.dimension(name).recover() for name in schemas}
    join_keys = ["table_name", "member_id"]
    ids_by_table = F.create_map(
        [col for name in schemas for col in (F.lit(name), schemas[name].names[0])]
    )
    referenced_df = (
        sales_df.select(F.explode(ids_by_table).alias(*join_keys)).dropna().distinct()
    )
    stored_df = union_dimensions({name: table.read() for name, table in tables.items()})
    fetched_df = keep_last(
        parse_member_records(split_pages(pages_df), schemas), join_keys, FETCH_ORDER
    )
    origin = F.when(F.isnull("position"), "placeholder").otherwise("fetched")
    missing_df = referenced_df.join(stored_df, join_keys, "left_anti").join(
        fetched_df, join_keys, "left"
    )
    with staged(missing_df.withColumn("origin", origin)) as new_members_df:
        for name, table in tables.items():
            table.widen(struct_of(origin=STRING))
            table.append(
                select_dimension(new_members_df, name, schemas[name], "origin")
            )


def dimension_changes(
    stored_tables: Mapping[str, DataFrame], pages_df: DataFrame
) -> DataFrame:
    """Compare the stored dimensions with the latest fetch without modifying them.

    Returns one row per member that a load would leave ``added``, ``dropped`` or ``altered``. For
    altered members, ``changed_columns`` lists the columns that differ.
    """
    schemas = {name: DIMENSIONS[name] for name in stored_tables}
    join_keys = ["table_name", "member_id"]
    fetched_df = latest_members_per_fetch(split_pages(latest_fetch(pages_df)), schemas)
    attributes = F.struct(
        list(
            dict.fromkeys(
                name for schema in schemas.values() for name in schema.names[1:]
            )
        )
    )

    def get_changed_columns(table_name: str) -> Column:
        differences = {
            column: ~F.col("stored")[column].eqNullSafe(F.col("fetched")[column])
            for column in schemas[table_name].names[1:]
        }
        return F.when(
            (F.col("table_name") == table_name) & (F.col("change") == "altered"),
            concat_matching_names(differences),
        )

    return (
        union_dimensions(stored_tables)
        .select(*join_keys, attributes.alias("stored"))
        .join(
            fetched_df.select(*join_keys, attributes.alias("fetched")),
            join_keys,
            "full",
        )
        .withColumn(
            "change",
            _classify_change(
                only_fetched="added", only_stored="dropped", different="altered"
            ),
        )
        .filter(F.col("change").isNotNull())
        .select(
            *join_keys,
            "change",
            F.coalesce(*map(get_changed_columns, schemas)).alias("changed_columns"),
        )
    )


def _classify_change(only_fetched: str, only_stored: str, different: str) -> Column:
    """Return the change label for the ``stored`` and ``fetched`` structs, or null if they match."""
    stored = F.col("stored")
    fetched = F.col("fetched")
    return (
        F.when(stored.isNull(), only_fetched)
        .when(fetched.isNull(), only_stored)
        .when(~stored.eqNullSafe(fetched), different)
    )


def get_history_table(
    spark: SparkSession, processed_root: str, table_name: str
) -> ParquetTable:
    """Return a dimension's SCD Type 2 table: one row per member version, bounded by fetch times."""
    schema = DIMENSIONS[table_name]
    validity_schema = struct_of(
        valid_from=TIMESTAMP, valid_to=TIMESTAMP, is_current=BOOLEAN
    )
    history_schema = merge_schemas(
        select_fields(schema, schema.names[:1]),
        struct_of(version=INT),
        schema,
        validity_schema,
    )
    return ProcessedZone(spark, processed_root).table(
        f"history/{table_name}", history_schema
    )


def update_history(pages_df: DataFrame, processed_root: str, table_name: str) -> None:
    """Apply all fetches newer than the history table's last change in a single pass.

    A version is closed by the first fetch in which the member is changed or absent. A member that
    reappears starts a new version. Reapplying a fetch is a no-op.
    """
    table = get_history_table(
        pages_df.sparkSession, processed_root, table_name
    ).recover()
    history_df = table.read()
    last_changed_at = history_df.agg(
        F.max(F.greatest("valid_from", "valid_to"))
    ).scalar()
    pages_df = pages_df.filter(
        F.coalesce(F.col("fetched_at") > last_changed_at, F.lit(True))
    )
    next_fetched_at = F.lead("fetched_at").over(Window.orderBy("fetched_at"))
    fetches_df, fetch_count = materialize_with_count(
        pages_df.select("fetched_at").distinct().withColumn("valid_to", next_fetched_at)
    )
    if fetch_count == 0:
        return

    snapshots_df = lookup(
        parse_dimension_snapshots(pages_df, table_name), fetches_df, "fetched_at"
    )
    snapshots_df = snapshots_df.withColumnRenamed("fetched_at", "valid_from")
    first_fetched_at = fetches_df.agg(F.min("fetched_at")).scalar()
    closed_history_df = history_df.withColumn(
        "valid_to", F.coalesce("valid_to", first_fetched_at)
    )
    table.replace(
        _merge_adjacent_periods(
            snapshots_df.union(closed_history_df.select(snapshots_df.columns)),
            DIMENSIONS[table_name],
        )
    )


def _merge_adjacent_periods(periods_df: DataFrame, schema: StructType) -> DataFrame:
    """Merge each member's contiguous validity periods that have identical attributes.

    Expects at most one period per member per fetch.
    """
    key, *attributes = schema.names
    member_window = Window.partitionBy(key).orderBy("valid_from")
    previous_period = F.lag(F.struct(F.col("valid_to").alias("at"), *attributes)).over(
        member_window
    )
    is_new_version = ~previous_period.eqNullSafe(
        F.struct(F.col("valid_from").alias("at"), *attributes)
    )
    return (
        periods_df.withColumn("is_new", is_new_version)
        .withColumn("version", F.count_if("is_new").over(member_window))
        .groupBy(key, "version", *attributes)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def extend_calendar(sales_df: DataFrame, processed_root: str) -> DataFrame:
    """Append missing dates to the date dimension for every year with sales, and return them."""
    table = (
        ProcessedZone(sales_df.sparkSession, processed_root)
        .dimension("dim_date")
        .recover()
    )
    missing_dates_df = materialize(find_missing_calendar_days(sales_df, table.read()))
    table.append(missing_dates_df)
    return missing_dates_df
