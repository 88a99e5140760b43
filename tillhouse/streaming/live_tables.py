"""Tables maintained incrementally by streams, so cost scales with batch size rather than history.

Small aggregate tables are incremented by each batch's totals. Large tables keyed by customer,
product or sale append only the batch's rows to a :class:`~tillhouse.sinks.batch_log.BatchLog`.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.analytics.measures import revenue, sale_count, sum_measure, units
from tillhouse.functions.dates import key_to_date
from tillhouse.functions.money import sale_cents
from tillhouse.operators.dedupe import keep_last, with_valid_date
from tillhouse.operators.joins import with_attributes
from tillhouse.schemas import (
    BIGINT,
    DATE,
    DIM_PRODUCT,
    INT,
    STRING,
    TIMESTAMP,
    merge_schemas,
    struct_of,
)
from tillhouse.sinks.batch_log import BatchLog
from tillhouse.sinks.merge import add_totals
from tillhouse.sinks.processed_zone import MONTH_PARTITION_COLUMNS
from tillhouse.sinks.table import ParquetTable
from tillhouse.sources.bundles import (
    FETCH_ORDER,
    parse_member_records,
    select_dimension,
    split_pages,
)
from tillhouse.sources.documents import (
    LANDING_ORDER,
    explode_records,
    last_landed,
    parse_fields,
)
from tillhouse.storage import join_path, staged
from tillhouse.streaming.runner import StreamConfig

_LAST_PURCHASE_COLUMNS = [
    "last_date",
    "last_sale_id",
    "last_store_id",
    "last_device_type",
]


@dataclass(frozen=True)
class LiveAggregateTable:
    """Measures summed by ``keys`` and partitioned by month. The first key must be a date."""

    name: str
    keys: StructType
    measures: tuple[str, ...]

    def stored(self, spark: SparkSession, root: str) -> ParquetTable:
        measure_types = dict.fromkeys([*self.measures, "last_batch"], BIGINT)
        schema = merge_schemas(
            self.keys, struct_of(**measure_types, year=INT, month=INT)
        )
        return ParquetTable(
            spark, join_path(root, self.name), schema, MONTH_PARTITION_COLUMNS
        )

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Return the totals, excluding keys whose sales have all been retracted."""
        totals = self.stored(spark, root).read().filter("sales != 0")
        return totals.select(*self.keys.names, *self.measures)

    def add(self, deltas: DataFrame, root: str, batch_id: int) -> None:
        """Add a batch's deltas (one row per key) to the totals. Idempotent on replay."""
        date_column = self.keys.names[0]
        with_month = deltas.withColumns(
            {"year": F.year(date_column), "month": F.month(date_column)}
        )
        with staged(with_month) as rows:
            table = self.stored(rows.sparkSession, root).recover()
            add_totals(
                table, rows, [*self.keys.names, *MONTH_PARTITION_COLUMNS], batch_id
            )


@dataclass(frozen=True)
class LiveKeyedTable:
    """A table keyed by its first column. ``reduce`` merges all batches into one row per key."""

    name: str
    columns: StructType
    reduce: Callable[[DataFrame], DataFrame]

    def stored(self, spark: SparkSession, root: str) -> BatchLog:
        path = join_path(root, self.name)
        return BatchLog(spark, path, self.columns, self.columns.names[0], self.reduce)

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        return self.stored(spark, root).read()


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    merged = profiles.groupBy("customer_id").agg(
        sum_measure("sales"),
        sum_measure("revenue_cents"),
        F.min("first_date").alias("first_date"),
        F.max(F.struct(_LAST_PURCHASE_COLUMNS)).alias("latest"),
    )
    return merged.select("*", "latest.*")


STORE_REVENUE = LiveAggregateTable(
    "daily_store_revenue",
    struct_of(date=DATE, store_id=BIGINT),
    ("sales", "units", "revenue_cents"),
)
WEEKLY_DEMAND = LiveAggregateTable(
    "weekly_demand",
    struct_of(period_end=DATE, subcategory=STRING, country=STRING),
    ("sales", "units"),
)
CORRECTED_REVENUE = LiveAggregateTable(
    "corrected_revenue", struct_of(date=DATE), ("sales", "revenue_cents")
)
CUSTOMER_PROFILES = LiveKeyedTable(
    "customer_profiles",
    struct_of(
        customer_id=BIGINT,
        sales=BIGINT,
        revenue_cents=BIGINT,
        first_date=DATE,
        last_date=DATE,
        last_sale_id=BIGINT,
        last_store_id=BIGINT,
        last_device_type=STRING,
    ),
    _merge_profiles,
)
LATEST_VERSIONS = LiveKeyedTable(
    "latest_sale_versions",
    struct_of(
        sale_id=BIGINT,
        date=DATE,
        cents=BIGINT,
        landed_at=TIMESTAMP,
        file_id=BIGINT,
        position=INT,
    ),
    last_landed,
)
CURRENT_PRODUCTS = LiveKeyedTable(
    "current_products",
    merge_schemas(
        DIM_PRODUCT, struct_of(fetched_at=TIMESTAMP, bundle_id=BIGINT, position=INT)
    ),
    lambda products: keep_last(products, ["product_id"], FETCH_ORDER),
)


def track_store_revenue(
    sales: DataFrame, root: str, config: StreamConfig
) -> StreamingQuery:
    """Maintain :data:`STORE_REVENUE` from deduplicated sales. Late sales count on their sale date."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        by_day = batch.groupBy(key_to_date("date_id").alias("date"), "store_id")
        STORE_REVENUE.add(by_day.agg(sale_count(), units(), revenue()), root, batch_id)

    projected = sales.select(
        "sale_id", "date_id", "store_id", "quantity", "total_amount"
    )
    return config.for_each_new(projected, "sale_id", process_batch)


def track_customer_profiles(
    sales: DataFrame, root: str, config: StreamConfig
) -> StreamingQuery:
    """Maintain :data:`CUSTOMER_PROFILES`: lifetime spend and the latest purchase by date."""
    profiles = CUSTOMER_PROFILES.stored(sales.sparkSession, root)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        per_sale_profiles = with_valid_date(batch).select(
            "customer_id",
            F.lit(1).alias("sales"),
            sale_cents().alias("revenue_cents"),
            F.col("date").alias("first_date"),
            *[
                F.col(name.removeprefix("last_")).alias(name)
                for name in _LAST_PURCHASE_COLUMNS
            ],
        )
        profiles.add(_merge_profiles(per_sale_profiles), batch_id)

    projected = sales.filter(F.isnotnull("customer_id")).select(
        "sale_id", "date_id", "customer_id", "store_id", "total_amount", "device_type"
    )
    return config.for_each_new(projected, "sale_id", process_batch)


def track_weekly_demand(
    sales: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
    root: str,
    config: StreamConfig,
    window_days: int = 7,
) -> StreamingQuery:
    """Maintain :data:`WEEKLY_DEMAND`: sliding-window totals per subcategory and store country.

    Each batch is pre-aggregated by day, so only daily totals are exploded across the windows.
    """
    group_columns = ["subcategory", "country"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        enriched = with_attributes(with_valid_date(batch), dim_product, "subcategory")
        window_totals = (
            with_attributes(enriched, dim_store, "country")
            .groupBy("date", *group_columns)
            .agg(sale_count(), units())
            .withColumn("offset", F.explode(F.lit(list(range(window_days)))))
            .groupBy(F.date_add("date", "offset").alias("period_end"), *group_columns)
            .agg(sum_measure("sales"), sum_measure("units"))
        )
        WEEKLY_DEMAND.add(window_totals, root, batch_id)

    projected = sales.select("sale_id", "date_id", "product_id", "store_id", "quantity")
    return config.for_each_new(projected, "sale_id", process_batch)


def track_corrected_revenue(
    objects: DataFrame, root: str, config: StreamConfig
) -> StreamingQuery:
    """Maintain :data:`CORRECTED_REVENUE` from raw objects that may arrive out of order.

    :data:`LATEST_VERSIONS` holds the current version of each sale. A newer version is added to the
    totals for its date, and the superseded version is retracted from the totals for its own date.
    """
    spark = objects.sparkSession
    version_log = LATEST_VERSIONS.stored(spark, root)

    def apply_corrections(batch: DataFrame, batch_id: int) -> None:
        sales = batch.withColumns(
            {"date": key_to_date("date_id"), "cents": sale_cents()}
        )
        with staged(
            last_landed(sales.select(version_log.columns.names)), spark
        ) as incoming:
            landing_order = F.struct(*LANDING_ORDER)
            existing = version_log.look_up(incoming, before=batch_id).select(
                "sale_id",
                F.struct(landing_order.alias("landing"), "date", "cents").alias("old"),
            )
            is_newer = F.isnull("old") | (landing_order > F.col("old.landing"))
            with staged(
                incoming.join(existing, "sale_id", "left").filter(is_newer)
            ) as upserts:
                additions = upserts.selectExpr(
                    "date", "1 AS sales", "cents AS revenue_cents"
                )
                retractions = upserts.dropna(subset="old").selectExpr(
                    "old.date", "-1", "-old.cents"
                )
                by_day = additions.union(retractions).groupBy("date")
                CORRECTED_REVENUE.add(
                    by_day.agg(sum_measure("sales"), sum_measure("revenue_cents")),
                    root,
                    batch_id,
                )
                version_log.add(upserts, batch_id)

    records = explode_records(
        parse_fields(objects, "sale_id", "date_id", "total_amount")
    )
    return config.for_each_batch(records, apply_corrections)


def track_products(
    pages: DataFrame, dim_product: DataFrame, root: str, config: StreamConfig
) -> StreamingQuery:
    """Seed :data:`CURRENT_PRODUCTS` from ``dim_product``, then upsert the latest fetched records."""
    products = CURRENT_PRODUCTS.stored(pages.sparkSession, root)
    products.start_with(dim_product)
    records = parse_member_records(split_pages(pages), {"dim_product": DIM_PRODUCT})
    return config.for_each_batch(
        select_dimension(records, "dim_product", DIM_PRODUCT, *FETCH_ORDER),
        lambda batch, batch_id: products.add(products.reduce(batch), batch_id),
    )
