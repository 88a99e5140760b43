"""Data marts for dashboards."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.operators.cleaning import with_date_partitions
from tillhouse.operators.dedupe import distinct_sales
from tillhouse.operators.joins import with_attributes
from tillhouse.schemas import DATED_SALES
from tillhouse.sinks.processed_zone import MONTH_PARTITION_COLUMNS
from tillhouse.sinks.table import ParquetTable


def denormalize_sales(
    sales: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Deduplicate sales and join all four dimensions; unmatched keys get null attributes."""
    enriched = with_attributes(
        distinct_sales(sales), dimensions["dim_date"], "quarter", "is_weekend"
    )
    enriched = with_attributes(
        enriched,
        dimensions["dim_product"],
        "product_name",
        "subcategory",
        "brand",
        "unit_cost",
    )
    enriched = with_attributes(
        enriched,
        dimensions["dim_store"],
        "store_name",
        "city",
        "state",
        store_country="country",
    )
    enriched = with_attributes(
        enriched,
        dimensions["dim_customer"],
        customer_country="country",
        language="language",
    )
    enriched = with_date_partitions(enriched)
    return enriched.select(
        *DATED_SALES.names, *enriched.drop(*DATED_SALES.names).columns
    )


def build_wide_sales(
    sales: DataFrame, dimensions: Mapping[str, DataFrame], path: str
) -> DataFrame:
    """Overwrite ``path`` with :func:`denormalize_sales`, partitioned by month; return the table."""
    denormalized = denormalize_sales(sales, dimensions)
    table = ParquetTable(
        sales.sparkSession, path, denormalized.schema, MONTH_PARTITION_COLUMNS
    )
    table.overwrite(denormalized)
    return table.read()
