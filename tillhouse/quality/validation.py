"""Sales validation: value domains, amount calculations and referential integrity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import domains
from tillhouse.frames import union_all
from tillhouse.functions.columns import any_of, concat_matching_names
from tillhouse.functions.dates import key_to_date
from tillhouse.functions.money import is_finite, sale_cents
from tillhouse.operators.cleaning import with_total_amount
from tillhouse.operators.dedupe import distinct_sales
from tillhouse.schemas import FACT_SALES
from tillhouse.storage import join_path


def rule_violations() -> Column:
    """Return the names of the rules a sale violates, or null if it is valid.

    A null field violates only ``missing_field``.
    """
    return concat_matching_names(
        {
            "missing_field": any_of(map(F.isnull, FACT_SALES.names)),
            "bad_date": F.isnotnull("date_id") & key_to_date("date_id").isNull(),
            "bad_quantity": ~F.col("quantity").between(*domains.QUANTITY_RANGE),
            "bad_price": ~F.col("unit_price").between(*domains.UNIT_PRICE_RANGE),
            "bad_discount": ~F.col("discount").between(*domains.DISCOUNT_RANGE),
            "bad_payment": ~F.col("payment_method").isin(*domains.PAYMENT_METHODS),
            "bad_device": ~F.col("device_type").isin(*domains.DEVICE_TYPES),
        }
    )


def split_valid_sales(
    sales: DataFrame, output_root: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate sales, write each to ``valid`` or ``quarantine``, and return both tables.

    Each row includes its ``copies`` count, and quarantined rows include their ``reasons``.
    The rules are pushed down to the scan, so each row is shuffled only once.
    """
    validated = (
        sales.groupBy(*FACT_SALES.names)
        .agg(F.count("*").alias("copies"))
        .withColumn("reasons", rule_violations())
    )

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        path = join_path(output_root, name)
        df.write.mode("overwrite").parquet(path)
        return sales.sparkSession.read.schema(df.schema).parquet(path)

    valid_sales = write_and_reload(
        "valid", validated.filter(F.isnull("reasons")).drop("reasons")
    )
    return valid_sales, write_and_reload(
        "quarantine", validated.filter(F.isnotnull("reasons"))
    )


def check_amounts(sales: DataFrame) -> DataFrame:
    """Compare charged and recomputed amounts; ``status`` is "equal", "differs" or "unknown"."""
    inputs = distinct_sales(sales, "quantity", "unit_price", "discount", "total_amount")
    charged = F.col("total_amount")
    computed = F.col("computed_amount")
    status = (
        F.when(charged == computed, "equal")
        .when(is_finite(charged) & computed.isNotNull(), "differs")
        .otherwise("unknown")
    )
    return with_total_amount(inputs, "computed_amount").select(
        "sale_id", charged, computed, status.alias("status")
    )


def find_orphan_keys(
    sales: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return sales totals for each foreign key value missing from its dimension, including null."""
    dims_by_key = {dimension.columns[0]: dimension for dimension in dimensions.values()}
    known_keys = union_all(
        dim.unpivot([], key, "column_name", "key_value")
        for key, dim in dims_by_key.items()
    )
    return (
        distinct_sales(sales, *dims_by_key, sale_cents().alias("cents"))
        .unpivot(["sale_id", "cents"], list(dims_by_key), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(
            F.count("*").alias("sales"),
            F.sum("cents").alias("revenue_cents"),
            F.min("sale_id").alias("first_sale_id"),
        )
        # An anti join would be pushed below the aggregation, where hot keys would cause skew.
        .join(
            known_keys.withColumn("is_known", F.lit(True)),
            ["column_name", "key_value"],
            "left",
        )
        .filter(F.isnull("is_known"))
        .drop("is_known")
    )
