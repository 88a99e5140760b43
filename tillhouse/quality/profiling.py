"""Column profiling and deduplication impact analysis for the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField

from tillhouse.frames import create_df_from_values, union_all
from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.dates import key_to_date, month_start
from tillhouse.functions.money import finite_or_null, sale_cents
from tillhouse.operators.dedupe import dedupe
from tillhouse.storage import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, mode frequency and range in one scan.

    Non-finite numbers count as null. For text columns, the range is the min and max length.
    """
    unpivoted = df.select(
        F.inline(F.array([_typed_value_struct(field) for field in df.schema]))
    )
    value_counts = unpivoted.groupBy(unpivoted.columns).count()
    column_names = create_df_from_values(
        df.sparkSession, "column_name", df.columns, "string"
    )
    measure = F.coalesce(
        F.col("whole").cast("double"), "fraction", F.length("text").cast("double")
    )
    return (
        union_all([value_counts, column_names])
        .groupBy("column_name")
        .agg(
            coalesce_zero(F.sum("count")).alias("row_count"),
            coalesce_zero(F.sum(F.when(measure.isNull(), F.col("count")))).alias(
                "null_count"
            ),
            F.count(measure).alias("distinct_count"),
            coalesce_zero(F.max(F.when(measure.isNotNull(), F.col("count")))).alias(
                "top_count"
            ),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
        )
    )


def _typed_value_struct(field: StructField) -> Column:
    """Wrap a value in a struct with one field per type, as 64-bit IDs lose precision as doubles."""
    typed_values = {"whole": F.lit(None), "fraction": F.lit(None), "text": F.lit(None)}
    if isinstance(field.dataType, IntegralType):
        typed_values["whole"] = F.col(field.name)
    elif isinstance(field.dataType, FractionalType):
        typed_values["fraction"] = finite_or_null(field.name)
    else:
        typed_values["text"] = F.col(field.name)
    return F.struct(F.lit(field.name), *typed_values.values()).cast(
        "struct<column_name: string, whole: long, fraction: double, text: string>"
    )


def measure_dedupe_losses(sales: DataFrame) -> DataFrame:
    """Report input and retained rows and cents, plus sales lost, per dedupe scope and month."""
    rows = sales.select("sale_id", "order_id", "date_id", sale_cents().alias("cents"))
    # Each scope's groups are unions of the previous scope's, so each step aggregates the previous
    # result and carries the earlier totals forward.
    month = month_start(key_to_date("date_id")).alias("month")
    by_sale = rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))
    by_order_day = by_sale.groupBy("order_id", "date_id").agg(
        F.sum("copies").alias("rows_in"),
        F.sum(F.col("copies") * F.col("cents")).alias("cents_in"),
        F.count("*").alias("sales_in"),
        F.sum("cents").alias("sale_cents"),
        F.min("sale_id").alias("sale_id"),
        F.min_by("cents", "sale_id").alias("cents"),
    )
    by_order_day = materialize(by_order_day)
    by_order = dedupe(
        by_order_day.select(
            "order_id", "sale_id", "date_id", F.col("cents").alias("order_cents")
        )
    )
    monthly = (
        union_all([by_order_day, by_order])
        .groupBy(month)
        .agg(
            *[F.sum(name).alias(name) for name in ("rows_in", "cents_in", "sales_in")],
            F.array(
                _retained_totals("sale", F.sum("sales_in"), "sale_cents"),
                _retained_totals("order_day", F.count("cents"), "cents"),
                _retained_totals("order", F.count("order_cents"), "order_cents"),
            ).alias("scopes"),
        )
    )
    return monthly.select("*", F.inline("scopes")).select(
        *["scope", "month", "rows_in", "rows_kept", "cents_in", "cents_kept"],
        (F.col("sales_in") - F.col("rows_kept")).alias("sales_lost"),
    )


def _retained_totals(scope: str, row_count: Column, cents_col: str) -> Column:
    return F.struct(
        F.lit(scope).alias("scope"),
        row_count.alias("rows_kept"),
        coalesce_zero(F.sum(cents_col)).alias("cents_kept"),
    )
