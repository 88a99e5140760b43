"""Demand models: daily store forecasts and discount response."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import domains
from tillhouse.analytics.measures import sale_count
from tillhouse.analytics.stores import count_daily_store_sales
from tillhouse.operators.dedupe import distinct_sales
from tillhouse.operators.joins import with_attributes
from tillhouse.storage import materialize

RECENT_WEEKS = 8
SHARE_HALF_LIFE_DAYS = 56
# Coefficients this close to zero are floating-point noise.
EPSILON = 1e-9


def forecast_store_demand(
    sales: DataFrame, start_date: date, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast each store's daily sales after the cut-off, alongside a flat baseline and actuals.

    The forecast is the chain-wide recent median for that weekday times the store's exponentially
    weighted share of daily sales. Individual stores have too little volume to estimate their own
    weekly seasonality, and both factors are robust to a single outlier day. The two broadcast
    tables have at most one row per day.
    """
    daily_sales = materialize(
        count_daily_store_sales(
            sales, start_date, cutoff + timedelta(days=horizon_days)
        )
    )
    age_days = F.datediff(F.lit(cutoff), "date")
    history = daily_sales.filter(age_days >= 0)
    holdout = daily_sales.filter(age_days < 0)
    chain_totals = history.groupBy("date").agg(F.sum("sales").alias("chain_sales"))
    weekday_medians = (
        chain_totals.filter(age_days < 7 * RECENT_WEEKS)
        .groupBy(F.weekday("date").alias("weekday"))
        .agg(F.median("chain_sales").alias("chain_sales"))
    )

    weight = F.when(
        F.col("chain_sales") > 0, F.pow(F.lit(0.5), age_days / SHARE_HALF_LIFE_DAYS)
    )
    share = F.try_divide(
        F.sum(weight * F.try_divide("sales", "chain_sales")), F.sum(weight)
    )
    store_stats = (
        history.join(F.broadcast(chain_totals), "date")
        .groupBy("store_id")
        .agg(share.alias("share"), F.avg("sales").alias("baseline"))
        .filter(F.col("baseline") > 0)
    )
    return (
        holdout.withColumn("weekday", F.weekday("date"))
        .join(F.broadcast(weekday_medians), "weekday", "left")
        .join(store_stats, "store_id")
        .select(
            "store_id",
            "date",
            F.coalesce(F.col("share") * F.col("chain_sales"), "baseline").alias(
                "forecast"
            ),
            "baseline",
            F.col("sales").alias("actual"),
        )
    )


def fit_discount_response(
    sales: DataFrame, dim_product: DataFrame, min_sales: int = 30
) -> DataFrame:
    """Fit a least-squares line of quantity on discount per subcategory, using mergeable moments.

    The coefficients are null for fewer than ``min_sales`` sales or a single discount value.
    """
    valid_sales = sales.filter(
        F.col("quantity").between(*domains.QUANTITY_RANGE)
        & F.col("discount").between(*domains.DISCOUNT_RANGE)
    )
    can_fit = (F.count("*") >= min_sales) & (F.min("discount") < F.max("discount"))

    def clean_coefficient(coefficient: Column) -> Column:
        return F.when(
            can_fit, F.when(F.abs(coefficient) > EPSILON, coefficient).otherwise(0.0)
        )

    return (
        with_attributes(
            distinct_sales(valid_sales, "product_id", "quantity", "discount"),
            dim_product,
            "subcategory",
        )
        .groupBy("subcategory")
        .agg(
            sale_count(),
            clean_coefficient(F.regr_slope("quantity", "discount")).alias("slope"),
            clean_coefficient(F.regr_intercept("quantity", "discount")).alias(
                "intercept"
            ),
        )
    )
