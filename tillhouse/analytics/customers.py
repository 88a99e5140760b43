"""Customer value and activity reports, limited to sales with a customer id and a valid date."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.measures import order_count, revenue, sum_measure
from tillhouse.builders.calendar import date_range
from tillhouse.days import to_day_key
from tillhouse.frames import union_all
from tillhouse.functions.columns import ColumnOrName, coalesce_zero, integer_divide
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import sale_cents
from tillhouse.operators.dedupe import dated_sales, with_valid_date
from tillhouse.operators.running import with_running_aggregates
from tillhouse.storage import materialize

RFM_LEVELS = 5
ACTIVE_WINDOW_DAYS = (1, 7, 28)


def get_customer_sales(sales: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return deduplicated sales that have a customer id and a valid date."""
    return dated_sales(
        sales.filter(F.isnotnull("customer_id")), "customer_id", *columns
    )


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are based on the share of customers who rank strictly lower. Exact score thresholds are
    computed over distinct values, which avoids a global sort of customers and scores ties equally.
    """
    customer_metrics = materialize(
        get_customer_sales(sales, "order_id", "total_amount")
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.max("date")).cast("long").alias("last_day"),
            order_count(),
            revenue(),
        )
    )
    score_measures = {
        "r_score": "last_day",
        "f_score": "orders",
        "m_score": "revenue_cents",
    }
    value_counts = (
        customer_metrics.unpivot([], list(score_measures.values()), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    level = 1 + integer_divide(RFM_LEVELS * F.col("count_before"), F.col("count_total"))
    score_bands = (
        with_running_aggregates(value_counts, ["measure"], ["value"], sums=["count"])
        .groupBy("measure", level.alias("level"))
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
        .take(len(score_measures) * RFM_LEVELS)
    )

    def compute_score(measure: str) -> Column:
        qualifying_levels = [
            F.when(F.col(measure) >= band.lowest, band.level)
            for band in score_bands
            if band.measure == measure
        ]
        return F.array_max(F.array(F.lit(1), *qualifying_levels))

    latest_day = max(
        (band.highest for band in score_bands if band.measure == "last_day"), default=0
    )
    return customer_metrics.select(
        "customer_id",
        (latest_day - F.col("last_day")).cast("int").alias("recency_days"),
        "orders",
        "revenue_cents",
        *[
            compute_score(measure).alias(name)
            for name, measure in score_measures.items()
        ],
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    # Both windows have at most one row per month in each partition.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        get_customer_sales(sales, "total_amount")
        .groupBy("customer_id", month_start("date").alias("month"))
        .agg(revenue())
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_customers"), sum_measure("revenue_cents"))
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            "revenue_cents",
        )
    )


def compute_running_spend(sales: DataFrame) -> DataFrame:
    """Number each customer's sales and compute running spend and days since the previous sale."""
    customer_sales = get_customer_sales(sales, sale_cents().alias("cents")).withColumn(
        "sales", F.lit(1)
    )
    running_totals = with_running_aggregates(
        customer_sales,
        ["customer_id"],
        ["date", "sale_id"],
        sums=["sales", "cents"],
        maxima=["date"],
    )
    return running_totals.select(
        "sale_id",
        "customer_id",
        "date",
        (F.col("sales_before") + 1).alias("sale_number"),
        (F.col("cents_before") + F.col("cents")).alias("running_cents"),
        F.datediff("date", "date_before").alias("days_since_previous"),
    )


def count_active_customers(
    sales: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return exact counts of new and 1-, 7- and 28-day active customers for each day in the range.

    Each customer's purchase date emits a +1 delta, followed by a -1 when the window expires or on
    their next purchase date, whichever comes first. A running sum of the deltas gives the daily
    counts without exploding each purchase into every window that contains it.
    """
    # Older purchases only identify returning customers, so clamp them to a single date.
    lookback_start = start_date - timedelta(days=max(ACTIVE_WINDOW_DAYS))
    purchases = sales.filter(
        F.isnotnull("customer_id") & (F.col("date_id") <= to_day_key(end_date))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("date")
    interval_counts = (
        with_valid_date(purchases)
        .select("customer_id", F.greatest("date", F.lit(lookback_start)).alias("date"))
        .distinct()
        .select(
            "date",
            F.lag("date").over(customer_window).isNull().alias("is_first"),
            F.datediff(F.lead("date").over(customer_window), "date").alias(
                "days_to_next"
            ),
        )
        .groupBy(
            "date",
            "is_first",
            F.least("days_to_next", F.lit(max(ACTIVE_WINDOW_DAYS))).alias("days"),
        )
        .count()
    )
    durations = {
        "new_customers": F.col("is_first").cast("int"),
        **{
            f"active_{period}d": F.least("days", F.lit(period))
            for period in ACTIVE_WINDOW_DAYS
        },
    }
    deltas = [
        F.struct(day.alias("date"), F.lit(name).alias("measure"), delta.alias("change"))
        for name, duration in durations.items()
        for day, delta in (
            (F.col("date"), F.col("count")),
            (F.date_add("date", duration), -F.col("count")),
        )
    ]
    daily_deltas = (
        union_all(
            [
                interval_counts.select(F.inline(F.array(deltas))),
                date_range(sales.sparkSession, start_date, end_date),
            ]
        )
        .groupBy("date")
        .agg(
            *[
                F.sum(F.when(F.col("measure") == name, F.col("change"))).alias(name)
                for name in durations
            ]
        )
    )
    running_counts = [
        coalesce_zero(F.sum(name).over(Window.orderBy("date"))).alias(name)
        for name in durations
    ]
    return daily_deltas.select("date", *running_counts).filter(
        F.col("date").between(start_date, end_date)
    )
