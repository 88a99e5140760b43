"""Builders for the date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import day_count
from tillhouse.functions.dates import (
    date_parts,
    date_to_key,
    day_of_week,
    is_weekend,
    quarter_of,
)
from tillhouse.operators.dedupe import with_valid_date


def date_range(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one ``date`` row per day in the inclusive range, or no rows if it is reversed."""
    offsets = spark.range(day_count(start_date, end_date), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date")
    )


def build_calendar_rows(dates: DataFrame) -> DataFrame:
    """Build a date dimension row for each input ``date``."""
    parts = date_parts("date")
    return dates.select(
        date_to_key("date").alias("date_id"),
        F.col("date").alias("full_date"),
        *[parts[name].alias(name) for name in ("day", "month", "year")],
        quarter_of("date").alias("quarter"),
        day_of_week("date").alias("day_of_week"),
        is_weekend("date").alias("is_weekend"),
    )


def build_dim_date(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build the date dimension for an inclusive date range."""
    return build_calendar_rows(date_range(spark, start_date, end_date))


def find_missing_calendar_days(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return the calendar rows missing from ``dim_date`` for every year that has a sale."""
    sale_dates = with_valid_date(sales.select("date_id").distinct())
    years = sale_dates.select(F.trunc("date", "year").alias("first_day")).distinct()
    days_in_year = F.datediff(F.add_months("first_day", 12), "first_day")
    day_offsets = years.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), days_in_year - 1))
    )
    calendar = build_calendar_rows(
        day_offsets.select(F.date_add("first_day", "offset").alias("date"))
    )
    return calendar.join(dim_date, "date_id", "left_anti")
