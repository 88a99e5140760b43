"""Column expressions for dates, yyyyMMdd keys and the raw zone's day partitions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column, integer_divide

_DAY_PARTITION_PATTERN = r"^year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/"


def date_to_key(day: ColumnOrName) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return replay_key(day, F.year(day))


def replay_key(day: ColumnOrName, year: Column | int) -> Column:
    """Return the key for the same month and day in ``year``. 29 February may be invalid there."""
    return F.lit(year).cast("long") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def today_key(today: date | None = None) -> Column:
    """Return the date key for ``today``, defaulting to the session's current date."""
    return date_to_key(F.current_date() if today is None else F.lit(today))


def key_parts(key: ColumnOrName) -> tuple[Column, Column, Column]:
    """Split a date key into year, month and day without validating the date."""
    key = as_column(key)
    return integer_divide(key, 10_000), integer_divide(key, 100) % 100, key % 100


def key_to_date(key: ColumnOrName, strict: bool = False) -> Column:
    """Convert an eight-digit yyyyMMdd key to a date.

    Invalid keys return null, or raise an error if ``strict`` is set. Uses date arithmetic, which
    is several times faster than string parsing and never throws on intermediate values.
    """
    key = as_column(key)
    year, month, day = key_parts(F.when(key.between(10_000_101, 99_991_231), key))
    months_since_epoch = ((year - 1970) * 12 + month - 1).cast("int")
    candidate_date = F.date_add(
        F.add_months(F.date_from_unix_date(F.lit(0)), months_since_epoch),
        (day - 1).cast("int"),
    )
    valid_date = F.when(
        month.between(1, 12) & (F.dayofmonth(candidate_date) == day), candidate_date
    )
    if not strict:
        return valid_date
    message = F.concat(F.lit("not a yyyyMMdd date: "), key.cast("string"))
    return valid_date.when(key.isNotNull(), F.raise_error(message))


def text_to_date(text: ColumnOrName) -> Column:
    """Parse a date in exactly yyyy-MM-dd format, returning null for anything else."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def date_parts(day: ColumnOrName) -> Column:
    """Return a struct of the date's numeric ``day``, ``month`` and ``year``."""
    return F.struct(
        F.dayofmonth(day).cast("long").alias("day"),
        F.month(day).cast("long").alias("month"),
        F.year(day).cast("long").alias("year"),
    )


def quarter_of(day: ColumnOrName) -> Column:
    """Return the calendar quarter, from 1 to 4."""
    return F.quarter(day).cast("long")


def day_of_week(day: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(day).cast("long")


def is_weekend(day: ColumnOrName) -> Column:
    """Return true if the date is a Saturday or Sunday."""
    return day_of_week(day) >= 5


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def day_partition_columns(key: ColumnOrName) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition values for a date key."""
    year, month, day = (part.cast("string") for part in key_parts(key))
    return {
        "year": F.lpad(year, 4, "0"),
        "month": F.lpad(month, 2, "0"),
        "day": F.lpad(day, 2, "0"),
    }


def day_key_to_raw_path(key: ColumnOrName) -> Column:
    """Return the logical raw zone path for a date key."""
    path_format = "year=%1$04d/month=%2$02d/day=%3$02d/sales_%1$04d-%2$02d-%3$02d.json"
    return F.when(
        as_column(key).isNotNull(), F.format_string(path_format, *key_parts(key))
    )


def raw_path(day: ColumnOrName) -> Column:
    """The logical name of a day's raw data: year=2025/month=01/day=31/sales_2025-01-31.json."""
    return day_key_to_raw_path(date_to_key(day))


def folder_key_unchecked(object_key: ColumnOrName) -> Column:
    """Extract the date key like :func:`folder_key`, but without validating the prefix.

    Use only for object keys known to start with a day partition.
    """
    length_by_start = {6: 4, 17: 2, 24: 2}
    digits = [
        F.substring(object_key, start, length)
        for start, length in length_by_start.items()
    ]
    return F.concat(*digits).try_cast("long")


def folder_key(object_key: ColumnOrName) -> Column:
    """Return the date key from a zero-padded ``year=YYYY/month=MM/day=DD/`` prefix, or null."""
    return F.when(
        as_column(object_key).rlike(_DAY_PARTITION_PATTERN),
        folder_key_unchecked(object_key),
    )


def folder_date(object_key: ColumnOrName) -> Column:
    """Return the partition date of an object key, or null if it is missing or invalid."""
    parts = [
        F.regexp_extract(object_key, _DAY_PARTITION_PATTERN, group)
        for group in (1, 2, 3)
    ]
    return F.concat_ws("-", *parts).try_cast("date")
