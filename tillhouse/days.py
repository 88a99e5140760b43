"""Pure Python helpers for the date ranges that jobs take as arguments."""

from datetime import date, timedelta


def to_day_key(day: date) -> int:
    """Convert a date to a yyyyMMdd integer key."""
    return day.year * 10_000 + day.month * 100 + day.day


def day_count(first_day: date, last_day: date) -> int:
    """Return the number of days in an inclusive date range, or 0 if the range is reversed."""
    return max((last_day - first_day).days + 1, 0)


def day_keys(first_day: date, last_day: date) -> list[int]:
    """Return the yyyyMMdd key of each day in an inclusive date range."""
    return [
        to_day_key(first_day + timedelta(days=n))
        for n in range(day_count(first_day, last_day))
    ]


def months_in_range(first_day: date, last_day: date) -> list[tuple[int, int]]:
    """Return the sorted (year, month) pairs that overlap the date range."""
    return sorted({divmod(key // 100, 100) for key in day_keys(first_day, last_day)})


def year_bounds(year: int) -> tuple[date, date]:
    """Return the first and last day of a year."""
    return date(year, 1, 1), date(year, 12, 31)
