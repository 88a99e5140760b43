"""Expressions that combine several columns."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or null if none match."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.nullif(F.concat_ws(",", *names), F.lit(""))


def coalesce_zero(col: ColumnOrName) -> Column:
    return F.coalesce(as_column(col), F.lit(0))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient, which stays exact beyond a double's 53-bit precision."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def single_bit(place: Column) -> Column:
    """Return a 64-bit mask with only the bit at zero-based position ``place`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def set_bit_positions(mask: ColumnOrName) -> Column:
    """Return the zero-based positions of the set bits in a 64-bit mask."""
    return F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda place: F.bit_get(mask, place) == 1
    )


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if ``func`` references it repeatedly."""
    return F.transform(F.array(expr), func)[0]
