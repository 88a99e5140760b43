"""Money arithmetic. Amounts are doubles at the source and are summed as integer cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column, coalesce_zero

# Splits a double into high and low parts that can be multiplied by 100 exactly (Dekker, 1971).
_VELTKAMP_SPLITTER = 2.0**27 + 1
# At or above this magnitude, adjacent doubles are more than a cent apart, so rounding is a no-op.
_CENT_PRECISION_LIMIT = 2.0**46


def is_finite(col: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    return F.abs(col) < float("inf")


def finite_or_null(col: ColumnOrName) -> Column:
    return F.when(is_finite(col), as_column(col))


def round_money(amount: ColumnOrName) -> Column:
    """Round a double's exact binary value half-even to two decimals, matching the POS system.

    Spark's ``round`` and ``bround`` use the decimal string representation and are off by a cent on
    about one sale in 150. When ``amount * 100`` appears to be a tie, this function breaks it using
    the floating-point error of that multiplication.
    """
    amount = as_column(amount)
    scaled = amount * 100
    split_product = amount * _VELTKAMP_SPLITTER
    high_part = split_product - (split_product - amount)
    rounding_error = (high_part * 100 - scaled) + (amount - high_part) * 100
    is_false_tie = (F.abs(scaled - F.rint(scaled)) == 0.5) & (rounding_error != 0)
    cents = F.when(is_false_tie, scaled + F.signum(rounding_error) * 0.5).otherwise(
        F.rint(scaled)
    )
    return F.when(F.abs(amount) < _CENT_PRECISION_LIMIT, cents / 100).otherwise(amount)


def to_cents(amount: ColumnOrName) -> Column:
    """Return ``amount * 100`` rounded half away from zero, or null if it does not fit in a long."""
    scaled = as_column(amount) * 100
    rounded = F.rint(scaled)
    is_tie = F.abs(scaled - rounded) == 0.5
    return (
        F.when(is_tie, scaled + F.signum(scaled) * 0.5)
        .otherwise(rounded)
        .try_cast("long")
    )


def sale_cents(amount: ColumnOrName = "total_amount") -> Column:
    """Return a sale's revenue in cents, or 0 if the amount is null or non-finite."""
    return coalesce_zero(to_cents(amount))
