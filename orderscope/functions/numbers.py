"""Exact monetary arithmetic and rounding for final report values."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, when

MONEY_TOTAL_TYPE = "decimal(18,2)"
CENTS_PER_UNIT = 100
_RATIO_OPERAND_TYPE = "decimal(22,2)"

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def money_sum(amount: ColumnOrName) -> Column:
    """Return the exact sum of an amount, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int = 2
) -> Column:
    """Divide counts or amounts, rounding half away from zero. Return null for a zero divisor.

    Integer division keeps one extra digit, so floating-point error and intermediate rounding
    cannot make an exact tie round in the wrong direction.
    """
    scale = 10 ** (decimals + 1)
    dividend = as_column(numerator).cast(_RATIO_OPERAND_TYPE) * scale
    divisor = as_column(denominator).cast(_RATIO_OPERAND_TYPE)
    truncated = call_function("div", dividend, when(divisor != 0, divisor))
    return F.round(truncated, -1) / scale


def percent(part: ColumnOrName, total: ColumnOrName, decimals: int = 2) -> Column:
    """Return `part` as a percentage of `total`, rounded like `ratio`."""
    return ratio(as_column(part) * 100, total, decimals)


def percent_of_total(part: ColumnOrName) -> Column:
    """Return each row's percentage of the column total.

    The window is unpartitioned, so use this only for small aggregated reports.
    """
    return percent(part, F.sum(part).over(Window.partitionBy()))


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate non-null counts or amounts to their mean, rounded like `ratio`."""
    return ratio(F.sum(value), count(value))


def round_half_up(value: ColumnOrName, decimals: int = 2) -> Column:
    """Round a double half away from zero, after removing floating-point noise."""
    return F.round(F.round(value, decimals + 7), decimals)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents, so values and their quartiles stay exact as doubles."""
    return as_column(amount) * CENTS_PER_UNIT


def from_cents(cents: ColumnOrName) -> Column:
    """Convert possibly fractional cents (e.g. a median) to an amount, rounded once like `ratio`."""
    return ratio(cents, lit(CENTS_PER_UNIT))
