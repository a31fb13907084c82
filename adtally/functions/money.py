"""Exact money arithmetic.

Money is ``decimal(24,9)`` and rates are ``decimal(13,9)``, so that their product fits 38 digits
exactly. Wider types would make Spark reduce the scale, so every sum is cast back to ``MONEY``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

from adtally.functions.columns import ColumnOrName, as_column

MONEY = DecimalType(24, 9)
RATE = DecimalType(13, 9)
MICROS_PER_UNIT = 1_000_000


def money_or_zero(amount: ColumnOrName) -> Column:
    """Cast the amount to ``MONEY``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY)


def total(amount: ColumnOrName) -> Column:
    """Sum the amounts as ``MONEY``, returning 0 if there are no non-null values."""
    return money_or_zero(F.sum(amount))


def subtract_money(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left - right`` as ``MONEY``, treating nulls as 0."""
    return (money_or_zero(left) - money_or_zero(right)).cast(MONEY)


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is 0 or null."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def from_micros(micros: ColumnOrName) -> Column:
    """Convert micros (millionths of a currency unit) to ``MONEY`` without losing precision."""
    return (as_column(micros).cast("decimal(19,0)") / MICROS_PER_UNIT).cast(MONEY)


def converted(
    amount_col: str, currency_col: str, rate_col: str, reporting_currency: str
) -> Column:
    """Convert to the reporting currency, returning null if a required exchange rate is missing."""
    converted_amount = (col(amount_col) * col(rate_col)).cast(MONEY)
    return when(col(currency_col) == reporting_currency, col(amount_col)).otherwise(
        converted_amount
    )
