"""Exact money arithmetic. Amounts are decimals throughout; only ratios are floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgebook.functions.text import matches

MONEY_TYPE = "decimal(20,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"
FRACTION_TYPE = "decimal(12,4)"

DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def divide_by_100(number: Column) -> Column:
    """Divide a decimal by 100, using multiplication because division can lose precision."""
    return number * F.lit(Decimal("0.01"))


def to_money(amount: Column) -> Column:
    """Round a decimal half up to cents."""
    return amount.cast(MONEY_TYPE)


def from_cents(cents: Column) -> Column:
    """Convert the source system's integer cents to currency units."""
    return to_money(divide_by_100(cents.cast("decimal(20,0)")))


def principal() -> Column:
    """Return the loan principal of a contract row, in currency units."""
    return from_cents(F.col("deposit_sum"))


def total(amount: Column | str) -> Column:
    """Sum an amount column. Return null rather than zero for empty or all-null input."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def divide_half_up(dividend: Column, divisor: int) -> Column:
    """Divide a decimal by an integer and round to the nearest integer, with ties away from zero.

    Uses integer division to avoid double rounding: decimal division already rounds its quotient,
    and rounding that again can be off by one.
    """
    half = F.lit(Decimal(divisor) / 2)
    shifted = dividend + F.when(dividend < 0, -half).otherwise(half)
    return F.call_function("div", shifted, F.lit(divisor))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles. Return null if either operand is null or the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part. Return null for other text.

    The fraction is truncated to 12 places, with a sticky digit 1 appended if any nonzero digits
    were dropped, so comparisons and rounding match the full-precision value.
    """
    truncated = F.regexp_replace(text, r"(?<kept>\.[0-9]{12})0*[1-9][0-9]*", "${kept}1")
    return F.when(matches(text, DECIMAL_PATTERN), truncated.try_cast("decimal(33,13)"))
