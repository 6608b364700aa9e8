"""Exact arithmetic on US dollar amounts. Amounts are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from tallyhall.functions.rules import is_credit, is_debit

AMOUNT = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def signed_amount() -> Column:
    """Return the amount signed by direction: zero for an unknown direction, otherwise null if the amount is null."""
    amount = col("amount")
    return when(is_credit(), amount).when(is_debit(), -amount).otherwise(0).cast(AMOUNT)


def balance_effect() -> Column:
    """Return the change a transaction makes to its account balance, treating a null amount as zero."""
    return coalesce(signed_amount(), lit(0)).cast(AMOUNT)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero and cast to ``TOTAL_TYPE``."""
    return coalesce(value, lit(0)).cast(TOTAL_TYPE)


def sum_amount(value: Column | str = "amount", where: Column | None = None) -> Column:
    """Sum an amount, optionally over the rows that meet a condition. An empty sum is zero."""
    amount = col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(amount if where is None else when(where, amount)))


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(19,0)") / 100).cast(AMOUNT)


def mean_to_cents(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded once to cents (half away from zero), or null if the count is zero.

    Decimal division rounds to six places, so double rounding would turn 1.0049998 into 1.01.
    Subtracting the remainder first truncates the quotient to three places instead.
    """
    divisor = nullif(count, lit(0)).cast("decimal(19,0)")
    remainder = total % (divisor * lit("0.001").cast("decimal(3,3)"))
    return F.round((total - remainder) / divisor, 2)
