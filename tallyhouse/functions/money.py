"""Exact arithmetic on amounts. Money stays decimal; only ratios become doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    rint,
    try_divide,
    when,
)

TOTAL_TYPE = "decimal(28,2)"
# 900 million maximum values of this type can be summed as cents without overflowing 64 bits.
SMALL_AMOUNT_TYPE = "decimal(10,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    return or_zero(F.sum(amount)).cast(TOTAL_TYPE)


def sum_counts(counts: Column | str) -> Column:
    """Sum partial counts."""
    return or_zero(F.sum(counts)).cast("bigint")


def add_totals(left: Column, right: Column) -> Column:
    """Add two partial sums with the null semantics of `total`: the result is null only if both are null."""
    return coalesce(left + right, left, right)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Divide exactly, truncating towards zero. Pass cents for per-order math, as decimal division is much slower."""
    return call_function("div", numerator, denominator)


def rounded_mean(amount_total: Column, count: Column) -> Column:
    """Return the mean rounded to the nearest integer, with ties rounded away from zero.

    Spark's decimal average keeps only four more digits than its input, so rounding it
    again can cause a double-rounding error. Integer division avoids this.
    """
    magnitude = integer_divide(F.abs(amount_total) * 2 + count, count * 2)
    return when(amount_total < 0, -magnitude).when(count > 0, magnitude)


def to_cents(amount: Column | str) -> Column:
    return (_to_column(amount) * 100).cast("bigint")


def small_amount_to_cents(amount: Column | str) -> Column:
    """Convert a `SMALL_AMOUNT_TYPE` to cents faster than `to_cents`. Exact, as a double has five more digits of precision."""
    return rint(_to_column(amount).cast("double") * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    return (_to_column(cents) * Decimal("0.01")).cast(TOTAL_TYPE)
