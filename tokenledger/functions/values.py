"""Numeric cleaning and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: str | Column) -> Column:
    """NaN becomes NULL, so sums, means and counts skip it as they skip NULL."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column, is_double: bool = False) -> Column:
    """NULL, or NaN in a floating-point column."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def safe_div(numerator: str | Column, denominator: str | Column) -> Column:
    """Division that gives NULL for a NULL or zero divisor instead of failing."""
    return F.try_divide(col(numerator), col(denominator))


def total_tokens(input_tokens: str | Column, output_tokens: str | Column) -> Column:
    """Input plus output tokens; NULL when either is NULL."""
    return (col(input_tokens) + col(output_tokens)).cast("int")


def sum_or_zero(c: str | Column) -> Column:
    """A sum that is 0 rather than NULL over no values."""
    return F.coalesce(F.sum(col(c)), F.lit(0).cast("double"))
