"""Monetary arithmetic on exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, lit, when

MONEY_TYPE = "decimal(38,2)"


def round_money(amount: Column) -> Column:
    """Round to cents using half-even rounding to avoid biasing totals."""
    return bround(amount, 2).cast(MONEY_TYPE)


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Multiply quantity by the unrounded unit price, then round once (3 * 1.004 gives 3.01)."""
    return round_money(quantity * unit_price)


def money_difference(minuend: Column, subtrahend: Column) -> Column:
    """Subtract one amount from another, treating nulls as zero."""
    return (coalesce(minuend, lit(0)) - coalesce(subtrahend, lit(0))).cast(MONEY_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is not positive.

    Operands are cast to double because dividing two high-precision decimals keeps only six decimal places.
    """
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
