"""Aggregate expressions. All use partial aggregation before the shuffle, so hot keys add no extra cost."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    first,
    lit,
    min_by,
    sort_array,
    when,
)

from starload.functions.money import MONEY_TYPE, round_money


def total(column: Column | str) -> Column:
    """Sum a column, treating nulls as 0. Returns 0 for empty input."""
    return coalesce(F.sum(column), lit(0))


def money_total(amount: Column | str) -> Column:
    """Sum cent-precision amounts like :func:`total`, casting to a wide type to avoid overflow."""
    column = col(amount) if isinstance(amount, str) else amount
    return total(column.cast(MONEY_TYPE))


def value_total(quantity: Column, unit_price: Column) -> Column:
    """Sum ``quantity * unit_price``, rounding only the final total. A null in either column counts as 0."""
    return round_money(total(quantity * unit_price))


def first_non_null(column: str, order: str | None = None) -> Column:
    """Return the first non-null value by ``order``, or an arbitrary non-null value if no order is given."""
    if order is None:
        return first(column, ignorenulls=True)
    return min_by(column, when(col(column).isNotNull(), col(order)))


def concat_sorted_distinct(column: Column, separator: str = ", ") -> Column:
    """Concatenate the distinct non-null values in code point order. Returns an empty string if there are none.

    The aggregation buffer holds every distinct value, so use this for low-cardinality columns such as warehouse names.
    """
    return array_join(sort_array(collect_set(column)), separator)
