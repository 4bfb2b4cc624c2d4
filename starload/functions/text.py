"""String column expressions. Lengths are measured in Unicode code points."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lower, substring, trim, when


def to_text(value: Column) -> Column:
    """Cast a scalar to string, preserving nulls."""
    return value.cast("string")


def truncate_text(value: Column, max_length: int) -> Column:
    """Cast the value to string and truncate it to ``max_length`` code points."""
    return substring(to_text(value), 1, max_length)


def null_if_in(text: Column, null_markers: Iterable[Column | str]) -> Column:
    """Replace values that exactly match one of ``null_markers`` with null."""
    return when(~text.isin(*null_markers), text)


def normalize_text(text: Column) -> Column:
    """Trim spaces and convert to lowercase for comparing user-entered text."""
    return lower(trim(text))
