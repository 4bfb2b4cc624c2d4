"""Helpers for foreign keys that use -1 as the "unknown" sentinel value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

UNKNOWN_KEY = -1


def key_or_unknown(key: Column) -> Column:
    """Replace null keys with -1."""
    return coalesce(key, lit(UNKNOWN_KEY))


def is_known(key: str) -> Column:
    """Return whether the key is neither null nor -1."""
    return col(key).isNotNull() & (col(key) != UNKNOWN_KEY)


def null_if_unknown_key(key: str) -> Column:
    """Replace unknown keys with null so that they are excluded from counts."""
    return when(is_known(key), col(key))
