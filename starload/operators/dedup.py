"""Deduplication and top-N selection per key, using an explicit sort order.

Spark applies the rank limit to each input partition before the shuffle, so even a heavily skewed key sends only
a few rows per partition to the task that computes the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, row_number


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_column, row_number().over(window)).filter(
        col(rank_column) <= limit
    )


def keep_first(df: DataFrame, keys: Sequence[Column | str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order`` value. Null keys form one group."""
    return top_per_group(df, keys, [asc(order)], 1, "_place").drop("_place")


def keep_last(df: DataFrame, keys: Sequence[Column | str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` value. Null keys form one group."""
    return top_per_group(df, keys, [desc(order)], 1, "_place").drop("_place")
