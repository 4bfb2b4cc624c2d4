"""Slowly changing dimension (SCD Type 2) history built from periodic snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct


def versions(
    snapshots: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per version of each key, valid from one change in ``tracked_cols`` until the next.

    A key must occur at most once per ``time_col`` value. Its absence from a snapshot neither closes nor opens a
    version.
    """
    window = Window.partitionBy(key).orderBy(time_col)
    state = struct(*tracked_cols)
    valid_to = lead(time_col).over(window)
    return (
        snapshots.withColumn("_previous", lag(state).over(window))
        .filter(~state.eqNullSafe(col("_previous")))
        .select(
            key,
            row_number().over(window).alias("version"),
            col(time_col).alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            *tracked_cols,
        )
    )
