"""Exact running totals that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
)

from starload.operators.joins import null_safe_left_join
from starload.scratch import materialize


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_before`` (sum of the group's preceding rows) and ``<name>_total`` for each of ``measures``.

    A plain window would process a whole group, or the whole table, in one task. Instead, rows are range-partitioned
    evenly, and each range is summed independently and then offset by the totals of the preceding ranges.
    ``order_by`` must have no ties within a group.
    """
    # Range boundaries come from sampling, so materialize the partitioning before it is used twice.
    ranged = materialize(
        df.repartitionByRange(*groups, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*groups, "_range"]

    group_window = Window.partitionBy(*groups)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        ranged.groupBy(*range_keys)
        .agg(
            *(
                _coalesce_zero(F.sum(value)).alias(name)
                for name, value in measures.items()
            )
        )
        .select(
            *range_keys,
            count("*").over(group_window).alias("_pieces"),
            struct(
                *(F.sum(name).over(preceding_ranges).alias(name) for name in measures)
            ).alias("_earlier"),
            struct(
                *(F.sum(name).over(group_window).alias(name) for name in measures)
            ).alias("_whole"),
        )
        .filter(col("_pieces") > 1)
    )

    range_window = Window.partitionBy(*range_keys)
    preceding_rows = range_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = {}
    for name, value in measures.items():
        totals[f"{name}_before"] = _coalesce_zero(
            col("_earlier")[name]
        ) + _coalesce_zero(F.sum(value).over(preceding_rows))
        totals[f"{name}_total"] = coalesce(
            col("_whole")[name], _coalesce_zero(F.sum(value).over(range_window))
        )
    # Safe to broadcast: only a range's first and last groups can span ranges, so it has at most two offset rows.
    return (
        null_safe_left_join(ranged, broadcast(offsets), range_keys)
        .withColumns(totals)
        .select(*df.columns, *totals)
    )


def _coalesce_zero(value: Column) -> Column:
    return coalesce(value, lit(0))
