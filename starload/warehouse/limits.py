"""Table constraint validation. Parquet enforces no constraints, so every load validates them before writing.

A single violating row rejects its whole batch, as in a database transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, greatest, lit

from starload.operators.joins import join_lookup
from starload.scratch import materialize
from starload.warehouse.spec import TableSpec


def violation_counts(
    df: DataFrame, spec: TableSpec, only: Column | bool = True
) -> list[Column]:
    """Build aggregates over ``df``: ``rows_checked``, then one violation count per field, aliased to the field name.

    Rows that do not match the ``only`` predicate are excluded from every count.
    """
    source_types = dict(df.dtypes)
    is_included = lit(only)
    field_counts = (
        count_if(is_included & field.is_violated(source_types[field.name])).alias(
            field.name
        )
        for field in spec.fields
    )
    return [count_if(is_included).alias("rows_checked"), *field_counts]


def is_within_limits(df: DataFrame, spec: TableSpec) -> Column:
    """Return a predicate that is true for rows of ``df`` that satisfy every row-level constraint."""
    source_types = dict(df.dtypes)
    return ~greatest(
        *(field.is_violated(source_types[field.name]) for field in spec.fields)
    )


def validate_batches(
    df: DataFrame, spec: TableSpec, batch: str, only: Column | bool = True
) -> DataFrame:
    """Return one row per batch with its :func:`violation_counts` and a ``refused`` flag."""
    counts = df.groupBy(batch).agg(*violation_counts(df, spec, only))
    return counts.withColumn("refused", greatest(lit(0), *spec.types) > 0)


def refused_batches(df: DataFrame, spec: TableSpec, batch: str) -> DataFrame:
    """Return one row per batch that violates a constraint, with its :func:`violation_counts`."""
    return validate_batches(df, spec, batch).filter("refused").drop("refused")


def exclude_batches(
    df: DataFrame, rejected_df: DataFrame, spec: TableSpec, batch: str
) -> DataFrame:
    """Drop the rows whose batch appears in ``rejected_df``."""
    return join_lookup(
        df, rejected_df.select(batch), [batch], "anti", spread_by=spec.key.name
    )


def filter_valid_batches(df: DataFrame, spec: TableSpec, batch: str) -> DataFrame:
    """Return the rows that a load would accept. ``df`` is evaluated more than once."""
    return exclude_batches(
        df, materialize(refused_batches(df, spec, batch)), spec, batch
    )


def count_duplicate_keys(df: DataFrame, spec: TableSpec) -> int:
    """Count the keys that occur more than once."""
    return df.groupBy(spec.key.name).count().filter(col("count") > 1).count()
