"""Reusable cleaning steps that can be chained with ``DataFrame.transform`` to clean a new feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from starload.functions.keys import key_or_unknown
from starload.functions.parsing import (
    is_non_negative,
    parse_date,
    parse_id,
    parse_number,
)

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name, appending underscores to ``candidate`` until it is unique (ignoring case)."""
    existing_columns = {name.lower() for name in df.columns}
    while candidate.lower() in existing_columns:
        candidate += "_"
    return candidate


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    Spark pushes a plain filter below the projection and repeats the parsing for each column reference. A generator
    that emits zero or one row is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def drop_null_required(df: DataFrame, *required_columns: str) -> DataFrame:
    """Drop rows with a null in a required column. Empty strings are allowed, and missing columns are ignored."""
    existing_columns = [name for name in required_columns if name in df.columns]
    return df.na.drop(subset=existing_columns) if existing_columns else df


def filter_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Parse ``column`` as a number and keep the rows where it is non-negative."""
    return filter_without_pushdown(
        df.withColumn(column, parse_number(col(column))), is_non_negative(col(column))
    )


def filter_valid_dates(df: DataFrame, column: str, *extra_formats: str) -> DataFrame:
    """Parse ``column`` as a date and keep the rows that parse successfully."""
    return filter_without_pushdown(
        df.withColumn(column, parse_date(col(column), *extra_formats)),
        col(column).isNotNull(),
    )


def fill_unknown_keys(df: DataFrame, *foreign_keys: str) -> DataFrame:
    """Replace null foreign keys with the unknown member's key."""
    return df.withColumns(
        {name: key_or_unknown(col(name)) for name in foreign_keys if name in df.columns}
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a default per column, keeping each column's type."""
    column_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: coalesce(name, lit(default).cast(column_types[name]))
            for name, default in defaults.items()
        }
    )


def project_to_schema(
    df: DataFrame, schema: Mapping[str, str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply ``renames``, then select exactly the columns in ``schema``, adding missing ones as typed nulls."""
    renamed_df = df.withColumnsRenamed(dict(renames or {}))
    existing_columns = set(renamed_df.columns)
    return renamed_df.select(
        *(
            name if name in existing_columns else lit(None).cast(data_type).alias(name)
            for name, data_type in schema.items()
        )
    )


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Strings go through the strict parsers, and invalid values become null."""
    source_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: (
                _parse_as(col(name), target_type)
                if source_types[name] == "string"
                else col(name).try_cast(target_type)
            )
            for name, target_type in target_types.items()
        }
    )


def _parse_as(text: Column, data_type: str) -> Column:
    if data_type in INTEGER_TYPES:
        return parse_id(text).try_cast(data_type)
    if data_type.startswith("decimal"):
        return parse_number(text, data_type)
    return parse_date(text) if data_type == "date" else text.try_cast(data_type)
