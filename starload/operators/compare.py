"""Field-by-field comparison of two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when


def changed_fields(
    old_struct: Column, new_struct: Column, fields: Sequence[str]
) -> Column:
    """Return the comma-separated names of fields that differ (null-safe), or ``''`` if either struct is null."""
    both_present = old_struct.isNotNull() & new_struct.isNotNull()
    return concat_ws(
        ",",
        *(
            when(both_present & ~old_struct[name].eqNullSafe(new_struct[name]), name)
            for name in fields
        ),
    )


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per added, removed or changed key, with its :func:`changed_fields`.

    The ``old`` and ``new`` structs hold each side's fields and are null when the key is missing from that side.
    """
    old_struct = col("old")
    new_struct = col("new")
    return (
        old_df.select(*keys, struct(*fields).alias("old"))
        .join(new_df.select(*keys, struct(*fields).alias("new")), list(keys), "full")
        .withColumn("changed_fields", changed_fields(old_struct, new_struct, fields))
        .filter(
            old_struct.isNull() | new_struct.isNull() | (col("changed_fields") != "")
        )
    )
