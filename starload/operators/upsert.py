"""Set-based upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct

REPLACES = "_replaces"


def prepare_upsert_rows(
    incoming: DataFrame, existing: DataFrame, key: str, preserve: Sequence[str] = ()
) -> DataFrame:
    """Prepare incoming rows for an upsert, flagging in ``_replaces`` those that update an existing row.

    Keys must be unique on each side. An incoming row overwrites every column, even with nulls, except that the
    ``preserve`` columns keep their existing value if it is not null.
    """
    existing_values = existing.select(key, struct(key, *preserve).alias("_stored"))
    preserved_cols = {name: coalesce(col("_stored")[name], name) for name in preserve}
    merged = incoming.join(existing_values, key, "left").withColumns(preserved_cols)
    return merged.select(*incoming.columns, col("_stored").isNotNull().alias(REPLACES))


def merge_batches(
    df: DataFrame, key: str, batch: str, earliest: Sequence[str] = ()
) -> DataFrame:
    """Return each key's row from its latest batch, as if the batches were upserted in ascending order.

    The ``earliest`` columns instead take their minimum value across the key's batches.
    """
    latest_cols = [name for name in df.columns if name != key and name not in earliest]
    return (
        df.groupBy(key)
        .agg(
            max_by(struct(*latest_cols), batch).alias("latest"),
            *(F.min(name).alias(name) for name in earliest),
        )
        .select(key, "latest.*", *earliest)
    )
