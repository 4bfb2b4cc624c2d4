"""Split a feed into valid and rejected rows using a single definition of its validation rules.

A *validated* DataFrame expresses the feed's rules in two additional columns:

- ``fault``: the first row-level rule that the row violates, or null.
- ``copy_key``: the deduplication key. Rows in a batch that share a value are duplicates, and only the first is
  considered. A row with a null key is never a duplicate and must have a reject reason in ``fault``.

Cleaning, quarantine and metrics all derive from these columns, so they are always consistent.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from starload.functions.aggregates import total
from starload.operators.dedup import keep_first
from starload.operators.joins import join_lookup

REJECT_REASON = "fault"
DEDUP_KEY = "copy_key"
DUPLICATE = "duplicate"


def first_reject_reason(rules: Iterable[tuple[str, Column]]) -> Column:
    """Return the reason of the first ``(reason, is_violated)`` rule that a row violates, or null."""
    return coalesce(
        *(when(is_violated, reason) for reason, is_violated in rules),
        lit(None).cast("string"),
    )


def get_valid_rows(
    validated: DataFrame, order: str, batch: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per deduplication key if it is valid. A later duplicate never replaces an invalid one."""
    return keep_first(validated, [*batch, DEDUP_KEY], order).filter(
        col(REJECT_REASON).isNull()
    )


def get_valid_rows_with_metrics(
    validated: DataFrame, order: str, reasons: Iterable[str], batch: Sequence[str] = ()
) -> tuple[DataFrame, Observation]:
    """Return the rows of :func:`get_valid_rows` and an observation of :func:`outcome_counts`.

    The observation is populated once the rows have been computed.
    """
    observation = Observation()
    deduplicated = deduplicate_with_counts(validated, order, batch).observe(
        observation, *outcome_counts(reasons)
    )
    return deduplicated.filter(col(REJECT_REASON).isNull()), observation


def rejected_rows(
    validated: DataFrame, order: str, batch: Sequence[str] = ()
) -> DataFrame:
    """Return every row that :func:`get_valid_rows` drops, with its ``reason``.

    For duplicates, ``first_copy`` holds the ``order`` value of the first occurrence.
    """
    keys = [*batch, DEDUP_KEY]
    duplicates = (
        validated.groupBy(*keys)
        .agg(F.min(order).alias("first_copy"), count(DEDUP_KEY).alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    is_duplicate = col(order) > col("first_copy")
    reject_cols = {
        "reason": when(is_duplicate, DUPLICATE).otherwise(col(REJECT_REASON)),
        "first_copy": when(is_duplicate, col("first_copy")),
    }
    return (
        join_lookup(validated, duplicates, keys, spread_by=order)
        .withColumns(reject_cols)
        .filter(col("reason").isNotNull())
    )


def deduplicate_with_counts(
    validated: DataFrame, order: str, batch: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per deduplication key, valid or not, with the number of occurrences in ``copies``.

    Rows with a null key are grouped by reject reason. Aggregate the result with :func:`outcome_counts`.
    """
    keys = [*batch, DEDUP_KEY]
    null_key_reason = when(col(DEDUP_KEY).isNull(), col(REJECT_REASON))
    first_row = min_by(
        struct(*(name for name in validated.columns if name not in keys)), order
    )
    return (
        validated.groupBy(*keys, null_key_reason)
        .agg(first_row.alias("first"), count("*").alias("copies"))
        .select(*keys, "first.*", "copies")
    )


def outcome_counts(reasons: Iterable[str]) -> list[Column]:
    """Build row count aggregates for the output of :func:`deduplicate_with_counts`.

    The counts are ``rows_read``, followed by its breakdown into ``duplicate``, each reject reason and ``kept``.
    """
    non_duplicate_count = when(col(DEDUP_KEY).isNull(), col("copies")).otherwise(1)
    return [
        total("copies").alias("rows_read"),
        total(col("copies") - non_duplicate_count).alias(DUPLICATE),
        *(
            total(when(col(REJECT_REASON) == reason, non_duplicate_count)).alias(reason)
            for reason in reasons
        ),
        count_if(col(REJECT_REASON).isNull()).alias("kept"),
    ]
