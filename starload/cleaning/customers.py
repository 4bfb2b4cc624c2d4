"""Customer cleaning: keep the first valid record for each customer, without merging fields from duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from starload.cleaning.faults import BAD_TYPE, MISSING_REQUIRED
from starload.functions.parsing import parse_date, parse_id
from starload.functions.text import to_text
from starload.operators.dedup import keep_first
from starload.operators.screening import (
    DEDUP_KEY,
    REJECT_REASON,
    first_reject_reason,
    get_valid_rows,
)
from starload.schemas import CUSTOMER_FIELDS, LINE_ID


def validate_customers(raw: DataFrame) -> DataFrame:
    """Add ``client_id``, ``fault`` and ``copy_key`` to each raw record. Missing columns are filled with null.

    Only null counts as missing: an empty name and id 0 are valid. Invalid records get a null dedup key, so they
    cannot cause a later valid record to be dropped as a duplicate.
    """
    input_cols = set(raw.columns)
    string_cols = {
        name: to_text(col(name) if name in input_cols else lit(None))
        for name in ("id", *CUSTOMER_FIELDS)
    }
    rules = [
        (MISSING_REQUIRED, col("id").isNull() | col("nom").isNull()),
        (BAD_TYPE, col("client_id").isNull()),
    ]
    return (
        raw.withColumns(string_cols)
        .withColumn("client_id", parse_id(col("id")))
        .withColumn(REJECT_REASON, first_reject_reason(rules))
        .withColumn(DEDUP_KEY, when(col(REJECT_REASON).isNull(), col("client_id")))
    )


def cast_customers(
    validated: DataFrame, keep: Sequence[str] = (), date_formats: Sequence[str] = ()
) -> DataFrame:
    """Convert validated records to dimension rows, with the ``keep`` columns first.

    Strings are not trimmed or truncated. An unparseable sign-up date becomes null and the row is kept.
    """
    parsed = validated.withColumn(
        "date_inscription", parse_date(col("date_inscription"), *date_formats)
    )
    return parsed.select(*keep, "client_id", *CUSTOMER_FIELDS)


def clean_customers(
    raw: DataFrame,
    batch: Sequence[str] = (),
    order: str = LINE_ID,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Validate, deduplicate and cast raw customers within each ``batch``."""
    return cast_customers(
        get_valid_rows(validate_customers(raw), order, batch), batch, date_formats
    )


def screen_customers(
    raw: DataFrame,
    batch: Sequence[str] = (),
    order: str = LINE_ID,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return the :func:`clean_customers` rows plus each batch's first invalid record, flagged by ``fault``."""
    return cast_customers(
        keep_first(validate_customers(raw), [*batch, DEDUP_KEY], order),
        [*batch, REJECT_REASON],
        date_formats,
    )
