"""Quarantine for rejected rows, stored in raw form with the first validation rule that each one failed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starload.cleaning.customers import validate_customers
from starload.cleaning.sales import validate_sales
from starload.operators.screening import DEDUP_KEY, REJECT_REASON, rejected_rows
from starload.schemas import DELIVERED_AT, LINE_ID
from starload.scratch import materialize
from starload.sources.sales_csv import SalesFile
from starload.warehouse.folder import VersionedFolder


def get_rejected_sales_lines(sales_file: SalesFile) -> DataFrame:
    """Return the sales file lines that the nightly load rejects. Each line is parsed only once."""
    validated = validate_sales(sales_file.split(), sales_file.date_formats).select(
        LINE_ID, "texte", DEDUP_KEY, REJECT_REASON
    )
    return rejected_rows(materialize(validated), LINE_ID).select(
        LINE_ID, "texte", "reason"
    )


def rejected_sales(deliveries: DataFrame) -> DataFrame:
    """Return the sales delivery rows rejected during cleaning."""
    return rejected_rows(validate_sales(deliveries), LINE_ID, [DELIVERED_AT]).select(
        *deliveries.columns, "reason"
    )


def rejected_customers(deliveries: DataFrame) -> DataFrame:
    """Return the rejected customer records. For duplicates, ``kept_ligne_id`` identifies the retained record."""
    rejected = rejected_rows(validate_customers(deliveries), LINE_ID, [DELIVERED_AT])
    return rejected.select(
        *deliveries.columns, "reason", col("first_copy").alias(f"kept_{LINE_ID}")
    )


def quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine at ``path`` with the rejected rows and return the written data."""
    return VersionedFolder(rejected.sparkSession, path).replace(rejected)
