"""Incrementally load feed deliveries or new sales files into a warehouse table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starload.cleaning.feeds import Feed
from starload.plans.nightly import load_sales
from starload.schemas import DELIVERED_AT
from starload.sources.sales_csv import SalesFile
from starload.sources.text_files import add_line_numbers, with_file_split
from starload.streaming.inbox import (
    INBOX_OPTIONS,
    MicroBatchInfo,
    process_available_batches,
    read_inbox,
)
from starload.warehouse.loading import (
    LoadReport,
    accepted_batches,
    merge_batches_by_key,
)
from starload.warehouse.table import Table

logger = logging.getLogger(__name__)

SALES_FILE_PROPERTY = "sales_file"


def load_deliveries(
    spark: SparkSession, feed: Feed, inbox: str, target: Table, checkpoint: str
) -> list[LoadReport]:
    """Clean, validate and upsert the new deliveries in ``inbox``, and return a report per micro-batch.

    Deliveries that arrive together share one commit, so processing a backlog writes each key only once.
    """
    reports = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with accepted_batches(feed.clean(batch_df), feed.target, DELIVERED_AT) as (
            accepted,
            report,
        ):
            batch_info = MicroBatchInfo.of(accepted, batch_id)
            if batch_info.is_due(target.marks()):
                target.upsert(
                    merge_batches_by_key(
                        accepted, feed.target, DELIVERED_AT, col(DELIVERED_AT)
                    ),
                    batch_info.marks,
                )
        reports.append(report)

    target.create()
    process_available_batches(read_inbox(spark, inbox, feed), checkpoint, process_batch)
    return reports


def load_sales_files(
    spark: SparkSession,
    inbox: str,
    target: Table,
    checkpoint: str,
    date_formats: Sequence[str] = (),
) -> list[LoadReport]:
    """Run a separate nightly load for each new CSV file in ``inbox``, oldest first, and return the reports.

    Duplicate sales resolve to the first occurrence within a file and to the latest file overall. File names must not
    be reused. A file missing a sale field is rejected without blocking other files.
    """
    reports = []

    def process_batch(batch_df: DataFrame, _: int) -> None:
        first_line = batch_df.first()
        if not first_line or first_line.file_path == target.marks().get(
            SALES_FILE_PROPERTY
        ):
            return
        sales_file = SalesFile.by_header(add_line_numbers(batch_df), date_formats)
        if sales_file.absent_fields:
            logger.warning(
                "%s lacks the columns %s",
                first_line.file_path,
                sales_file.absent_fields,
            )
            row_count = sales_file.split().count()
            reports.append(
                LoadReport(
                    target.spec.name,
                    row_count,
                    0,
                    1,
                    dict.fromkeys(sales_file.absent_fields, row_count),
                )
            )
        else:
            reports.append(
                load_sales(
                    sales_file,
                    target,
                    datetime.now(UTC),
                    {SALES_FILE_PROPERTY: first_line.file_path},
                )
            )

    target.create()
    text_stream = spark.readStream.options(**INBOX_OPTIONS, maxFilesPerTrigger=1).text(
        inbox
    )
    process_available_batches(with_file_split(text_stream), checkpoint, process_batch)
    return reports
