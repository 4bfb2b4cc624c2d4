"""Count data quality issues in raw sales per channel over a sliding seven-day window.

The stream aggregates by day and the daily counts are rolled up into weeks, to avoid processing every row seven times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, to_date, window

from starload.cleaning.feeds import SALES_FEED
from starload.cleaning.sales import validate_sales
from starload.functions.parsing import is_non_negative, is_whole
from starload.schemas import DELIVERED_AT
from starload.streaming.inbox import process_available_batches, read_inbox
from starload.warehouse.folder import VersionedFolder

RESEND_DAYS = 14


def count_daily_quality_issues(raw_sales: DataFrame) -> DataFrame:
    """Count the rows read and the rows with each quality issue, per delivery ``day`` and raw channel."""
    quantity = col("parsed_quantite")
    issue_conditions = {
        "bad_dates": col("parsed_date_vente").isNull(),
        "bad_quantities": ~(is_non_negative(quantity) & is_whole(quantity)),
        "bad_prices": col("parsed_prix_unitaire").isNull(),
        "missing_keys": col("vente_id").isNull()
        | col("produit_id").isNull()
        | col("client_id").isNull(),
        "old_sales": datediff(to_date(DELIVERED_AT), "parsed_date_vente") > RESEND_DAYS,
    }
    return (
        validate_sales(raw_sales)
        .withColumns(issue_conditions)
        .groupBy(window(DELIVERED_AT, "1 day").alias("day"), "canal")
        .agg(
            count("*").alias("rows_read"),
            *(count_if(name).alias(name) for name in issue_conditions),
        )
    )


def aggregate_sliding_weeks(daily_counts: DataFrame) -> DataFrame:
    """Sum the counts from :func:`count_daily_quality_issues` over seven-day windows starting at each midnight."""
    count_columns = daily_counts.drop("day", "canal").columns
    return (
        daily_counts.groupBy(window("day.start", "7 days", "1 day"), "canal")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .select(col("window.start").alias("window_start"), "canal", *count_columns)
    )


def update_quality_windows(
    spark: SparkSession, inbox: str, output_dir: str
) -> DataFrame:
    """Add the new raw sales to the weekly counts stored under ``output_dir``, and return the counts.

    There is no watermark, because late rows must not be dropped; the state is one row per day and channel. Each
    micro-batch publishes complete counts rather than increments, so replays are idempotent.
    """
    weekly_counts = VersionedFolder(spark, f"{output_dir}/windows")
    daily_counts = count_daily_quality_issues(read_inbox(spark, inbox, SALES_FEED))

    def process_batch(all_daily_counts: DataFrame, _: int) -> None:
        weekly_counts.replace(aggregate_sliding_weeks(all_daily_counts))

    weekly_counts.create(aggregate_sliding_weeks(daily_counts).schema.toDDL())
    process_available_batches(
        daily_counts, f"{output_dir}/checkpoint", process_batch, mode="complete"
    )
    return weekly_counts.read()
