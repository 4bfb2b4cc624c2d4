"""Out-of-stock and back-in-stock alerts for products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_first, col, lag, lit, when

from starload.cleaning.feeds import PRODUCT_FEED
from starload.cleaning.products import stock_levels
from starload.operators.dedup import keep_last
from starload.operators.unions import union_all
from starload.schemas import DELIVERED_AT
from starload.scratch import staged
from starload.streaming.inbox import (
    MicroBatchInfo,
    process_available_batches,
    read_inbox,
)
from starload.warehouse.folder import VersionedFolder

ALERTS_SCHEMA = f"produit_id bigint, {DELIVERED_AT} timestamp_ntz, alert string, units_before bigint, units_after bigint"
STOCK_LEVELS_SCHEMA = f"{DELIVERED_AT} timestamp_ntz, produit_id bigint, units bigint"


def publish_stock_alerts(
    spark: SparkSession, inbox: str, output_dir: str, stored_products: DataFrame
) -> DataFrame:
    """Append alerts for the new catalogue deliveries under ``output_dir``, and return all alerts so far.

    The first time a product appears in a delivery, it is compared with its stock in the stored dimension.
    """
    alerts = VersionedFolder(spark, f"{output_dir}/alerts")
    last_levels = VersionedFolder(spark, f"{output_dir}/levels")
    stored_levels = stored_products.select(
        "produit_id", col("quantite_total_stock").alias("units")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(stock_levels(batch_df)) as levels:
            batch_info = MicroBatchInfo.of(levels, batch_id)
            # Commit the alerts first because they need the previous levels; a replay then only updates the levels.
            if batch_info.is_due(alerts.marks()):
                alerts.append(
                    stock_alerts(
                        levels, union_all([last_levels.read(), stored_levels])
                    ),
                    batch_info.marks,
                )
            if batch_info.is_due(last_levels.marks()):
                latest = keep_last(
                    last_levels.read().unionByName(levels), ["produit_id"], DELIVERED_AT
                )
                last_levels.replace(latest, marks=batch_info.marks)

    alerts.create(ALERTS_SCHEMA)
    last_levels.create(STOCK_LEVELS_SCHEMA)
    stock_counts = read_inbox(spark, inbox, PRODUCT_FEED).select(
        DELIVERED_AT, "produit_id", "quantite_dispo"
    )
    process_available_batches(stock_counts, f"{output_dir}/checkpoint", process_batch)
    return alerts.read()


def stock_alerts(levels: DataFrame, previous_levels: DataFrame) -> DataFrame:
    """Return the rows of ``levels`` where a product's stock crosses zero. Undated previous levels sort first."""
    by_delivery = Window.partitionBy("produit_id").orderBy(
        asc_nulls_first(DELIVERED_AT)
    )
    before = col("units_before")
    after = col("units")
    alert = when((after <= 0) & (before.isNull() | (before > 0)), "out").when(
        (after > 0) & (before <= 0), "back"
    )
    return (
        union_all([previous_levels, levels.withColumn("is_new", lit(True))])
        .withColumn("units_before", lag("units").over(by_delivery))
        .filter(col("is_new") & alert.isNotNull())
        .select(
            "produit_id",
            DELIVERED_AT,
            alert.alias("alert"),
            before,
            after.alias("units_after"),
        )
    )
