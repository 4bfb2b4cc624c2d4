"""Maintain daily revenue per channel, handling arbitrarily late resends and corrections.

No watermark can bound the state, since a sale may be corrected a year later. The current version of each sale is
therefore stored in a ledger table, which is used to retract its previous contribution when a correction arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starload.cleaning.feeds import SALES_FEED
from starload.functions.aggregates import money_total, total
from starload.operators.unions import union_all
from starload.schemas import DELIVERED_AT, FACT_SALES
from starload.scratch import staged
from starload.streaming.inbox import (
    MicroBatchInfo,
    process_available_batches,
    read_inbox,
)
from starload.warehouse.folder import VersionedFolder
from starload.warehouse.loading import accepted_batches, merge_batches_by_key
from starload.warehouse.table import ParquetTable

TOTALS_SCHEMA = "date_vente date, canal string, sale_count bigint, units bigint, revenue decimal(38,2)"


def update_daily_revenue(spark: SparkSession, inbox: str, output_dir: str) -> DataFrame:
    """Apply the new sales deliveries to the totals stored under ``output_dir``, and return the totals."""
    totals = VersionedFolder(spark, f"{output_dir}/totals")
    ledger = ParquetTable(spark, f"{output_dir}/ledger", FACT_SALES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with accepted_batches(SALES_FEED.clean(batch_df), FACT_SALES, DELIVERED_AT) as (
            accepted,
            _,
        ):
            batch_info = MicroBatchInfo.of(accepted, batch_id)
            if not batch_info.is_due(ledger.marks()):
                return
            with (
                staged(
                    merge_batches_by_key(
                        accepted, FACT_SALES, DELIVERED_AT, col(DELIVERED_AT)
                    )
                ) as incoming,
                staged(ledger.matching(incoming)) as existing,
            ):
                # Commit the totals first because they need the pre-upsert ledger; a replay then only updates the ledger.
                if batch_info.is_due(totals.marks()):
                    totals.replace(
                        adjust_totals(totals.read(), incoming, existing),
                        marks=batch_info.marks,
                    )
                ledger.upsert(incoming, batch_info.marks, existing)

    totals.create(TOTALS_SCHEMA)
    ledger.create()
    process_available_batches(
        read_inbox(spark, inbox, SALES_FEED), f"{output_dir}/checkpoint", process_batch
    )
    return totals.read()


def adjust_totals(
    totals: DataFrame, added: DataFrame, retracted: DataFrame
) -> DataFrame:
    """Apply the ``added`` and ``retracted`` sales to the totals, dropping groups with no remaining sales."""
    return (
        union_all(
            [totals, _to_signed_deltas(added, 1), _to_signed_deltas(retracted, -1)]
        )
        .groupBy("date_vente", "canal")
        .agg(
            total("sale_count").alias("sale_count"),
            total("units").alias("units"),
            money_total("revenue").alias("revenue"),
        )
        .filter(col("sale_count") > 0)
    )


def _to_signed_deltas(sales: DataFrame, sign: int) -> DataFrame:
    return sales.select(
        "date_vente",
        "canal",
        lit(sign).alias("sale_count"),
        (col("quantite") * sign).alias("units"),
        (col("montant_total") * sign).alias("revenue"),
    )
