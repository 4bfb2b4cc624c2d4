"""Reprocess quarantined sales whose price contains a decimal comma or a euro sign."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, translate, when

from starload.cleaning.faults import MISSING_REQUIRED
from starload.cleaning.sales import validate_sales, build_sales_facts
from starload.operators.columns import filter_without_pushdown
from starload.operators.dedup import keep_last
from starload.operators.joins import with_keys
from starload.operators.screening import REJECT_REASON
from starload.schemas import DELIVERED_AT, LINE_ID
from starload.scratch import materialize, staged
from starload.warehouse.limits import is_within_limits
from starload.warehouse.loading import add_audit_columns
from starload.warehouse.spec import MODIFIED_AT
from starload.warehouse.table import Table

logger = logging.getLogger(__name__)


def replay_quarantine(
    spark: SparkSession, quarantine_path: str, target: Table, load_time: datetime
) -> DataFrame:
    """Repair and upsert rejected rows from a Parquet directory, and return the loaded sales as written.

    Rows are validated independently, so one that is still invalid does not block the others. A sale's latest repaired
    row is loaded only if the sale is missing from the target (``action`` is ``insert``) or was last modified before
    that row was delivered (``update``).
    """
    target.create()
    rejected = spark.read.parquet(quarantine_path)
    key = target.spec.key.name
    price = translate("prix_unitaire", ",€", ".")
    validated = validate_sales(
        rejected.filter(col("reason") == MISSING_REQUIRED).withColumn(
            "prix_unitaire", price
        )
    )
    facts = build_sales_facts(validated, keep=[LINE_ID, DELIVERED_AT, REJECT_REASON])
    repaired = filter_without_pushdown(
        facts, col(REJECT_REASON).isNull() & is_within_limits(facts, target.spec)
    )

    valid_metrics = Observation()
    upsert_metrics = Observation()
    with staged(repaired.observe(valid_metrics, count("*").alias("rows"))) as repaired:
        existing = with_keys(target.read(), repaired, key).select(
            key, col(MODIFIED_AT).alias("stored_at")
        )
        action = when(col("stored_at").isNull(), "insert").when(
            col("stored_at") < col(DELIVERED_AT), "update"
        )
        candidates = (
            keep_last(repaired, [key], DELIVERED_AT)
            .join(existing, key, "left")
            .withColumn("action", action)
        )
        upserts = materialize(
            candidates.filter("action IS NOT NULL").observe(
                upsert_metrics, count("*").alias("rows")
            )
        )
    target.upsert(add_audit_columns(upserts, load_time))

    num_valid = valid_metrics.get["rows"]
    num_loaded = upsert_metrics.get["rows"]
    counts = num_loaded, num_valid - num_loaded, rejected.count() - num_valid
    logger.info("quarantine: %d rows loaded, %d outdated, %d still rejected", *counts)
    return with_keys(target.read(), upserts, key).join(
        upserts.select(key, "action", LINE_ID, DELIVERED_AT), key
    )
