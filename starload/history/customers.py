"""Change data capture for customers. Each delivery is a full snapshot of the customer base."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    inline,
    lag,
    lead,
    lit,
    nullif,
    struct,
    when,
)

from starload.cleaning.feeds import CUSTOMER_FEED, build_delivery_calendar
from starload.operators.compare import changed_fields
from starload.operators.unions import union_all
from starload.schemas import CUSTOMER_FIELDS, DELIVERED_AT
from starload.warehouse.folder import VersionedFolder


def customer_changes(deliveries_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return inserts, updates and deletes between consecutive snapshots, starting from the existing dimension."""
    calendar_df = build_delivery_calendar(deliveries_df)
    snapshots_df = CUSTOMER_FEED.clean(deliveries_df).join(calendar_df, DELIVERED_AT)
    baseline_df = existing_df.withColumn(
        "next_delivery", calendar_df.agg(F.min(DELIVERED_AT)).scalar()
    )

    # Compare each row with the immediately preceding snapshot, and emit a delete if it is missing from the next one.
    customer_window = Window.partitionBy("client_id").orderBy(
        asc_nulls_first(DELIVERED_AT)
    )
    state = struct(*CUSTOMER_FIELDS)
    delivered_at = col(DELIVERED_AT)
    next_delivery = col("next_delivery")
    window_columns = {
        "old": when(
            lag(next_delivery).over(customer_window) == delivered_at,
            lag(state).over(customer_window),
        ),
        "deleted_at": nullif(next_delivery, lead(delivered_at).over(customer_window)),
    }
    previous_state = col("old")
    change_type = when(previous_state.isNull(), "insert").when(
        previous_state != state, "update"
    )
    upsert_event = _change_struct(
        delivered_at,
        change_type,
        changed_fields(previous_state, state, CUSTOMER_FIELDS),
    )
    delete_event = _change_struct(col("deleted_at"), lit("delete"), lit(""))
    return (
        union_all([baseline_df, snapshots_df])
        .withColumns(window_columns)
        .select(
            "client_id", inline(array(upsert_event, delete_event)), *CUSTOMER_FIELDS
        )
        .dropna(subset=[DELIVERED_AT, "change_type"])
        .select(
            DELIVERED_AT, "client_id", "change_type", "changed_fields", *CUSTOMER_FIELDS
        )
    )


def _change_struct(delivered_at: Column, change_type: Column, fields: Column) -> Column:
    return struct(
        delivered_at.alias(DELIVERED_AT),
        change_type.alias("change_type"),
        fields.alias("changed_fields"),
    )


def publish_customer_changes(
    deliveries_df: DataFrame, existing_df: DataFrame, path: str
) -> DataFrame:
    """Write the change feed partitioned by delivery so consumers can read it incrementally."""
    changes_df = customer_changes(deliveries_df, existing_df).hint(
        "rebalance", DELIVERED_AT
    )
    return VersionedFolder(deliveries_df.sparkSession, path).replace(
        changes_df, partition_by=[DELIVERED_AT]
    )
