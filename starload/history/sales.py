"""Dry-run analysis of how pending sales deliveries would affect the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    lag,
    lit,
    max_by,
    struct,
    to_date,
)

from starload.cleaning.feeds import SALES_FEED
from starload.cleaning.sales import validate_sales, build_sales_facts
from starload.functions.aggregates import money_total, total
from starload.functions.money import MONEY_TYPE
from starload.operators.dedup import keep_first, keep_last
from starload.operators.joins import anti_join_keys
from starload.operators.screening import REJECT_REASON
from starload.operators.unions import union_all
from starload.schemas import DELIVERED_AT, FACT_SALES, LINE_ID
from starload.scratch import materialize
from starload.warehouse.limits import validate_batches, filter_valid_batches


def audit_loads(deliveries_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Count inserted, changed and unchanged sales per delivery, along with the resulting table row count."""
    cleaned_df = materialize(SALES_FEED.clean(deliveries_df))
    state = struct(
        *(
            col(field.name).try_cast(field.type).alias(field.name)
            for field in FACT_SALES.attributes
        )
    )
    accepted_df = filter_valid_batches(cleaned_df, FACT_SALES, DELIVERED_AT)
    # Existing rows have a null delivery timestamp, so they sort first and count as the initial load.
    versions_df = union_all(
        df.withColumn("state", state) for df in (accepted_df, existing_df)
    )
    previous_state = col("previous")
    change_counts_df = (
        versions_df.withColumn(
            "previous",
            lag("state").over(Window.partitionBy("vente_id").orderBy(DELIVERED_AT)),
        )
        .groupBy(DELIVERED_AT)
        .agg(
            count_if(previous_state.isNull()).alias("inserted"),
            count_if(previous_state != col("state")).alias("changed"),
            count_if(previous_state == col("state")).alias("unchanged"),
        )
    )
    validation_df = validate_batches(cleaned_df, FACT_SALES, DELIVERED_AT).select(
        DELIVERED_AT, "rows_checked", "refused"
    )
    return (
        union_all(
            [
                deliveries_df.select(DELIVERED_AT).distinct(),
                validation_df,
                change_counts_df,
            ]
        )
        .groupBy(DELIVERED_AT)
        .agg(
            total("rows_checked").alias("rows_sent"),
            (count_if("refused") > 0).alias("refused"),
            *(
                total(metric).alias(metric)
                for metric in ("inserted", "changed", "unchanged")
            ),
        )
        .withColumn("table_rows", F.sum("inserted").over(Window.orderBy(DELIVERED_AT)))
        .filter(col(DELIVERED_AT).isNotNull())
    )


def compute_revenue_restatements(
    deliveries_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Compute how the deliveries would change previously reported sales and revenue, by date and channel."""
    accepted_df = filter_valid_batches(
        materialize(SALES_FEED.clean(deliveries_df)), FACT_SALES, DELIVERED_AT
    )
    sale_struct = struct(
        "date_vente", "canal", col("montant_total").cast(MONEY_TYPE).alias("amount")
    )
    upserts_df = (
        keep_last(accepted_df, ["vente_id"], DELIVERED_AT)
        .select("vente_id", sale_struct.alias("new"))
        .join(
            existing_df.select("vente_id", sale_struct.alias("old")), "vente_id", "left"
        )
    )

    def build_entry(
        sale: Column,
        before_weight: int,
        after_weight: int,
        is_late: Column | bool = False,
    ) -> Column:
        weights = (
            lit(before_weight).alias("before"),
            lit(after_weight).alias("after"),
            lit(is_late).alias("late"),
        )
        return struct(sale.alias("sale"), *weights)

    reversal_entry = build_entry(col("old"), 0, -1)
    new_entry = build_entry(col("new"), 0, 1, is_late=col("old").isNull())
    entries_df = existing_df.select(
        inline(array(build_entry(sale_struct, 1, 1)))
    ).unionByName(upserts_df.select(inline(array(reversal_entry, new_entry))))
    before_weight = col("before")
    after_weight = col("after")
    amount = col("sale.amount")
    return (
        entries_df.groupBy("sale.date_vente", "sale.canal")
        .agg(
            total(before_weight).alias("sales_before"),
            total(after_weight).alias("sales_after"),
            money_total(amount * before_weight).alias("revenue_before"),
            money_total(amount * after_weight).alias("revenue_after"),
            (
                money_total(amount * after_weight) - money_total(amount * before_weight)
            ).alias("revenue_change"),
            count_if("late").alias("late_sales"),
        )
        .filter(col("date_vente") <= existing_df.agg(F.max("date_vente")).scalar())
        .filter("sales_before != sales_after OR revenue_change != 0 OR late_sales > 0")
    )


def compute_arrival_lag(deliveries_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute the per-channel distribution of days between a new sale and its first valid arrival."""
    first_arrivals_df = keep_first(
        SALES_FEED.clean(deliveries_df), ["vente_id"], DELIVERED_AT
    )
    channel_window = Window.partitionBy("canal")
    cumulative_share = F.sum("sale_count").over(
        channel_window.orderBy("lag_days")
    ) / F.sum("sale_count").over(channel_window)
    return (
        anti_join_keys(first_arrivals_df, existing_df, "vente_id")
        .groupBy(
            "canal", datediff(to_date(DELIVERED_AT), "date_vente").alias("lag_days")
        )
        .agg(count("*").alias("sale_count"))
        .withColumn("cumulative_share", cumulative_share)
    )


def find_never_loaded_sales(
    deliveries_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Find delivered sales that would never be loaded, with the rejection reason from their latest delivery.

    Most rejected rows are corrected by a later delivery. These are the ones the source still needs to resend.
    """
    deduplicated_df = keep_first(
        deliveries_df.dropna(subset="vente_id"), [DELIVERED_AT, "vente_id"], LINE_ID
    )
    validated_df = materialize(
        build_sales_facts(
            validate_sales(deduplicated_df), keep=[DELIVERED_AT, REJECT_REASON]
        )
    )
    accepted_df = filter_valid_batches(
        validated_df.filter(col(REJECT_REASON).isNull()), FACT_SALES, DELIVERED_AT
    )
    delivery_summary_df = validated_df.groupBy("vente_id").agg(
        count("*").alias("deliveries"),
        F.min(DELIVERED_AT).alias("first_delivered"),
        F.max(DELIVERED_AT).alias("last_delivered"),
        coalesce(max_by(REJECT_REASON, DELIVERED_AT), lit("refused_delivery")).alias(
            "reason"
        ),
    )
    return anti_join_keys(
        delivery_summary_df,
        accepted_df.select("vente_id").union(existing_df.select("vente_id")),
        "vente_id",
    )
