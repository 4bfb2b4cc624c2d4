"""Stock movements between catalogue deliveries. Each delivery is a full inventory snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from starload.cleaning.feeds import build_delivery_calendar
from starload.cleaning.products import stock_levels
from starload.schemas import DELIVERED_AT


def compute_stock_movements(deliveries_df: DataFrame) -> DataFrame:
    """Compute stock changes between consecutive deliveries per product and warehouse. Missing rows count as zero."""

    def build_entry(
        delivered_at: Column, units_before: Column, units_after: Column
    ) -> Column:
        return struct(
            delivered_at.alias(DELIVERED_AT),
            units_before.alias("units_before"),
            units_after.alias("units_after"),
        )

    # A stock level is the closing balance of its own delivery (except the first) and the opening balance of the next.
    units = col("units")
    zero = lit(0).cast("bigint")
    closing_entry = build_entry(
        when(col("previous_delivery").isNotNull(), col(DELIVERED_AT)), zero, units
    )
    opening_entry = build_entry(col("next_delivery"), units, zero)
    return (
        stock_levels(deliveries_df, "entrepot")
        .join(build_delivery_calendar(deliveries_df), DELIVERED_AT)
        .select("produit_id", "entrepot", inline(array(closing_entry, opening_entry)))
        .filter(col(DELIVERED_AT).isNotNull())
        .groupBy(DELIVERED_AT, "produit_id", "entrepot")
        .agg(
            F.sum("units_before").alias("units_before"),
            F.sum("units_after").alias("units_after"),
        )
        .withColumn("movement", col("units_after") - col("units_before"))
        .filter(col("movement") != 0)
    )


def find_stockout_periods(deliveries_df: DataFrame) -> DataFrame:
    """Find each product's runs of consecutive out-of-stock deliveries and label them open, restocked or delisted."""
    delivery_number = col("delivery_number")
    product_window = Window.partitionBy("produit_id").orderBy(delivery_number)
    ended_at = max_by("next_delivery", delivery_number)
    end_status = (
        when(ended_at.isNull(), "open")
        .when(max_by("listed_next", delivery_number), "restocked")
        .otherwise("delisted")
    )
    return (
        stock_levels(deliveries_df)
        .join(build_delivery_calendar(deliveries_df), DELIVERED_AT)
        .withColumn(
            "listed_next",
            lead(delivery_number).over(product_window) == delivery_number + 1,
        )
        .filter(col("units") <= 0)
        .withColumn("spell", delivery_number - row_number().over(product_window))
        .groupBy("produit_id", "spell")
        .agg(
            F.min(DELIVERED_AT).alias("first_out"),
            F.max(DELIVERED_AT).alias("last_out"),
            count("*").cast("int").alias("deliveries"),
            ended_at.alias("ended_at"),
            end_status.alias("ending"),
        )
        .drop("spell")
    )
