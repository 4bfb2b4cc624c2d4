"""Cross-table checks: referential integrity, stale dimension members and source-to-warehouse reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from starload.cleaning.products import roll_up_catalogue
from starload.functions.aggregates import money_total
from starload.functions.dates import month_of
from starload.functions.keys import is_known
from starload.functions.money import money_difference
from starload.operators.compare import diff_by_key
from starload.schemas import DELIVERED_AT, DIM_PRODUCTS
from starload.warehouse.spec import MODIFIED_AT


def link_status_by_month(sales: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Aggregate sales, keys and revenue by month and foreign key status (``matched``, ``orphan`` or ``unknown``)."""
    monthly_by_key = sales.groupBy(month_of("date_vente").alias("sale_month"), key).agg(
        count("*").alias("sale_count"), money_total("montant_total").alias("revenue")
    )
    dimension_keys = dimension.select(key, lit(True).alias("is_member"))
    status = (
        when(~is_known(key), "unknown")
        .when(col("is_member"), "matched")
        .otherwise("orphan")
    )
    return (
        monthly_by_key.join(dimension_keys, key, "left")
        .groupBy(lit(key).alias("column_name"), "sale_month", status.alias("status"))
        .agg(
            F.sum("sale_count").alias("sale_count"),
            count_if(is_known(key)).alias("distinct_keys"),
            money_total("revenue").alias("revenue"),
        )
    )


def get_latest_delivery_keys(deliveries: DataFrame, key: Column) -> DataFrame:
    """Return the distinct values of ``key`` in a feed's latest delivery."""
    latest_delivered_at = deliveries.agg(F.max(DELIVERED_AT)).scalar()
    return (
        deliveries.filter(col(DELIVERED_AT) == latest_delivered_at)
        .select(key)
        .distinct()
    )


def find_stale_members(
    dimension: DataFrame, source_keys: DataFrame, sales: DataFrame, key: str
) -> DataFrame:
    """Return dimension members missing from ``source_keys``, with their sale count and last sale date.

    These members remain in the dimension because upserts never delete rows.
    """
    sales_by_key = (
        sales.filter(is_known(key))
        .groupBy(key)
        .agg(count("*").alias("sale_count"), F.max("date_vente").alias("last_sale"))
    )
    return (
        dimension.join(source_keys, key, "left_anti")
        .join(sales_by_key, key, "left")
        .fillna(0, ["sale_count"])
        .select(
            col(key).alias("member_id"), "nom", MODIFIED_AT, "sale_count", "last_sale"
        )
    )


def reconcile_products(
    products: DataFrame, stocks: DataFrame, target: DataFrame
) -> DataFrame:
    """Return products that differ between source and warehouse, with their stock quantity and value deltas."""
    source = roll_up_catalogue(products, stocks)
    unmatched_status = when(col("old").isNull(), "only_source").when(
        col("new").isNull(), "only_warehouse"
    )
    stock_units = {
        side: coalesce(f"{side}.quantite_total_stock", lit(0))
        for side in ("old", "new")
    }
    return diff_by_key(
        target, source, ["produit_id"], DIM_PRODUCTS.attribute_names
    ).select(
        "produit_id",
        unmatched_status.otherwise("different").alias("status"),
        "changed_fields",
        (stock_units["new"] - stock_units["old"]).alias("stock_change"),
        money_difference(col("new.valeur_stock"), col("old.valeur_stock")).alias(
            "value_change"
        ),
    )
