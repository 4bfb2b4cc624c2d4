"""List price history and sales discounts relative to list price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, lead, to_date

from starload.cleaning.feeds import PRODUCT_FEED, SALES_FEED
from starload.functions.keys import is_known
from starload.functions.money import MONEY_TYPE
from starload.operators.dedup import keep_last
from starload.operators.joins import join_lookup
from starload.operators.unions import union_all
from starload.schemas import DELIVERED_AT


def build_price_periods(
    catalogue_deliveries_df: DataFrame, existing_products_df: DataFrame
) -> DataFrame:
    """Build each product's list price validity periods as ``[first_day, end_day)``, where null means unbounded.

    The existing price has a null ``priced_at`` and is effective until the product's first delivery.
    """
    columns = ["produit_id", "prix_catalogue"]
    incoming_prices_df = PRODUCT_FEED.clean(catalogue_deliveries_df).select(
        *columns, col(DELIVERED_AT).alias("priced_at")
    )
    product_window = Window.partitionBy("produit_id").orderBy(
        asc_nulls_first("priced_at")
    )
    return (
        union_all([incoming_prices_df, existing_products_df.select(*columns)])
        .filter(is_known("produit_id"))
        .withColumn("first_day", to_date("priced_at"))
        .withColumn("end_day", lead("first_day").over(product_window))
    )


def compute_discounts(deliveries_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Compute the discount on the latest version of each delivered sale.

    Uses the list price effective on the sale date, from :func:`build_price_periods`.
    """
    sale_date = col("date_vente")
    first_day = col("first_day")
    end_day = col("end_day")
    is_effective = (first_day.isNull() | (first_day <= sale_date)) & (
        end_day.isNull() | (sale_date < end_day)
    )
    discount = (col("quantite") * col("prix_catalogue") - col("montant_total")).cast(
        MONEY_TYPE
    )
    latest_sales_df = keep_last(
        SALES_FEED.clean(deliveries_df), ["vente_id"], DELIVERED_AT
    )
    priced_sales_df = join_lookup(
        latest_sales_df,
        prices_df,
        ["produit_id"],
        spread_by="vente_id",
        condition=is_effective,
        keys_like=deliveries_df,
    )
    return priced_sales_df.select(
        "vente_id",
        sale_date,
        "produit_id",
        "quantite",
        "montant_total",
        "priced_at",
        "prix_catalogue",
        discount.alias("discount"),
    )
