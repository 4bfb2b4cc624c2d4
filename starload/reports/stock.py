"""Stock valuation and days-of-cover reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, greatest, lit, when

from starload.functions.aggregates import total, value_total
from starload.functions.keys import is_known
from starload.functions.money import ratio

SALES_RATE_WINDOW_DAYS = 28


def value_by_depot(stocks: DataFrame, products: DataFrame) -> DataFrame:
    """Sum units and value per depot, and count the orphan, negative and null-quantity rows that the roll-up hides."""
    quantity = col("quantite_dispo")
    units = col("units")
    stock_levels = stocks.groupBy("entrepot", "produit_id").agg(
        total(quantity).alias("units"),
        count("*").alias("rows"),
        bool_or(quantity > 0).alias("is_held"),
        count_if(quantity < 0).alias("negative_rows"),
        count_if(quantity.isNull()).alias("uncounted_rows"),
    )
    prices = products.select(
        "produit_id", "prix_catalogue", lit(True).alias("is_listed")
    )
    is_listed = col("is_listed").isNotNull()
    return (
        stock_levels.join(prices, "produit_id", "left")
        .groupBy("entrepot")
        .agg(
            count_if(is_listed & col("is_held")).alias("products_held"),
            total(when(is_listed, units)).alias("units"),
            value_total(units, col("prix_catalogue")).alias("stock_value"),
            total(when(~is_listed, col("rows"))).alias("orphan_rows"),
            total(when(~is_listed, units)).alias("orphan_units"),
            total("negative_rows").alias("negative_rows"),
            total("uncounted_rows").alias("uncounted_rows"),
        )
    )


def days_of_cover(
    products: DataFrame, sales: DataFrame, as_of: date, min_cover_days: int = 14
) -> DataFrame:
    """Compute each product's days of stock cover from its sales rate over the four weeks before ``as_of``.

    The status is ``out`` with no stock, ``dead`` with no sales, ``low`` below ``min_cover_days``, and ``ok`` otherwise.
    """
    is_recent = col("date_vente").between(
        as_of - timedelta(SALES_RATE_WINDOW_DAYS), as_of - timedelta(1)
    )
    units_sold = (
        sales.filter(is_recent & is_known("produit_id"))
        .groupBy("produit_id")
        .agg(total("quantite").alias("units_28d"))
    )
    stock, units = col("stock"), col("units_28d")
    status = (
        when(stock <= 0, "out")
        .when(units <= 0, "dead")
        .when(col("cover_days") < min_cover_days, "low")
    )
    return (
        products.select(
            "produit_id",
            "fournisseur",
            col("quantite_total_stock").cast("bigint").alias("stock"),
        )
        .join(units_sold, "produit_id", "left")
        .fillna(0, ["stock", "units_28d"])
        .withColumn(
            "cover_days", ratio(greatest(stock, lit(0)) * SALES_RATE_WINDOW_DAYS, units)
        )
        .withColumn("status", status.otherwise("ok"))
    )
