"""Aggregate stock rows to one row per product.

Null quantities and prices count as 0, and negative quantities reduce the totals. A warehouse is listed if any of its
rows has a positive quantity, regardless of its other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, when

from starload.cleaning.faults import MISSING_REQUIRED
from starload.functions.aggregates import (
    first_non_null,
    concat_sorted_distinct,
    total,
    value_total,
)
from starload.functions.money import line_amount
from starload.operators.columns import drop_null_required, fill_defaults
from starload.operators.joins import join_lookup
from starload.operators.screening import REJECT_REASON
from starload.operators.unions import union_all
from starload.schemas import DELIVERED_AT, DIM_PRODUCTS, PRODUCT_FIELDS


def in_stock_warehouses() -> Column:
    """Return an aggregate expression listing the warehouses that have a row with a positive quantity."""
    return concat_sorted_distinct(when(col("quantite_dispo") > 0, col("entrepot")))


def join_stock(products: DataFrame, stocks: DataFrame) -> DataFrame:
    """Left join products to stock rows. Products without stock are kept; orphan stock rows are dropped."""
    stock_cols = ["entrepot", "quantite_dispo"]
    # Stock is the skewed side, and a left outer join cannot split skewed partitions on its right side.
    # Salting with the source partition id separates identical rows and is stable across task retries.
    matched = join_lookup(
        stocks,
        products,
        ["produit_id"],
        "inner",
        spread_by=struct(*stock_cols, spark_partition_id()),
    )
    unmatched = products.join(
        stocks.select("produit_id").distinct(), "produit_id", "left_anti"
    )
    return union_all([matched, unmatched]).select(
        "produit_id", *PRODUCT_FIELDS, *stock_cols
    )


def roll_up_stock(
    joined: DataFrame, batch: Sequence[str] = (), order: str | None = None
) -> DataFrame:
    """Aggregate joined product and stock rows to one row per ``batch`` and product.

    When a product's rows conflict, each attribute independently takes its first non-null value by ``order``. The
    stock value uses each row's own price.
    """
    return _aggregate_by_product(drop_null_required(joined, "produit_id"), batch, order)


def screen_stock(
    joined: DataFrame, batch: Sequence[str] = (), order: str | None = None
) -> DataFrame:
    """Return the :func:`roll_up_stock` rows plus one row per batch for any null product ids, flagged by ``fault``."""
    return _aggregate_by_product(joined, batch, order).withColumn(
        REJECT_REASON, when(col("produit_id").isNull(), MISSING_REQUIRED)
    )


def _aggregate_by_product(
    joined: DataFrame, batch: Sequence[str], order: str | None
) -> DataFrame:
    return joined.groupBy(*batch, "produit_id").agg(
        *(first_non_null(name, order).alias(name) for name in PRODUCT_FIELDS),
        total("quantite_dispo").alias("quantite_total_stock"),
        value_total(col("quantite_dispo"), col("prix_catalogue")).alias("valeur_stock"),
        in_stock_warehouses().alias("entrepots_concernes"),
    )


def roll_up_catalogue(products: DataFrame, stocks: DataFrame) -> DataFrame:
    """Build the stock roll-up from the two source tables. Stock is pre-aggregated so the join is one-to-one."""
    stock_totals = stocks.groupBy("produit_id").agg(
        F.sum("quantite_dispo").alias("quantite_total_stock"),
        in_stock_warehouses().alias("entrepots_concernes"),
    )
    with_stock_value = products.join(stock_totals, "produit_id", "left").withColumn(
        "valeur_stock", line_amount(col("quantite_total_stock"), col("prix_catalogue"))
    )
    return fill_defaults(with_stock_value, DIM_PRODUCTS.defaults).select(
        *DIM_PRODUCTS.types
    )


def stock_levels(deliveries: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the ``units`` in stock by catalogue delivery, product and any additional ``group_cols``."""
    return (
        drop_null_required(deliveries, "produit_id")
        .groupBy(DELIVERED_AT, "produit_id", *group_cols)
        .agg(total("quantite_dispo").alias("units"))
    )
