"""Queries that apply the cleaning rules to a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.cleaning.feeds import CUSTOMER_FEED, PRODUCT_FEED, SALES_FEED
from starload.cleaning.products import join_stock, roll_up_catalogue
from starload.schemas import DELIVERED_AT, LINE_ID
from starload.sources.tables import read_tables


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, valid sales for each delivery, with line amounts."""
    return SALES_FEED.read_clean(spark, data_dir)


def clean_sales_partial_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales deliveries as a quantity-only feed, without date, customer, price or channel columns."""
    quantities = SALES_FEED.read(spark, data_dir).select(
        LINE_ID, DELIVERED_AT, "vente_id", "produit_id", "quantite"
    )
    return SALES_FEED.clean(quantities)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated and typed customers for each delivery."""
    return CUSTOMER_FEED.read_clean(spark, data_dir)


def product_stock_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total stock, stock value and warehouse list per delivery and product."""
    return PRODUCT_FEED.read_clean(spark, data_dir)


def left_join_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join catalogue products to their stock rows."""
    return join_stock(*read_tables(spark, data_dir, "produits", "stocks"))


def left_join_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue product with its stock totals and warehouse list, as written by the nightly load."""
    return roll_up_catalogue(*read_tables(spark, data_dir, "produits", "stocks"))
