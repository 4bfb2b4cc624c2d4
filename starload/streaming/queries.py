"""Run the streaming jobs on a data folder, using its raw tables as inboxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.cleaning.feeds import CUSTOMER_FEED, PRODUCT_FEED, SALES_FEED, Feed
from starload.scratch import new_scratch_path
from starload.sources.tables import read_table, read_tables, table_path
from starload.streaming.loads import load_deliveries
from starload.streaming.new_sales import publish_new_sales
from starload.streaming.quality import update_quality_windows
from starload.streaming.revenue import update_daily_revenue
from starload.streaming.stock_alerts import publish_stock_alerts
from starload.warehouse.star import create_working_copy
from starload.warehouse.table import Table


def _load_feed_into_table(
    spark: SparkSession, data_dir: str, feed: Feed, target: Table
) -> DataFrame:
    load_deliveries(
        spark,
        feed,
        table_path(data_dir, feed.table),
        target,
        new_scratch_path(spark, "checkpoint"),
    )
    return target.read()


def incremental_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after incrementally loading the sales deliveries."""
    return _load_feed_into_table(
        spark, data_dir, SALES_FEED, create_working_copy(spark, data_dir).sales
    )


def incremental_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after incrementally loading the customer deliveries."""
    return _load_feed_into_table(
        spark, data_dir, CUSTOMER_FEED, create_working_copy(spark, data_dir).customers
    )


def incremental_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after incrementally loading the catalogue deliveries."""
    return _load_feed_into_table(
        spark, data_dir, PRODUCT_FEED, create_working_copy(spark, data_dir).products
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per channel from the latest version of every delivered sale."""
    return update_daily_revenue(
        spark,
        table_path(data_dir, SALES_FEED.table),
        new_scratch_path(spark, "daily-revenue"),
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid fields and late-arriving sales per channel over a sliding seven-day window."""
    return update_quality_windows(
        spark,
        table_path(data_dir, SALES_FEED.table),
        new_scratch_path(spark, "quality-windows"),
    )


def stream_new_sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated sales not yet in the warehouse, enriched with category and customer country."""
    stored_tables = read_tables(
        spark, data_dir, "fact_ventes", "dim_clients", "dim_produits"
    )
    return publish_new_sales(
        spark,
        table_path(data_dir, SALES_FEED.table),
        new_scratch_path(spark, "new-sales"),
        *stored_tables,
    )


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each delivery in which a product went out of stock or came back in stock."""
    inbox = table_path(data_dir, PRODUCT_FEED.table)
    stored_products = read_table(spark, data_dir, "dim_produits")
    return publish_stock_alerts(
        spark, inbox, new_scratch_path(spark, "stock-alerts"), stored_products
    )
