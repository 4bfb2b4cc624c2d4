"""Sales, customer and stock history queries over the deliveries in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.history.customers import publish_customer_changes
from starload.history.dimensions import (
    publish_customer_versions,
    publish_product_versions,
)
from starload.history.prices import compute_discounts, build_price_periods
from starload.history.sales import (
    compute_arrival_lag,
    audit_loads,
    find_never_loaded_sales,
    compute_revenue_restatements,
)
from starload.history.stock import compute_stock_movements, find_stockout_periods
from starload.scratch import new_scratch_path
from starload.sources.tables import read_table, read_tables


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return customer inserts, updates and deletes per delivery."""
    deliveries_df, existing_df = read_tables(
        spark, data_dir, "clients_raw", "dim_clients"
    )
    return publish_customer_changes(
        deliveries_df, existing_df, new_scratch_path(spark, "customer-changes")
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SCD Type 2 customer history, with a validity period for each version."""
    return publish_customer_versions(
        read_table(spark, data_dir, "clients_raw"),
        new_scratch_path(spark, "customer-history"),
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SCD Type 2 history of each product's name, category, price, supplier and status."""
    return publish_product_versions(
        read_table(spark, data_dir, "produits_raw"),
        new_scratch_path(spark, "product-history"),
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock level changes between deliveries per product and warehouse."""
    return compute_stock_movements(read_table(spark, data_dir, "produits_raw"))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's out-of-stock periods and how they ended."""
    return find_stockout_periods(read_table(spark, data_dir, "produits_raw"))


def sales_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inserted, changed and unchanged row counts for each sales delivery."""
    return audit_loads(*read_tables(spark, data_dir, "ventes_raw", "fact_ventes"))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that late-arriving and corrected sales would make to reported daily revenue."""
    return compute_revenue_restatements(
        *read_tables(spark, data_dir, "ventes_raw", "fact_ventes")
    )


def sales_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival lag in days for new sales, per channel."""
    return compute_arrival_lag(
        *read_tables(spark, data_dir, "ventes_raw", "fact_ventes")
    )


def sales_never_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered sales that are never loaded, with their rejection reasons."""
    return find_never_loaded_sales(
        *read_tables(spark, data_dir, "ventes_raw", "fact_ventes")
    )


def sales_against_catalogue_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered sale's discount relative to the list price effective on the sale date."""
    sales_df, catalogue_deliveries_df, existing_products_df = read_tables(
        spark, data_dir, "ventes_raw", "produits_raw", "dim_produits"
    )
    return compute_discounts(
        sales_df, build_price_periods(catalogue_deliveries_df, existing_products_df)
    )
