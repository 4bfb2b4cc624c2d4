"""Entry points for running data quality checks and diagnostics against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starload.cleaning.customers import validate_customers
from starload.cleaning.feeds import CUSTOMER_FEED, FEEDS, PRODUCT_FEED, SALES_FEED
from starload.cleaning.sales import validate_sales
from starload.functions.parsing import parse_id
from starload.operators.unions import union_all, union_labelled
from starload.quality.deliveries import (
    count_delivery_outcomes,
    find_duplicate_conflicts,
    flag_anomalies,
    report_constraint_violations,
)
from starload.quality.gaps import find_id_gaps
from starload.quality.gate import NOT_NULL, check_table
from starload.quality.integrity import (
    get_latest_delivery_keys,
    link_status_by_month,
    reconcile_products,
    find_stale_members,
)
from starload.quality.prices import find_price_outliers
from starload.quality.profile import profile_columns
from starload.quality.quarantine import (
    quarantine,
    rejected_customers,
    rejected_sales,
    get_rejected_sales_lines,
)
from starload.schemas import DELIVERED_AT, LINE_ID
from starload.scratch import new_scratch_path
from starload.sources.sales_csv import SalesFile
from starload.sources.tables import read_table, read_tables
from starload.warehouse.star import STAR_SPECS

# Columns whose constraints can still be violated after cleaning.
CONSTRAINED_COLUMNS = {
    SALES_FEED: ("quantite", "prix_unitaire", "montant_total"),
    CUSTOMER_FEED: (
        "nom",
        "email",
        "telephone",
        "adresse",
        "code_postal",
        "pays",
        "statut",
    ),
    PRODUCT_FEED: (
        "nom",
        "categorie",
        "fournisseur",
        "quantite_total_stock",
        "valeur_stock",
    ),
}


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass/fail results of the nine warehouse quality checks."""
    return union_all(
        check_table(spec, read_table(spark, data_dir, spec.name)) for spec in STAR_SPECS
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each warehouse table."""
    row_count = count("*").alias("row_count")
    return union_labelled(
        "table_name",
        {
            s.name: read_table(spark, data_dir, s.name).agg(row_count)
            for s in STAR_SPECS
        },
    )


def count_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required warehouse column."""
    null_checks = quality_gate(spark, data_dir).filter(col("check_name") == NOT_NULL)
    return null_checks.select(
        "table_name", "column_name", col("observed").alias("null_count")
    )


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every cleaned delivery of the three feeds against its target table's constraints."""
    return union_all(
        report_constraint_violations(
            feed, feed.read(spark, data_dir), CONSTRAINED_COLUMNS[feed]
        )
        for feed in FEEDS
    )


def cleaning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, rejected (by rule) and kept in each sales and customer delivery."""
    outcomes = {
        "ventes": count_delivery_outcomes(
            validate_sales(SALES_FEED.read(spark, data_dir))
        ),
        "clients": count_delivery_outcomes(
            validate_customers(CUSTOMER_FEED.read(spark, data_dir))
        ),
    }
    return union_labelled("feed", outcomes)


def delivery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales deliveries whose row count or reject rate is anomalous compared with the previous week."""
    return flag_anomalies(
        count_delivery_outcomes(validate_sales(SALES_FEED.read(spark, data_dir)))
    )


def sales_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the sales file lines that the nightly load rejects."""
    rejected = get_rejected_sales_lines(
        SalesFile(read_table(spark, data_dir, "ventes_csv"))
    )
    return quarantine(rejected, new_scratch_path(spark, "quarantine"))


def customer_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected customer records and return their IDs, names and reject reasons."""
    quarantined = quarantine(
        rejected_customers(CUSTOMER_FEED.read(spark, data_dir)),
        new_scratch_path(spark, "quarantine"),
    )
    return quarantined.select(
        LINE_ID, DELIVERED_AT, "id", "nom", "reason", f"kept_{LINE_ID}"
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales delivery rows rejected during cleaning, each with its reason."""
    return rejected_sales(SALES_FEED.read(spark, data_dir))


def sales_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales duplicated within a delivery, flagging those lost to keep-first deduplication."""
    return find_duplicate_conflicts(SALES_FEED.read(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw feed column for nulls, cardinality, skew, blanks and maximum string length."""
    profiles = {
        feed.table: profile_columns(
            feed.read(spark, data_dir).drop(LINE_ID, DELIVERED_AT)
        )
        for feed in FEEDS
    }
    return union_labelled("table_name", profiles)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales and revenue by whether their product and customer keys exist in the dimensions."""
    sales, customers, products = read_tables(
        spark, data_dir, "fact_ventes", "dim_clients", "dim_produits"
    )
    by_product = link_status_by_month(sales, products, "produit_id")
    return by_product.unionByName(link_status_by_month(sales, customers, "client_id"))


def stale_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse customers and products that are missing from their source's latest delivery."""
    sales, customers, products = read_tables(
        spark, data_dir, "fact_ventes", "dim_clients", "dim_produits"
    )
    latest_customer_keys = get_latest_delivery_keys(
        CUSTOMER_FEED.read(spark, data_dir), parse_id(col("id")).alias("client_id")
    )
    latest_product_keys = get_latest_delivery_keys(
        PRODUCT_FEED.read(spark, data_dir), col("produit_id")
    )
    stale_by_table = {
        "dim_clients": find_stale_members(
            customers, latest_customer_keys, sales, "client_id"
        ),
        "dim_produits": find_stale_members(
            products, latest_product_keys, sales, "produit_id"
        ),
    }
    return union_labelled("table_name", stale_by_table)


def product_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that differ between the stored dimension and the source catalogue."""
    return reconcile_products(
        *read_tables(spark, data_dir, "produits", "stocks", "dim_produits")
    )


def sale_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale ID ranges missing from the fact table, and how many of those IDs appear in raw deliveries."""
    return find_id_gaps(*read_tables(spark, data_dir, "fact_ventes", "ventes_raw"))


def sale_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded sales whose price is an outlier relative to the product's median."""
    return find_price_outliers(read_table(spark, data_dir, "fact_ventes"))
