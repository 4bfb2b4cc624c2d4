"""Debugging queries that apply each expression to a raw table in isolation and show its input and output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starload.cleaning.products import in_stock_warehouses
from starload.functions.aggregates import first_non_null, total, value_total
from starload.functions.dates import format_iso_date
from starload.functions.money import line_amount, round_money
from starload.functions.parsing import parse_date, parse_number
from starload.functions.text import to_text, truncate_text
from starload.schemas import DELIVERED_AT, FACT_SALES, LINE_ID, PRODUCT_FIELDS
from starload.sources.tables import read_table


def _read_raw_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "ventes_raw").select(LINE_ID, *columns)


def parsed_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw sale date, returning null for invalid values."""
    return _read_raw_sales(spark, data_dir, "date_vente").withColumn(
        "sale_date", parse_date(col("date_vente"))
    )


def iso_signup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each raw sign-up date as YYYY-MM-DD."""
    dates_df = read_table(spark, data_dir, "clients_raw").select(
        LINE_ID, "date_inscription"
    )
    return dates_df.withColumn(
        "iso_date", format_iso_date(parse_date(col("date_inscription")))
    )


def parsed_sale_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw quantity and price as a decimal, returning null for invalid values."""
    parsed_columns = {
        "quantity": parse_number(col("quantite")),
        "price": parse_number(col("prix_unitaire")),
    }
    return _read_raw_sales(spark, data_dir, "quantite", "prix_unitaire").withColumns(
        parsed_columns
    )


def raw_sale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each raw sale's quantity by its unrounded price and round to cents."""
    amount = line_amount(col("quantity"), col("price")).alias("montant_total")
    return parsed_sale_numbers(spark, data_dir).select(
        LINE_ID, "quantity", "price", amount
    )


def rounded_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each raw price to cents using half-even rounding."""
    return parsed_sale_numbers(spark, data_dir).select(
        LINE_ID, "price", round_money(col("price")).alias("rounded")
    )


def truncated_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each raw channel to the maximum length allowed by the fact table."""
    truncated_channel = truncate_text(
        col("canal"), FACT_SALES.field("canal").max_length
    )
    return _read_raw_sales(spark, data_dir, "canal").withColumn(
        "truncated", truncated_channel
    )


def catalogue_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every catalogue column to string, preserving nulls."""
    products_df = read_table(spark, data_dir, "produits")
    return products_df.withColumns(
        {name: to_text(col(name)) for name in products_df.columns}
    )


def units_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stock units per product ID, including negative quantities."""
    by_product = read_table(spark, data_dir, "stocks").groupBy("produit_id")
    return by_product.agg(total("quantite_dispo").alias("quantite_total_stock"))


def depots_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted list of warehouses with stock for each product ID."""
    by_product = read_table(spark, data_dir, "stocks").groupBy("produit_id")
    return by_product.agg(in_stock_warehouses().alias("entrepots_concernes"))


def value_per_delivered_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stock value (units times price) per delivery and product ID."""
    by_product = read_table(spark, data_dir, "produits_raw").groupBy(
        DELIVERED_AT, "produit_id"
    )
    return by_product.agg(
        value_total(col("quantite_dispo"), col("prix_catalogue")).alias("valeur_stock")
    )


def first_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null value of each attribute per delivery and product ID."""
    by_product = read_table(spark, data_dir, "produits_raw").groupBy(
        DELIVERED_AT, "produit_id"
    )
    return by_product.agg(
        *(first_non_null(name, LINE_ID).alias(name) for name in PRODUCT_FIELDS)
    )
