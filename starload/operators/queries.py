"""Queries that apply each cleaning step to a raw table, to inspect its effect in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.operators.columns import (
    cast_columns,
    drop_null_required,
    fill_defaults,
    fill_unknown_keys,
    filter_non_negative,
    filter_valid_dates,
    project_to_schema,
)
from starload.operators.dedup import keep_first
from starload.schemas import DELIVERED_AT, DIM_CUSTOMERS, FACT_SALES, LINE_ID
from starload.sources.tables import read_table


def first_sale_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw sales, keeping the first row per delivery and sale ID."""
    return keep_first(
        read_table(spark, data_dir, "ventes_raw"), [DELIVERED_AT, "vente_id"], LINE_ID
    )


def sales_with_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales with no nulls in the columns required by the fact table."""
    required_cols = (field.name for field in FACT_SALES.fields if field.required)
    return drop_null_required(read_table(spark, data_dir, "ventes_raw"), *required_cols)


def sales_with_valid_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quantity of raw sales and keep the rows where it is a non-negative number."""
    return filter_non_negative(read_table(spark, data_dir, "ventes_raw"), "quantite")


def sales_with_valid_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of raw sales and keep the rows where it is a valid calendar date."""
    return filter_valid_dates(read_table(spark, data_dir, "ventes_raw"), "date_vente")


def sales_with_unknown_keys_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales with null product and customer keys replaced by -1."""
    return fill_unknown_keys(
        read_table(spark, data_dir, "ventes_raw"), "produit_id", "client_id"
    )


def stock_rows_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw stock rows with null quantities and prices set to 0, and null depots set to an empty string."""
    defaults = {"quantite_dispo": 0, "prix_catalogue": 0, "entrepot": ""}
    return fill_defaults(read_table(spark, data_dir, "produits_raw"), defaults)


def customers_in_target_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project raw customers onto the dimension's columns, dropping the delivery metadata."""
    return project_to_schema(
        read_table(spark, data_dir, "clients_raw"),
        DIM_CUSTOMERS.types,
        renames={"id": "client_id"},
    )


def customers_in_target_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw customers to the dimension's column types. Values that cannot be cast become null."""
    return cast_columns(
        customers_in_target_columns(spark, data_dir), DIM_CUSTOMERS.types
    )
