"""Merge duplicate accounts into one master record per customer and reassign their sales to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, struct, when

from starload.functions.aggregates import money_total
from starload.functions.keys import is_known
from starload.matching.accounts import group_by_contact
from starload.operators.columns import fill_defaults
from starload.operators.joins import join_lookup
from starload.schemas import CUSTOMER_FIELDS
from starload.warehouse.folder import VersionedFolder
from starload.warehouse.spec import MODIFIED_AT

ADDRESS_FIELDS = ("adresse", "ville", "code_postal", "pays")


def merge_accounts(
    customers: DataFrame, sales: DataFrame, output_dir: str
) -> DataFrame:
    """Publish ``masters``, the ``accounts`` mapping and the re-keyed ``sales`` under ``output_dir``.

    Returns the master records with sale count and revenue computed from the published sales.
    """

    def publish(table_name: str, df: DataFrame) -> DataFrame:
        return VersionedFolder(df.sparkSession, f"{output_dir}/{table_name}").replace(
            df
        )

    known_customers = customers.filter(is_known("client_id"))
    account_mapping = publish(
        "accounts",
        group_by_contact(known_customers).select(
            "client_id", col("group_id").alias("master_id")
        ),
    )
    masters = publish(
        "masters",
        build_master_records(known_customers.join(account_mapping, "client_id")),
    )
    sales_with_master = join_lookup(
        sales,
        account_mapping.filter("client_id != master_id"),
        ["client_id"],
        spread_by="vente_id",
    )
    rekeyed_sales = publish(
        "sales",
        sales_with_master.withColumn(
            "client_id", coalesce("master_id", "client_id")
        ).drop("master_id"),
    )
    sales_totals = rekeyed_sales.groupBy("client_id").agg(
        count("*").alias("sale_count"), money_total("montant_total").alias("revenue")
    )
    return fill_defaults(
        masters.join(sales_totals, "client_id", "left"), {"sale_count": 0, "revenue": 0}
    )


def build_master_records(accounts: DataFrame) -> DataFrame:
    """Build one record per ``master_id`` from the latest non-null values, taking the whole address from one account."""
    recency = struct(MODIFIED_AT, "client_id")

    def get_latest_non_null(column: str) -> Column:
        return max_by(column, when(col(column).isNotNull(), recency)).alias(column)

    return (
        accounts.groupBy("master_id")
        .agg(
            count("*").alias("accounts"),
            *map(get_latest_non_null, ("nom", "email", "telephone", "statut")),
            max_by(
                struct(*ADDRESS_FIELDS), struct(col("adresse").isNotNull(), recency)
            ).alias("address"),
            F.min("date_inscription").alias("date_inscription"),
        )
        .select("*", "address.*")
        .select(col("master_id").alias("client_id"), "accounts", *CUSTOMER_FIELDS)
    )
