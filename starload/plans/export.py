"""Denormalize the star schema into one wide table for tools that do not support joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starload import files
from starload.functions.dates import month_of
from starload.warehouse.members import join_sales_dimensions

EXPORT_COLUMNS = (
    "vente_id",
    "date_vente",
    "sale_month",
    "produit_id",
    "client_id",
    "quantite",
    "canal",
    "montant_total",
    "nom_produit",
    "categorie",
    "fournisseur",
    "nom_client",
    "ville",
    "pays",
    "statut",
)


def flatten_star(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich every sale with its month and, where available, its product and customer attributes."""
    enriched = join_sales_dimensions(
        sales,
        products.select(
            "produit_id", col("nom").alias("nom_produit"), "categorie", "fournisseur"
        ),
        customers.select(
            "client_id", col("nom").alias("nom_client"), "ville", "pays", "statut"
        ),
    )
    return enriched.withColumn("sale_month", month_of("date_vente")).select(
        *EXPORT_COLUMNS
    )


def export_star(
    sales: DataFrame, customers: DataFrame, products: DataFrame, path: str
) -> DataFrame:
    """Overwrite the export at ``path`` with plain Parquet partitioned by month, and return the written data."""
    # Rebalance for evenly sized files: large months are split across tasks and small ones are coalesced.
    denormalized = flatten_star(sales, customers, products).hint(
        "rebalance", "sale_month"
    )
    with files.replacing(sales.sparkSession, path) as staging_path:
        denormalized.write.partitionBy("sale_month").parquet(staging_path)
    return (
        sales.sparkSession.read.schema(denormalized.schema)
        .parquet(path)
        .select(*EXPORT_COLUMNS)
    )
