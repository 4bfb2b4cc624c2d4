"""Foreign keys from sales to the two dimensions. Referential integrity is not enforced, so keys may be orphaned."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from starload.functions.keys import UNKNOWN_KEY, is_known
from starload.operators.joins import join_lookup
from starload.warehouse.loading import add_audit_columns
from starload.warehouse.table import ParquetTable

PLACEHOLDER_NAME = "inconnu"


def join_sales_dimensions(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Left join sales to products and customers. Dimension columns are null for unknown or orphan keys."""
    enriched_df = sales
    for key, dimension in (("produit_id", products), ("client_id", customers)):
        enriched_df = join_lookup(
            enriched_df,
            dimension.filter(is_known(key)),
            [key],
            spread_by="vente_id",
            keys_like=sales,
        )
    return enriched_df


def add_missing_members(
    dimension: ParquetTable, sales: DataFrame, load_time: datetime
) -> DataFrame:
    """Insert the unknown member into the dimension, plus an inferred member for each orphan key in ``sales``.

    Afterwards an inner join from sales retains every row with a non-null key. Returns the full dimension with each
    row's ``origin``: ``stored``, ``unknown`` or ``inferred``.
    """
    key = dimension.spec.key.name
    dimension.create()
    existing_df = dimension.read()
    unknown_member = sales.sparkSession.range(
        UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
    ).toDF(key)
    required_keys = (
        sales.filter(is_known(key)).select(key).union(unknown_member).distinct()
    )
    placeholders = dimension.spec.complete(
        required_keys.withColumn("nom", lit(PLACEHOLDER_NAME))
    )
    inserted_df = dimension.insert_missing(add_audit_columns(placeholders, load_time))
    origin = when(is_known(key), "inferred").otherwise("unknown")
    return existing_df.withColumn("origin", lit("stored")).unionByName(
        inserted_df.withColumn("origin", origin)
    )
