"""SCD Type 2 history for customers and products, preserving the versions that loads overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starload.cleaning.feeds import CUSTOMER_FEED, PRODUCT_FEED
from starload.operators.versions import versions
from starload.schemas import CUSTOMER_FIELDS, DELIVERED_AT, PRODUCT_FIELDS
from starload.warehouse.folder import VersionedFolder


def publish_customer_versions(deliveries_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the customer history and return the written data."""
    history_df = versions(
        CUSTOMER_FEED.clean(deliveries_df), "client_id", DELIVERED_AT, CUSTOMER_FIELDS
    )
    return VersionedFolder(deliveries_df.sparkSession, path).replace(history_df)


def publish_product_versions(deliveries_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the product history and return the written data.

    Changes to attributes such as price or supplier create a new version; nightly stock changes do not.
    """
    history_df = versions(
        PRODUCT_FEED.clean(deliveries_df), "produit_id", DELIVERED_AT, PRODUCT_FIELDS
    )
    return VersionedFolder(deliveries_df.sparkSession, path).replace(history_df)
