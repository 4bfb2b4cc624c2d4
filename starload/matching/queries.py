"""Account matching queries over the customer dimension in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.matching.accounts import group_by_contact, match_names
from starload.matching.merging import merge_accounts
from starload.scratch import new_scratch_path
from starload.sources.tables import read_table, read_tables


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by a shared email or phone number."""
    return group_by_contact(read_table(spark, data_dir, "dim_clients"))


def customer_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer pairs in the same postcode with identical or similar names."""
    return match_names(read_table(spark, data_dir, "dim_clients"))


def merge_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one master record per account group, with the group's combined sales totals."""
    return merge_accounts(
        *read_tables(spark, data_dir, "dim_clients", "fact_ventes"),
        new_scratch_path(spark, "merged"),
    )
