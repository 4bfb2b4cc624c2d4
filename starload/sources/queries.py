"""Extract queries over the sales file and customer API responses stored in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starload.cleaning.feeds import CUSTOMER_FEED
from starload.functions.dates import format_iso_date
from starload.scratch import new_scratch_path
from starload.sources.customer_pages import (
    summarize_listings,
    scan_customers,
    resolve_pagination,
)
from starload.sources.page_bodies import explode_records, parse_bodies
from starload.sources.sales_csv import SalesFile, scan_sales
from starload.sources.staging import read_staged_records, stage_records
from starload.sources.tables import read_table


def scan_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven string fields of each well-formed line of the sales file."""
    return scan_sales(SalesFile(read_table(spark, data_dir, "ventes_csv")))


def scan_customer_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer record in the complete listings."""
    return scan_customers(read_table(spark, data_dir, "api_reponses"))


def explode_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items of every well-formed page, including pages of listings that later failed."""
    return explode_records(
        parse_bodies(read_table(spark, data_dir, "api_reponses")), "reponse_id"
    )


def customer_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome, request counts and wait time of each listing."""
    return summarize_listings(
        resolve_pagination(read_table(spark, data_dir, "api_reponses"))
    )


def stage_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cleaned customers as JSON and read them back as the downstream task would."""
    customers = CUSTOMER_FEED.read_clean(spark, data_dir)
    path = new_scratch_path(spark, "staging")
    stage_records(
        customers.withColumn(
            "date_inscription", format_iso_date(col("date_inscription"))
        ),
        path,
    )
    return read_staged_records(spark, path)
