"""Report entry points that read their input tables from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starload.reports.baskets import (
    compute_product_affinities,
    compute_product_centrality,
)
from starload.reports.customers import compute_cohort_retention, compute_rfm_scores
from starload.reports.estimates import (
    estimate_amount_quantiles,
    estimate_distinct_buyers,
    estimate_hot_keys,
    stratified_sample,
)
from starload.reports.products import assign_abc_classes, rank_best_sellers
from starload.reports.revenue import (
    growth_by_category,
    month_category_country_cube,
    revenue_by_day_and_channel,
)
from starload.reports.stock import days_of_cover, value_by_depot
from starload.schemas import DELIVERED_AT
from starload.sources.tables import read_table, read_tables

REPORT_DAY = date(2026, 3, 1)


def daily_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales, buyers and revenue per channel, with rolling 7-day and year-to-date revenue."""
    return revenue_by_day_and_channel(read_table(spark, data_dir, "fact_ventes"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, revenue and buyers for every combination of month, category and country."""
    return month_category_country_cube(
        *read_tables(spark, data_dir, "fact_ventes", "dim_clients", "dim_produits")
    )


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category, with month-over-month and year-over-year growth."""
    return growth_by_category(
        *read_tables(spark, data_dir, "fact_ventes", "dim_produits")
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each month and category."""
    return rank_best_sellers(
        *read_tables(spark, data_dir, "fact_ventes", "dim_produits")
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return assign_abc_classes(read_table(spark, data_dir, "fact_ventes"))


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Score each customer with a purchase from 1 to 5 on recency, frequency and monetary value."""
    return compute_rfm_scores(read_table(spark, data_dir, "fact_ventes"), as_of)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly sign-up cohort who buy in each month since sign-up."""
    return compute_cohort_retention(
        *read_tables(spark, data_dir, "fact_ventes", "dim_clients")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought by the same customer on the same day, with confidence and lift."""
    return compute_product_affinities(read_table(spark, data_dir, "fact_ventes"))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the co-purchase graph."""
    return compute_product_centrality(read_table(spark, data_dir, "fact_ventes"))


def depot_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock value of each depot, with data quality counts."""
    return value_by_depot(*read_tables(spark, data_dir, "stocks", "produits"))


def stock_cover_days(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return days of stock cover per product, flagging shortages and dead stock."""
    return days_of_cover(
        *read_tables(spark, data_dir, "dim_produits", "fact_ventes"), as_of
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month and channel, with subtotals."""
    return estimate_distinct_buyers(read_table(spark, data_dir, "fact_ventes"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts by month and channel."""
    return estimate_amount_quantiles(read_table(spark, data_dir, "fact_ventes"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products and customers account for at least 1% of the rows in a sales delivery."""
    return estimate_hot_keys(
        read_table(spark, data_dir, "ventes_raw"),
        DELIVERED_AT,
        ["produit_id", "client_id"],
    )


def sales_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 sales per month and channel."""
    return stratified_sample(read_table(spark, data_dir, "fact_ventes"))
