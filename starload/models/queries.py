"""Queries that fit each model on a data directory. Cutoffs hold out the most recent sales for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starload.models.categories import suggest_categories
from starload.models.churn import score_churn
from starload.models.demand import forecast_demand
from starload.models.recommendations import recommend_products
from starload.models.segments import segment_customers
from starload.sources.tables import read_table

FORECAST_CUTOFF = date(2026, 2, 1)
CHURN_CUTOFF = date(2025, 12, 1)
RECOMMENDATION_CUTOFF = date(2026, 1, 1)
SEGMENTATION_DAY = date(2026, 3, 1)


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return four weeks of forecast and actual units per product."""
    return forecast_demand(read_table(spark, data_dir, "fact_ventes"), cutoff)


def customer_churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = CHURN_CUTOFF
) -> DataFrame:
    """Return each customer's 90-day churn probability and actual outcome."""
    return score_churn(read_table(spark, data_dir, "fact_ventes"), cutoff)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = SEGMENTATION_DAY
) -> DataFrame:
    """Cluster customers with purchases into five segments."""
    return segment_customers(read_table(spark, data_dir, "fact_ventes"), as_of)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased."""
    return recommend_products(read_table(spark, data_dir, "fact_ventes"), cutoff)


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a leave-one-out category prediction for every product."""
    return suggest_categories(read_table(spark, data_dir, "dim_produits"))
