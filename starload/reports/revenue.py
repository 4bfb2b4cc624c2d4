"""Revenue over time. Sales are pre-aggregated, so window functions only process daily or monthly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    unix_date,
    year,
)

from starload.functions.aggregates import money_total, total
from starload.functions.dates import month_number, month_of
from starload.functions.keys import is_known, null_if_unknown_key
from starload.functions.money import ratio
from starload.operators.joins import join_lookup


def revenue_by_day_and_channel(sales: DataFrame) -> DataFrame:
    """Aggregate sales, units, revenue and buyers by day and channel, with rolling 7-day and year-to-date revenue."""
    epoch_day = unix_date("date_vente")
    channel_window = Window.partitionBy("canal").orderBy(epoch_day)
    ytd_window = Window.partitionBy("canal", year("date_vente")).orderBy(epoch_day)
    return (
        sales.filter(col("date_vente").isNotNull())
        .groupBy("date_vente", "canal")
        .agg(
            count("*").alias("sale_count"),
            total("quantite").alias("units"),
            money_total("montant_total").alias("revenue"),
            count_distinct(null_if_unknown_key("client_id")).alias("buyers"),
        )
        .withColumn(
            "revenue_7d", F.sum("revenue").over(channel_window.rangeBetween(-6, 0))
        )
        .withColumn("revenue_ytd", F.sum("revenue").over(ytd_window))
    )


def month_category_country_cube(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales, revenue and exact distinct buyers for all eight grouping sets of month, category and country.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for category and 1 for country. Each
    customer has one country, so buyer counts are additive across countries. Only four grouping sets therefore need
    a distinct count, which halves the large shuffle.
    """
    month = "sale_month"
    category = "categorie"
    country = "pays"
    buyer_cols = ["client_id", country]
    categories = products.filter(is_known("produit_id")).select("produit_id", category)
    purchases = (
        join_lookup(sales, categories, ["produit_id"], spread_by="vente_id")
        .groupBy(month_of("date_vente").alias(month), category, "client_id")
        .agg(
            count("*").alias("sale_count"),
            money_total("montant_total").alias("revenue"),
        )
    )
    countries = customers.filter(is_known("client_id")).select(*buyer_cols)
    sum_exprs = F.sum("sale_count").alias("sale_count"), F.sum("revenue").alias(
        "revenue"
    )
    per_buyer = (
        purchases.join(countries, "client_id", "left")
        .groupingSets(
            [
                [month, category, *buyer_cols],
                [month, *buyer_cols],
                [category, *buyer_cols],
                buyer_cols,
            ],
            month,
            category,
            *buyer_cols,
        )
        .agg((grouping(month) * 4 + grouping(category) * 2).alias("level"), *sum_exprs)
    )
    group_cols = ["level", month, category]
    return (
        per_buyer.groupBy(*group_cols, country)
        .agg(*sum_exprs, count_if(is_known("client_id")).alias("buyers"))
        .groupingSets([[*group_cols, country], group_cols], *group_cols, country)
        .agg(
            *sum_exprs,
            F.sum("buyers").alias("buyers"),
            (col("level") + grouping(country)).alias("rolled_up"),
        )
        .select(
            "rolled_up", month, category, country, "sale_count", "revenue", "buyers"
        )
    )


def growth_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each category's monthly revenue with its revenue exactly one and twelve calendar months earlier."""
    per_product = (
        sales.filter(col("date_vente").isNotNull())
        .groupBy("produit_id", month_of("date_vente").alias("sale_month"))
        .agg(money_total("montant_total").alias("revenue"))
    )
    category_window = Window.partitionBy("categorie").orderBy(
        month_number("sale_month")
    )
    revenue = col("revenue")
    previous_month = col("previous_month")
    previous_year = col("previous_year")
    return (
        per_product.join(products.filter(is_known("produit_id")), "produit_id", "left")
        .groupBy("categorie", "sale_month")
        .agg(money_total(revenue).alias("revenue"))
        .withColumn(
            "previous_month", F.max(revenue).over(category_window.rangeBetween(-1, -1))
        )
        .withColumn(
            "previous_year", F.max(revenue).over(category_window.rangeBetween(-12, -12))
        )
        .withColumn("month_growth", ratio(revenue - previous_month, previous_month))
        .withColumn("year_growth", ratio(revenue - previous_year, previous_year))
    )
