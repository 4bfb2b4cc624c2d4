"""Product rankings by revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when

from starload.functions.aggregates import money_total, total
from starload.functions.dates import month_of
from starload.functions.keys import is_known
from starload.functions.money import ratio
from starload.operators.dedup import top_per_group
from starload.operators.running import add_running_totals


def rank_best_sellers(
    sales: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue per month and category, breaking ties by lowest product ID."""
    monthly_sales = (
        sales.filter(col("date_vente").isNotNull() & is_known("produit_id"))
        .groupBy(month_of("date_vente").alias("sale_month"), "produit_id")
        .agg(
            total("quantite").alias("units"),
            money_total("montant_total").alias("revenue"),
        )
        .join(products.select("produit_id", "nom", "categorie"), "produit_id")
    )
    ranked = top_per_group(
        monthly_sales,
        ["sale_month", "categorie"],
        [desc("revenue"), "produit_id"],
        count,
    )
    return ranked.select(
        "sale_month", "categorie", "place", "produit_id", "nom", "units", "revenue"
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and classify each by the revenue share of the products ranked above it."""
    revenue = col("revenue")
    product_revenue = (
        sales.filter(is_known("produit_id"))
        .groupBy("produit_id")
        .agg(money_total("montant_total").alias("revenue"))
        .filter(revenue > 0)
    )
    ranked = add_running_totals(
        product_revenue,
        [revenue.desc(), "produit_id"],
        {"revenue": revenue, "products": lit(1)},
    )
    prior_total = col("revenue_before")
    grand_total = col("revenue_total")
    abc_class = (
        when(prior_total * 100 < grand_total * a_percent, "A")
        .when(prior_total * 100 < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "produit_id",
        revenue,
        (col("products_before") + 1).alias("place"),
        ratio(prior_total + revenue, grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
