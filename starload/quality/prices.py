"""Price outlier detection for loaded sales. Cleaning has no price range check, so misplaced decimal points pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starload.functions.keys import is_known
from starload.operators.joins import join_lookup
from starload.operators.running import add_running_totals


def compute_median_prices(sales: DataFrame) -> DataFrame:
    """Return each known product's count of positive prices (``priced_sales``) and their exact lower ``median_price``.

    The median is computed from a price histogram, so a hot key's prices are never collected in a single task.
    """
    priced_sales = sales.filter(is_known("produit_id") & (col("prix_unitaire") > 0))
    histogram = priced_sales.groupBy("produit_id", "prix_unitaire").count()
    cumulative = add_running_totals(
        histogram, ["prix_unitaire"], {"sales": col("count")}, groups=["produit_id"]
    )
    count_below = col("sales_before")
    total_count = col("sales_total")
    is_median_bin = (count_below * 2 < total_count) & (
        (count_below + col("count")) * 2 >= total_count
    )
    return cumulative.filter(is_median_bin).select(
        "produit_id",
        col("prix_unitaire").alias("median_price"),
        total_count.alias("priced_sales"),
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 5, min_sales: int = 5
) -> DataFrame:
    """Return sales whose price is non-positive or more than ``factor`` times above or below the product's median.

    Only products with at least ``min_sales`` positively priced sales are checked.
    """
    price = col("prix_unitaire")
    median = col("median_price")
    outlier_type = (
        when(price <= 0, "not_positive")
        .when(price * factor < median, "low")
        .when(price > median * factor, "high")
    )
    median_prices = compute_median_prices(sales).filter(
        col("priced_sales") >= min_sales
    )
    return (
        join_lookup(
            sales.filter(is_known("produit_id")),
            median_prices,
            ["produit_id"],
            "inner",
            spread_by="vente_id",
        )
        .select(
            "vente_id",
            "produit_id",
            price,
            median,
            "priced_sales",
            outlier_type.alias("outlier_type"),
        )
        .filter(col("outlier_type").isNotNull())
    )
