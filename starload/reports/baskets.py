"""Market basket analysis. A *basket* is the set of known products that one known customer bought on one day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starload.functions.keys import is_known
from starload.operators.cooccurrence import (
    find_frequent_pairs,
    page_rank,
    count_partners,
)
from starload.operators.joins import join_lookup
from starload.scratch import materialize


def build_basket_memberships(sales: DataFrame) -> DataFrame:
    """Return one row per ``basket`` and ``item``, with the basket's ``size``. A basket's ID is its lowest sale ID."""
    basket_key = ["client_id", "date_vente"]
    eligible_sales = sales.filter(
        col("date_vente").isNotNull() & is_known("client_id") & is_known("produit_id")
    )
    items = eligible_sales.groupBy(*basket_key, col("produit_id").alias("item")).agg(
        F.min("vente_id").alias("first_sale")
    )
    baskets = items.groupBy(*basket_key).agg(
        F.min("first_sale").alias("basket"), count("*").alias("size")
    )
    is_first_item = (col("first_sale") == col("basket")).alias("opens_basket")
    memberships = join_lookup(
        items, baskets, basket_key, spread_by="item", keys_like=eligible_sales
    )
    return materialize(memberships.select("basket", "item", "size", is_first_item))


def compute_product_affinities(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with lift and confidence both ways."""
    memberships = build_basket_memberships(sales)
    basket_count = memberships.filter("opens_basket").count()
    support = memberships.groupBy("item").count()
    frequent_pairs = materialize(
        find_frequent_pairs(memberships, min_baskets).toDF(
            "produit_a", "produit_b", "baskets_both"
        )
    )
    pairs = frequent_pairs
    for side, other_key in (("a", "produit_b"), ("b", "produit_a")):
        counts = support.toDF(f"produit_{side}", f"baskets_{side}")
        pairs = join_lookup(
            pairs,
            counts,
            [f"produit_{side}"],
            spread_by=other_key,
            keys_like=frequent_pairs,
        )
    support_ab = col("baskets_both")
    support_a = col("baskets_a")
    support_b = col("baskets_b")
    lift = (
        support_ab.cast("double")
        * basket_count
        / (support_a.cast("double") * support_b)
    )
    return pairs.withColumns(
        {
            "confidence_ab": support_ab / support_a,
            "confidence_ba": support_ab / support_b,
            "lift": lift,
        }
    )


def compute_product_centrality(
    sales: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's degree and weighted PageRank in the co-purchase graph."""
    memberships = build_basket_memberships(sales)
    centrality = count_partners(memberships).join(
        page_rank(memberships, iterations, damping), "item"
    )
    return centrality.withColumnRenamed("item", "produit_id")
