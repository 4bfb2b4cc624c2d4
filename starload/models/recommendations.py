"""Recommend products by popularity within each customer's peer group.

A customer's *signature* is their most frequently purchased product, weighted towards products with enough buyers to
learn from. Customers with the same signature form a peer group. A product's score is the number of peers who bought
it plus its share of all customers, which ranks the products that no peer has bought. Every customer-product pair
therefore has a score, and the exact top N are computed with work linear in the size of the purchase history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    least,
    lit,
    max_by,
    sequence,
    sqrt,
    struct,
    when,
)

from starload.functions.keys import UNKNOWN_KEY, is_known
from starload.operators.dedup import top_per_group
from starload.operators.joins import join_lookup
from starload.operators.running import add_running_totals
from starload.operators.unions import union_all
from starload.scratch import materialize

# Products bought by more than this share of customers are too common to indicate a preference.
STAPLE_SHARE = 1 / 3
GLOBAL_PEER_GROUP = UNKNOWN_KEY
RANKS_PER_ROW = 1_000


def recommend_products(sales: DataFrame, cutoff: date, count: int = 10) -> DataFrame:
    """For each customer with sales before ``cutoff``, return the top ``count`` products they had not bought by then."""
    history = _build_purchase_history(
        sales.filter(
            is_known("client_id")
            & is_known("produit_id")
            & (col("date_vente") < cutoff)
        )
    )
    customers = materialize(_compute_signatures(history))
    rankings = materialize(_rank_products(history, customers))
    candidate_ranks = _compute_rank_limits(customers, rankings, count)
    candidates = join_lookup(
        candidate_ranks, rankings, ["signature", "rank"], "inner", spread_by="client_id"
    )
    unpurchased_candidates = (
        union_all([candidates, history])
        .groupBy("client_id", "produit_id")
        .agg(F.max("score").alias("score"), F.count("purchases").alias("bought"))
        .filter(col("bought") == 0)
    )
    recommendations = top_per_group(
        unpurchased_candidates, ["client_id"], [desc("score"), "produit_id"], count
    )
    return recommendations.select("client_id", "place", "produit_id", "score")


def _build_purchase_history(sales: DataFrame) -> DataFrame:
    """Count ``purchases`` per customer and product, and add the product's ``reach`` (share of customers, below 1)."""
    purchases = materialize(
        sales.groupBy("client_id", "produit_id").agg(F.count("*").alias("purchases"))
    )
    customer_count = purchases.select("client_id").distinct().count()
    product_reach = purchases.groupBy("produit_id").agg(
        (F.count("*") / (customer_count + 1)).alias("reach")
    )
    return materialize(
        join_lookup(purchases, product_reach, ["produit_id"], spread_by="client_id")
    )


def _compute_signatures(history: DataFrame) -> DataFrame:
    affinity = when(
        col("reach") <= STAPLE_SHARE, col("purchases") * sqrt("reach")
    ).otherwise(0)
    signature = max_by("produit_id", struct(affinity, "produit_id"))
    return history.groupBy("client_id").agg(
        signature.alias("signature"), F.count("*").alias("products_bought")
    )


def _rank_products(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank each peer group's purchased products by score, with an overall ranking under ``GLOBAL_PEER_GROUP``."""
    peer_scores = (
        join_lookup(history, customers, ["client_id"], spread_by="produit_id")
        .groupBy("signature", "produit_id")
        .agg((F.count("*") + F.max("reach")).alias("score"))
    )
    global_scores = (
        history.groupBy("produit_id")
        .agg(F.max("reach").alias("score"))
        .withColumn("signature", lit(GLOBAL_PEER_GROUP))
    )
    scores = peer_scores.unionByName(global_scores)
    order_by = [desc("score"), "produit_id"]
    ranked = add_running_totals(
        scores, order_by, {"products": lit(1)}, groups=["signature"]
    )
    rank = (col("products_before") + 1).alias("rank")
    ranking_length = col("products_total").alias("length")
    return ranked.select("signature", rank, ranking_length, "produit_id", "score")


def _compute_rank_limits(
    customers: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Generate enough candidate ranks per customer to include ``count`` products they have not purchased.

    If the peer group's ranking is too short, the same number of ranks is also read from the global ranking.
    """
    ranking_lengths = rankings.filter(col("rank") == 1).select("signature", "length")
    max_rank = col("products_bought") + count
    start_rank = col("start")
    peer_groups = when(
        col("length") < max_rank, array("signature", lit(GLOBAL_PEER_GROUP))
    ).otherwise(array("signature"))
    return (
        join_lookup(customers, ranking_lengths, ["signature"], spread_by="client_id")
        .withColumn("signature", explode(peer_groups))
        .withColumn("start", explode(sequence(lit(1), max_rank, lit(RANKS_PER_ROW))))
        .withColumn(
            "rank",
            explode(
                sequence(start_rank, least(max_rank, start_rank + RANKS_PER_ROW - 1))
            ),
        )
        .select("client_id", "signature", "rank")
    )
