"""Predict product categories with naive Bayes over name tokens, supplier and price band.

The model is a table of counts. Subtracting a product's own contribution gives exactly the model fitted on all other
products, so a single fit yields a leave-one-out prediction for every labelled product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    desc,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    when,
)

from starload.functions.aggregates import total
from starload.operators.joins import join_lookup, broadcast_if_small

SMOOTHING = 5.0
ANY_PRODUCT = "any"


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return each product's ``predicted_categorie`` and ``confidence``, or nulls if no other product is labelled."""
    features = _features(products)
    label = col("categorie").alias("label")
    label_counts = (
        products.dropna(subset="categorie")
        .groupBy(label)
        .agg(count("*").alias("label_size"))
    )
    labels = broadcast_if_small(label_counts)
    labelled_count = labels.agg(total("label_size")).first()[0]

    feature_counts = (
        features.dropna(subset="categorie")
        .filter(col("feature") != ANY_PRODUCT)
        .groupBy("feature", label)
        .count()
    )
    # Among labels sharing no feature with a product, only the most frequent can win, or the second after leave-one-out.
    top_labels = labels.orderBy(desc("label_size"), "label").limit(2)
    model = feature_counts.join(labels, "label").unionByName(
        top_labels.withColumns({"feature": lit(ANY_PRODUCT), "count": lit(0)})
    )

    own_contribution = col("categorie").eqNullSafe(col("label")).cast("int")
    prior = try_divide(
        col("label_size") - own_contribution,
        labelled_count - col("categorie").isNotNull().cast("int"),
    )
    support = greatest(col("count") - own_contribution, lit(0))
    candidates = (
        join_lookup(features, model, ["feature"], "inner", spread_by="produit_id")
        .filter(col("label_size") > own_contribution)
        .groupBy("produit_id", "label")
        .agg(
            F.max(prior).alias("prior"),
            F.sum(log1p(support / (prior * SMOOTHING))).alias("evidence"),
        )
    )
    return products.select("produit_id", "categorie").join(
        _select_best_label(candidates), "produit_id", "left"
    )


def _features(products: DataFrame) -> DataFrame:
    tokens = regexp_extract_all(
        lower(coalesce("nom", lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    price_band = floor(log2(greatest("prix_catalogue", lit(0)) + 1) * 2)
    attribute_features = array(
        lit(ANY_PRODUCT),
        concat(lit("supplier:"), "fournisseur"),
        when(col("prix_catalogue").isNotNull(), concat(lit("price:"), price_band)),
    )
    name_features = transform(tokens, lambda token: concat(lit("word:"), token))
    exploded = products.select(
        "produit_id",
        "categorie",
        explode(array_union(name_features, attribute_features)).alias("feature"),
    )
    return exploded.dropna(subset="feature")


def _select_best_label(candidates: DataFrame) -> DataFrame:
    """Return each product's best label and its posterior. The normaliser includes non-candidate labels' priors."""
    max_evidence = col("strongest")
    non_candidate_mass = greatest(1 - F.sum("prior"), lit(0.0)) * exp(
        -F.max(max_evidence)
    )
    return (
        candidates.withColumn(
            "strongest", F.max("evidence").over(Window.partitionBy("produit_id"))
        )
        .withColumn("belief", col("prior") * exp(col("evidence") - max_evidence))
        .groupBy("produit_id")
        .agg(
            min_by("label", struct(-F.round("belief", 12), "label")).alias(
                "predicted_categorie"
            ),
            F.round(F.max("belief") / (F.sum("belief") + non_candidate_mass), 6).alias(
                "confidence"
            ),
        )
    )
