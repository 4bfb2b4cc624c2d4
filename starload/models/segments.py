"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, greatest, lit, log1p

from starload.reports.customers import compute_rfm_metrics
from starload.scratch import materialize

RFM_FEATURES = ("recency_days", "frequency", "monetary")


def segment_customers(
    sales: DataFrame, as_of: date, segment_count: int = 5, seed: int = 42
) -> DataFrame:
    """Return the RFM metrics and ``segment`` for each customer with purchases.

    The metrics are long-tailed and on different scales, so they are log-transformed and standardised before
    clustering. If all customers have identical features, they form a single segment.
    """
    rfm_metrics = materialize(compute_rfm_metrics(sales, as_of))
    single_segment_df = rfm_metrics.withColumn("segment", lit(0))
    if rfm_metrics.isEmpty():
        return single_segment_df
    log_features = array(*(log1p(greatest(name, lit(0))) for name in RFM_FEATURES))
    features_df = rfm_metrics.withColumn("point", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        features_df
    )
    if scaler.std.numNonzeros() == 0:
        return single_segment_df
    scaled_df = scaler.transform(features_df)
    kmeans_model = KMeans(
        k=segment_count, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(scaled_df)
    return kmeans_model.transform(scaled_df).select(*rfm_metrics.columns, "segment")
