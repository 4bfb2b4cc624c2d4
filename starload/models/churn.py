"""Predict churn: the probability that a customer makes no purchase in the next period.

A logistic regression is trained on the last period before the cutoff, with features as of the start of that period
and churn during it as the label. The model then scores the same features computed as of the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    struct,
    when,
)

from starload.functions.keys import is_known
from starload.scratch import materialize


def score_churn(sales: DataFrame, cutoff: date, horizon_days: int = 90) -> DataFrame:
    """Return ``churn_probability`` and the actual ``churned`` label for each customer with sales before ``cutoff``."""
    purchase_days = (
        sales.filter(is_known("client_id")).select("client_id", "date_vente").distinct()
    )
    customers = materialize(
        purchase_days.groupBy("client_id").agg(
            _churn_features_and_label(
                cutoff - timedelta(horizon_days), horizon_days
            ).alias("past"),
            _churn_features_and_label(cutoff, horizon_days).alias("present"),
        )
    )
    training_df, scoring_df = (
        customers.select("client_id", f"{snapshot}.*")
        .filter("visits > 0")
        .withColumn("features", _features(horizon_days))
        for snapshot in ("past", "present")
    )
    training_count, churned_count = training_df.agg(
        count("*"), count_if("churned")
    ).first()
    if 0 < churned_count < training_count:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-4
        )
        scoring_df = regression.fit(
            training_df.withColumn("label", col("churned").cast("double"))
        ).transform(scoring_df)
    else:
        scoring_df = scoring_df.withColumn(
            "prediction", lit((churned_count + 1) / (training_count + 2))
        )
    return scoring_df.select(
        "client_id",
        "recency_days",
        F.round("prediction", 6).alias("churn_probability"),
        "churned",
    )


def _churn_features_and_label(as_of: date, horizon_days: int) -> Column:
    """Aggregate a customer's purchase days into features before ``as_of`` and a churn label for the next period."""
    age_days = datediff(lit(as_of), "date_vente")
    return struct(
        F.min(when(age_days > 0, age_days)).alias("recency_days"),
        F.max(age_days).alias("tenure_days"),
        count_if(age_days > 0).alias("visits"),
        count_if(age_days.between(1, horizon_days)).alias("recent_visits"),
        (count_if(age_days.between(1 - horizon_days, 0)) == 0).alias("churned"),
    )


def _features(horizon_days: int) -> Column:
    """Build log-scaled features: recency, visit rate, recent visits and visits missed at the customer's usual rate."""
    recency = col("recency_days")
    tenure = col("tenure_days")
    visits = col("visits")
    missed_visits = recency * visits / (tenure - recency + horizon_days)
    visit_rate = visits / (tenure + horizon_days)
    return array_to_vector(
        array(
            log1p(recency),
            log(visit_rate),
            log1p("recent_visits"),
            log1p(missed_visits),
        )
    )
