"""Customer RFM (recency, frequency, monetary) analysis and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    when,
)

from starload.functions.aggregates import money_total
from starload.functions.dates import month_number, month_of
from starload.functions.keys import is_known
from starload.functions.money import MONEY_TYPE
from starload.operators.running import add_running_totals
from starload.scratch import materialize


def compute_rfm_metrics(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each known customer's days since last sale, distinct purchase days and total spend before ``as_of``."""
    return (
        sales.filter(is_known("client_id") & (col("date_vente") < as_of))
        .groupBy("client_id")
        .agg(
            datediff(lit(as_of), F.max("date_vente")).alias("recency_days"),
            count_distinct("date_vente").alias("frequency"),
            money_total("montant_total").alias("monetary"),
        )
    )


def compute_rfm_scores(
    sales: DataFrame, as_of: date, num_quantiles: int = 5
) -> DataFrame:
    """Assign each customer RFM quantile scores based on the exact fraction of customers ranked strictly lower.

    Only the lower bound of each quantile is collected to the driver, at most ``num_quantiles`` per metric. Scoring is
    then a threshold comparison, regardless of how many customers are tied on a value.
    """
    rfm_metrics = materialize(compute_rfm_metrics(sales, as_of))
    rank_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    histogram = (
        rfm_metrics.select(
            *(expr.cast(MONEY_TYPE).alias(name) for name, expr in rank_exprs.items())
        )
        .unpivot([], list(rank_exprs), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    cumulative = add_running_totals(
        histogram, ["merit"], {"customers": col("count")}, groups=["measure"]
    )
    quantile = F.expr(
        f"1 + customers_before * {num_quantiles} DIV customers_total"
    ).alias("grade")
    thresholds = (
        cumulative.groupBy("measure", quantile)
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def score(metric: str) -> Column:
        candidate_scores = (
            when(rank_exprs[metric] >= row.merit, row.grade)
            for row in thresholds
            if row.measure == metric
        )
        return array_max(array(lit(1), *candidate_scores))

    return rfm_metrics.withColumns({metric: score(metric) for metric in rank_exprs})


def compute_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute buyer count, retention rate and revenue by sign-up month and months since sign-up."""
    cohort_members = customers.filter(
        is_known("client_id") & col("date_inscription").isNotNull()
    ).select("client_id", month_of("date_inscription").alias("cohort_month"))
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    activity = (
        sales.filter(is_known("client_id"))
        .groupBy("client_id", month_number("date_vente").alias("sale_month"))
        .agg(money_total("montant_total").alias("revenue"))
        .join(cohort_members, "client_id")
        .withColumn("months_since", col("sale_month") - month_number("cohort_month"))
        .filter(col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("buyers"), money_total("revenue").alias("revenue"))
    )
    retention = (col("buyers") / col("cohort_size")).alias("retention")
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "buyers", retention, "revenue"
    )
