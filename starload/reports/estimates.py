"""Approximate reports built on sketches and samples, which shuffle a fixed amount per group regardless of its size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    xxhash64,
)

from starload.functions.dates import month_of
from starload.functions.keys import is_known
from starload.operators.dedup import top_per_group
from starload.operators.joins import null_safe_left_join

STRATUM_COLUMNS = ["sale_month", "canal"]
GRAINS = ["month_channel", "month", "channel", "all"]
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _with_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn("sale_month", month_of("date_vente"))


def estimate_distinct_buyers(sales: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimate distinct buyers by month and channel, with subtotals. The default standard error is below 1%.

    Each sale updates one HyperLogLog sketch. Subtotals merge the sketches instead of rescanning the sales.
    """
    sketches = (
        _with_month(sales.filter(col("date_vente").isNotNull() & is_known("client_id")))
        .groupBy(*STRATUM_COLUMNS)
        .agg(
            count("*").alias("sale_count"),
            hll_sketch_agg("client_id", log2_buckets).alias("sketch"),
        )
    )
    return (
        sketches.cube(*STRATUM_COLUMNS)
        .agg(
            get(lit(GRAINS), grouping_id().cast("int")).alias("grain"),
            F.sum("sale_count").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
        .select("grain", *STRATUM_COLUMNS, "sale_count", "buyers")
    )


def estimate_amount_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 sale amounts by month and channel, with a relative rank error of ``1 / accuracy``."""
    quantiles = percentile_approx("montant_total", list(QUANTILES.values()), accuracy)
    return (
        _with_month(sales.dropna(subset=["date_vente", "montant_total"]))
        .groupBy(*STRATUM_COLUMNS)
        .agg(
            count("*").alias("sale_count"),
            F.min("montant_total").alias("min_amount"),
            F.max("montant_total").alias("max_amount"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_hot_keys(
    df: DataFrame, group_col: str, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the frequent values (heavy hitters) of each column within each group.

    Returns every non-null value found in at least ``min_share`` of the rows, and none found in less than half of
    that. A frequent-items sketch tracking 20 / ``min_share`` values has an error below a quarter of ``min_share``,
    so a threshold of three quarters of ``min_share`` satisfies both guarantees.
    """
    max_tracked = math.ceil(20 / min_share)
    unpivoted = df.unpivot(group_col, list(columns), "column_name", "value")
    frequent_items = unpivoted.groupBy(group_col, "column_name").agg(
        count("*").alias("rows_read"),
        expr(f"approx_top_k(value, {max_tracked // 10}, {max_tracked})").alias(
            "frequent"
        ),
    )
    return (
        frequent_items.select(
            group_col,
            "column_name",
            inline("frequent").alias("key_value", "estimated_rows"),
            "rows_read",
        )
        .filter(col("key_value").isNotNull())
        .filter(col("estimated_rows") >= col("rows_read") * (0.75 * min_share))
    )


def stratified_sample(
    sales: DataFrame, per_stratum: int = 25, seed: int = 42
) -> DataFrame:
    """Sample uniformly within each month and channel, with weights that sum to the table's row count.

    Rows are selected by a hash of the sale ID, so the sample is independent of row order, partitioning and retries.
    """
    sales_with_month = _with_month(sales)
    sampled = top_per_group(
        sales_with_month,
        STRATUM_COLUMNS,
        [xxhash64(lit(seed), "vente_id"), "vente_id"],
        per_stratum,
    )
    stratum_sizes = sales_with_month.groupBy(*STRATUM_COLUMNS).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return null_safe_left_join(sampled, stratum_sizes, STRATUM_COLUMNS).select(
        "vente_id",
        *STRATUM_COLUMNS,
        "montant_total",
        "stratum_size",
        weight.alias("weight"),
    )
