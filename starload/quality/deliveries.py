"""Per-delivery reject counts, constraint violations, duplicate conflicts and anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bool_or,
    col,
    collect_list,
    count,
    get,
    lit,
    min_by,
    percentile,
    shiftright,
    signum,
    size,
    struct,
    when,
)

from starload.cleaning.faults import FIELD_ERRORS
from starload.cleaning.feeds import Feed
from starload.cleaning.sales import validate_sales
from starload.functions.aggregates import total
from starload.operators.joins import join_lookup
from starload.operators.screening import (
    DEDUP_KEY,
    REJECT_REASON,
    deduplicate_with_counts,
    outcome_counts,
)
from starload.schemas import DELIVERED_AT, LINE_ID, SALE_FIELDS
from starload.warehouse.limits import validate_batches


def count_delivery_outcomes(validated: DataFrame) -> DataFrame:
    """Count the rows read, rejected (by reason) and kept in each delivery of a validated feed."""
    deduplicated = deduplicate_with_counts(
        validated.select(DELIVERED_AT, LINE_ID, DEDUP_KEY, REJECT_REASON),
        LINE_ID,
        [DELIVERED_AT],
    )
    return deduplicated.groupBy(DELIVERED_AT).agg(*outcome_counts(FIELD_ERRORS))


def flag_anomalies(
    outcomes: DataFrame,
    lookback: int = 7,
    volume_tolerance: float = 0.5,
    reject_tolerance: float = 0.1,
) -> DataFrame:
    """Flag row count and reject rate anomalies against the medians of the previous ``lookback`` deliveries.

    Medians keep one anomalous delivery from masking the next. ``outcomes`` has one row per nightly delivery, so an
    unpartitioned window is safe.
    """
    trailing_window = Window.orderBy(DELIVERED_AT).rowsBetween(-lookback, -1)
    rows_read = col("rows_read")
    median_rows = col("usual_rows")
    rows_rejected = col("rows_read") - col("kept")
    reject_ratio = struct(
        rows_rejected.cast("decimal(18,0)").alias("part"),
        rows_read.cast("decimal(18,0)").alias("whole"),
    )
    baselines = {
        "usual_rows": percentile("rows_read", 0.5).over(trailing_window),
        "usual_reject_share": percentile("reject_share", 0.5).over(trailing_window),
        "earlier_shares": collect_list("share").over(trailing_window),
    }
    alerts = {
        "volume_alert": F.abs(rows_read - median_rows) > median_rows * volume_tolerance,
        "reject_alert": _exceeds_median(
            col("share"), col("earlier_shares"), Fraction(str(reject_tolerance))
        ),
    }
    return (
        outcomes.select(
            DELIVERED_AT,
            rows_read,
            (rows_rejected / rows_read).alias("reject_share"),
            reject_ratio.alias("share"),
        )
        .withColumns(baselines)
        .withColumns(alerts)
        .fillna(False, list(alerts))
        .drop("share", "earlier_shares")
    )


def _exceeds_median(ratio: Column, prior_ratios: Column, margin: Fraction) -> Column:
    """Check whether ``ratio`` exceeds the median of ``prior_ratios`` by more than ``margin``.

    Uses exact rational arithmetic because 0.4 - 0.3 exceeds 0.1 in floating point.
    """
    sorted_ratios = array_sort(
        prior_ratios,
        lambda a, b: signum(a.part * b.whole - b.part * a.whole).cast("int"),
    )
    low, high = (
        get(sorted_ratios, shiftright(size(prior_ratios) - offset, 1))
        for offset in (1, 0)
    )
    median_num = low.part * high.whole + high.part * low.whole
    median_den = 2 * low.whole * high.whole
    return (
        ratio.part * median_den - median_num * ratio.whole
    ) * margin.denominator > ratio.whole * median_den * margin.numerator


def report_constraint_violations(
    feed: Feed, deliveries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count cleaned rows that violate the target's constraints per delivery and column, and flag rejected batches."""
    batch_results = validate_batches(
        feed.screen(deliveries),
        feed.target,
        DELIVERED_AT,
        only=col(REJECT_REASON).isNull(),
    )
    by_column = batch_results.unpivot(
        [DELIVERED_AT, "rows_checked", "refused"],
        list(columns),
        "column_name",
        "violations",
    )
    table_name = lit(feed.target.name).alias("table_name")
    return by_column.select(
        table_name, DELIVERED_AT, "column_name", "rows_checked", "violations", "refused"
    )


def find_duplicate_conflicts(deliveries: DataFrame) -> DataFrame:
    """Find sales duplicated within a delivery and count their distinct versions.

    ``sale_lost`` marks sales whose first row is invalid, so that keep-first deduplication discards a later valid row.
    """
    sale_key = [DELIVERED_AT, "vente_id"]
    rows_with_id = deliveries.filter(col("vente_id").isNotNull())
    duplicate_keys = (
        rows_with_id.groupBy(*sale_key)
        .count()
        .filter(col("count") > 1)
        .select(*sale_key)
    )
    versions = (
        join_lookup(rows_with_id, duplicate_keys, sale_key, "semi", spread_by=LINE_ID)
        .groupBy(DELIVERED_AT, *SALE_FIELDS)
        .agg(count("*").alias("copies"), F.min(LINE_ID).alias(LINE_ID))
    )
    is_valid = col(REJECT_REASON).isNull()
    by_sale = validate_sales(versions).groupBy(*sale_key)
    return by_sale.agg(
        F.sum("copies").alias("copies"),
        F.min(LINE_ID).alias(f"first_{LINE_ID}"),
        count("*").alias("versions"),
        total(when(is_valid, col("copies"))).alias("valid_copies"),
        (bool_or(is_valid) & ~min_by(is_valid, LINE_ID)).alias("sale_lost"),
    )
