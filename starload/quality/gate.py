"""Post-load quality gate: tables must not be empty, and required columns must not contain nulls."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from starload.warehouse.spec import TableSpec

logger = logging.getLogger(__name__)

NOT_EMPTY = "not_empty"
NOT_NULL = "not_null"


class QualityError(ValueError):
    """Raised when one or more quality checks fail. The message lists every failure."""


def check_table(spec: TableSpec, rows: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Evaluate all checks in a single scan and return one row per check, with ``extra_aggs`` repeated on each row."""

    def build_check(name: str, column: str, observed: Column, passed: Column) -> Column:
        labels = lit(name).alias("check_name"), lit(column).alias("column_name")
        return struct(*labels, observed.alias("observed"), passed.alias("passed"))

    row_count = count("*")
    null_counts = {
        field.name: row_count - count(field.name)
        for field in spec.attributes
        if field.required
    }
    checks = [
        build_check(NOT_EMPTY, "*", row_count, row_count > 0),
        *(build_check(NOT_NULL, name, n, n == 0) for name, n in null_counts.items()),
    ]
    metrics = rows.agg(
        array(*checks).alias("checks"),
        *(value.alias(name) for name, value in extra_aggs.items()),
    )
    return metrics.select(
        lit(spec.name).alias("table_name"), inline("checks"), *extra_aggs
    )


def collect_failed_checks(checks: DataFrame) -> list[str]:
    """Run the checks, log each failure and return their descriptions."""
    failures = sorted(
        (
            f"{row.table_name} is empty"
            if row.check_name == NOT_EMPTY
            else f"{row.table_name}.{row.column_name} holds {row.observed} null(s)"
        )
        for row in checks.filter(~col("passed")).collect()
    )
    for failure in failures:
        logger.warning("quality check failed: %s", failure)
    return failures


def assert_checks_passed(checks: DataFrame) -> None:
    """Run all checks, then raise a single :class:`QualityError` if any failed."""
    if failures := collect_failed_checks(checks):
        raise QualityError(
            f"{len(failures)} quality check(s) failed: {'; '.join(failures)}"
        )
    logger.info("all quality checks passed")
