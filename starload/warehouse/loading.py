"""Validated loads: check constraints, add audit timestamps, upsert, and report.

Rows are staged before validation, so the source is read once and the validation and the write see the same rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starload.findings import Findings, write_findings
from starload.functions.dates import timestamp_literal
from starload.operators.dedup import keep_last
from starload.operators.upsert import merge_batches
from starload.scratch import staged
from starload.warehouse.folder import VersionProperties
from starload.warehouse.limits import (
    count_duplicate_keys,
    refused_batches,
    violation_counts,
    exclude_batches,
)
from starload.warehouse.spec import AUDIT_COLUMNS, LOADED_AT, TableSpec
from starload.warehouse.table import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load. ``violations`` counts invalid rows by column.

    For a multi-batch load, ``refusals`` lists each rejected batch. ``failures`` lists the parts of the source that
    could not be read.
    """

    table: str
    rows_sent: int
    rows_loaded: int
    refused_batches: int
    violations: Mapping[str, int]
    refusals: Findings = Findings()
    failures: Findings = Findings()

    def log(self) -> None:
        logger.info(
            "%s: %d rows sent, %d accepted",
            self.table,
            self.rows_sent,
            self.rows_loaded,
        )
        if self.refused_batches:
            location = f", listed in {self.refusals.path}" if self.refusals.path else ""
            logger.warning(
                "%s: refused %d batch(es)%s: %s",
                self.table,
                self.refused_batches,
                location,
                self.violations,
            )


class IncompleteLoadError(ValueError):
    """Some of the source data was not loaded."""


class BatchRejectedError(IncompleteLoadError):
    """Batches were rejected because they are missing a column or violate the table's constraints."""


class SourceError(IncompleteLoadError):
    """A source could not be read in full, so the load should be retried."""


def raise_if_incomplete(reports: Iterable[LoadReport]) -> None:
    """Raise a single error listing every load that had source read failures or rejected batches."""
    failures, rejections = [], []
    for report in reports:
        if report.failures.count:
            failures.append(
                f"{report.table}: {report.failures.count} listing(s) failed, see {report.failures.path}"
            )
        if report.refused_batches:
            rejections.append(
                f"batches were refused by {report.table} {dict(report.violations)}"
            )
    if failures or rejections:
        raise (SourceError if failures else BatchRejectedError)(
            "; ".join(failures + rejections)
        )


def add_audit_columns(df: DataFrame, load_time: datetime | Column) -> DataFrame:
    """Set both audit columns to ``load_time``, as for newly inserted rows."""
    timestamp = (
        timestamp_literal(load_time) if isinstance(load_time, datetime) else load_time
    )
    return df.withColumns(dict.fromkeys(AUDIT_COLUMNS, timestamp))


def load_batch(
    table: Table,
    df: DataFrame,
    load_time: datetime,
    *,
    order: str | None = None,
    keys_are_unique: bool = False,
    marks: VersionProperties | None = None,
) -> LoadReport:
    """Upsert one batch, creating the table if needed. If any row violates a constraint, nothing is loaded.

    With an ``order`` column, rows are deduplicated by keeping the last one per key. Without one, a duplicate key
    rejects the batch; a caller that has already deduplicated can skip that check with ``keys_are_unique``.
    """
    spec = table.spec
    table.create()
    with _stage_and_validate(spec.complete(df), spec) as (
        staged_df,
        row_count,
        violations,
    ):
        if not (order or keys_are_unique) and (
            duplicate_count := count_duplicate_keys(staged_df, spec)
        ):
            violations[f"repeated {spec.key.name}"] = duplicate_count
        if not violations:
            table.upsert(
                add_audit_columns(
                    (
                        keep_last(staged_df, [spec.key.name], order)
                        if order
                        else staged_df
                    ),
                    load_time,
                ),
                marks,
            )
    report = LoadReport(
        spec.name,
        row_count,
        0 if violations else row_count,
        int(bool(violations)),
        violations,
    )
    report.log()
    return report


def load_batches(
    table: Table,
    df: DataFrame,
    batch: str,
    load_time: datetime | Column,
    *,
    marks: VersionProperties | None = None,
) -> LoadReport:
    """Upsert multiple batches in one commit, equivalent to loading them sequentially in ascending ``batch`` order.

    Keys must be unique within each batch. A batch that violates a constraint is rejected without affecting the others.
    """
    spec = table.spec
    table.create()
    with accepted_batches(spec.complete(df), spec, batch) as (accepted_df, report):
        table.upsert(merge_batches_by_key(accepted_df, spec, batch, load_time), marks)
    return report


def merge_batches_by_key(
    accepted_df: DataFrame, spec: TableSpec, batch: str, load_time: datetime | Column
) -> DataFrame:
    """Return each key's row from its latest batch, taking the first load time from its earliest batch."""
    return merge_batches(
        add_audit_columns(accepted_df, load_time),
        spec.key.name,
        batch,
        earliest=[LOADED_AT],
    )


@contextmanager
def accepted_batches(
    df: DataFrame, spec: TableSpec, batch: str
) -> Iterator[tuple[DataFrame, LoadReport]]:
    """Yield the rows of the valid batches, readable inside the ``with`` block, and a report covering all batches.

    The report is logged once the block has succeeded.
    """
    with _stage_and_validate(df, spec) as (staged_df, row_count, violations):
        accepted_df, rows_loaded, rejections = staged_df, row_count, Findings()
        if violations:
            rejected_df = refused_batches(staged_df, spec, batch)
            rejected_metrics = Observation()
            observed_df = rejected_df.observe(
                rejected_metrics, F.sum("rows_checked").alias("rows")
            )
            rejections = write_findings(observed_df, f"refused-{spec.name}")
            findings_df = df.sparkSession.read.schema(rejected_df.schema).parquet(
                rejections.path
            )
            accepted_df, rows_loaded = (
                exclude_batches(staged_df, findings_df, spec, batch),
                row_count - rejected_metrics.get["rows"],
            )
        report = LoadReport(
            spec.name, row_count, rows_loaded, rejections.count, violations, rejections
        )
        yield accepted_df, report
    report.log()


@contextmanager
def _stage_and_validate(
    df: DataFrame, spec: TableSpec
) -> Iterator[tuple[DataFrame, int, dict[str, int]]]:
    """Stage ``df``, counting its rows and per-column violations in the same pass."""
    observation = Observation()
    with staged(df.observe(observation, *violation_counts(df, spec))) as staged_df:
        counts = observation.get
        yield staged_df, counts["rows_checked"], {
            name: counts[name] for name in spec.types if counts[name]
        }
