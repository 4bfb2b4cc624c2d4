"""Retry the customer load when the source service cannot be read in full."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starload.functions.dates import timestamp_literal
from starload.plans.nightly import load_customers
from starload.plans.refresh import RUN_MARKER, load_metrics, logged_step
from starload.warehouse.loading import LoadReport, SourceError, raise_if_incomplete
from starload.warehouse.table import Table


@dataclass(frozen=True)
class RetryPolicy:
    retries: int = 3
    pause: timedelta = timedelta(minutes=2)
    wait: Callable[[float], object] = time.sleep


@dataclass(frozen=True)
class Attempt:
    """A single load attempt, numbered from 1, with a snapshot of the ``table`` after it ran."""

    number: int
    load_time: datetime
    report: LoadReport
    table: DataFrame

    def summary(self) -> DataFrame:
        """Return one row with the attempt's reported counts and the row counts measured on the written table."""
        reported_counts = {
            "listings_failed": self.report.failures.count,
            "batches_refused": self.report.refused_batches,
            "rows_sent": self.report.rows_loaded,
        }
        return self.table.agg(
            lit(self.number).alias("attempt"),
            timestamp_literal(self.load_time).alias("load_time"),
            lit(not self.report.failures.count).alias("succeeded"),
            *(
                lit(count).cast("bigint").alias(name)
                for name, count in reported_counts.items()
            ),
            F.count("*").alias("table_rows"),
            *(
                count.alias(name)
                for name, count in load_metrics(self.load_time).items()
            ),
        )


def load_customers_with_retries(
    fetch_responses: Callable[[int], DataFrame],
    target: Table,
    run_id: str | None,
    load_time: datetime,
    date_formats: Sequence[str] = (),
    policy: RetryPolicy = RetryPolicy(),
) -> list[Attempt]:
    """Fetch and load customer responses, retrying until an attempt has no failed listings.

    A failed attempt still loads its complete listings, and a rejected batch does not trigger a retry. ``run_id`` is
    recorded only on success, after which rerunning it is a no-op. Raises :class:`SourceError` if the final attempt
    fails.
    """
    attempts = []
    markers = {RUN_MARKER: run_id} if run_id else {}
    if run_id and target.marks().get(RUN_MARKER) == run_id:
        return attempts
    for retry in range(policy.retries + 1):
        attempt_time = load_time + retry * policy.pause
        try:
            with logged_step("customers", attempt_time):
                report = load_customers(
                    fetch_responses(retry + 1),
                    target,
                    attempt_time,
                    markers,
                    date_formats,
                )
                attempts.append(Attempt(retry + 1, attempt_time, report, target.read()))
                if report.failures.count:
                    raise_if_incomplete([report])
            break
        except SourceError:
            if retry == policy.retries:
                raise
            policy.wait(policy.pause.total_seconds())
    return attempts
