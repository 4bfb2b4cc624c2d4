"""The end-to-end nightly refresh: three loads followed by the quality checks.

Each load commits the run ID together with its rows, so a run restarted with the same ID can determine from the
tables alone which loads to skip.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from starload.functions.aggregates import money_total
from starload.functions.dates import timestamp_literal
from starload.operators.unions import union_all
from starload.plans.nightly import load_customers, load_products, load_sales
from starload.quality.gate import check_table, assert_checks_passed
from starload.schemas import DIM_PRODUCTS, FACT_SALES
from starload.sources.sales_csv import SalesFile
from starload.warehouse.loading import LoadReport, raise_if_incomplete
from starload.warehouse.spec import LOADED_AT, MODIFIED_AT
from starload.warehouse.star import Warehouse
from starload.warehouse.table import Table

logger = logging.getLogger(__name__)

RUN_MARKER = "run"
MONEY_COLUMNS = {FACT_SALES.name: "montant_total", DIM_PRODUCTS.name: "valeur_stock"}


@dataclass(frozen=True)
class Sources:
    """Lazy readers for each source. Each is called only if its load runs, so a restart skips sources already loaded."""

    sales_file: Callable[[], SalesFile]
    customer_responses: Callable[[], DataFrame]
    products_and_stocks: Callable[[], tuple[DataFrame, DataFrame]]
    signup_date_formats: Sequence[str] = ()


@dataclass(frozen=True)
class RefreshResult:
    """The ``reports`` of the loads that ran and the quality ``checks`` on the resulting tables."""

    reports: list[LoadReport]
    checks: DataFrame

    def require_success(self) -> None:
        """Raise a single error listing any failed checks or, if all passed, any incomplete loads."""
        assert_checks_passed(self.checks)
        raise_if_incomplete(self.reports)


def load_warehouse(
    spark: SparkSession,
    sources: Sources,
    warehouse: Warehouse,
    load_time: datetime,
    run_id: str | None = None,
    parallel: bool = True,
) -> list[LoadReport]:
    """Run the loads that ``run_id`` has not committed yet, or all three if no run ID is given.

    A rejected batch does not stop the run. If a load fails, loads already running finish before its error is raised.
    """
    markers = {RUN_MARKER: run_id} if run_id else {}
    loaders = {
        "sales": lambda: load_sales(
            sources.sales_file(), warehouse.sales, load_time, markers
        ),
        "customers": lambda: load_customers(
            sources.customer_responses(),
            warehouse.customers,
            load_time,
            markers,
            sources.signup_date_formats,
        ),
        "products": lambda: load_products(
            *sources.products_and_stocks(), warehouse.products, load_time, markers
        ),
    }

    def run_load(job: str, table: Table) -> LoadReport | None:
        with logged_step(job, load_time):
            if run_id and table.marks().get(RUN_MARKER) == run_id:
                logger.info("%s: already committed by run %s", job, run_id)
                return None
            return loaders[job]()

    if parallel:
        with ThreadPoolExecutor(len(loaders)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(run_load), *job)
                for job in warehouse._asdict().items()
            ]
        reports = [future.result() for future in futures]
    else:
        reports = [run_load(*job) for job in warehouse._asdict().items()]
    return [report for report in reports if report]


def load_metrics(load_time: datetime) -> dict[str, Column]:
    """Build aggregates that count the rows written and the rows inserted by the load at ``load_time``."""
    load_timestamp = timestamp_literal(load_time)
    return {
        "rows_written": count_if(col(MODIFIED_AT) == load_timestamp),
        "rows_inserted": count_if(col(LOADED_AT) == load_timestamp),
    }


def check_refresh(warehouse: Warehouse, load_time: datetime) -> DataFrame:
    """Return the quality check results and :func:`load_metrics` for each committed table."""
    return union_all(
        check_table(table.spec, table.read(), **load_metrics(load_time))
        for table in warehouse
    )


def refresh(
    spark: SparkSession,
    sources: Sources,
    warehouse: Warehouse,
    load_time: datetime,
    run_id: str | None = None,
) -> RefreshResult:
    """Load the warehouse, then run the quality checks. A failed check does not roll back any load."""
    reports = load_warehouse(spark, sources, warehouse, load_time, run_id)
    return RefreshResult(reports, check_refresh(warehouse, load_time))


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute per-table totals for reconciling a load: row count, key range, null count and monetary total."""

    def compute_table_totals(table: Table) -> DataFrame:
        spec = table.spec
        null_count: Column = sum(count("*") - count(name) for name in spec.stored_types)
        return table.read().agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(spec.key.name).alias("min_key"),
            F.max(spec.key.name).alias("max_key"),
            null_count.alias("null_cells"),
            money_total(MONEY_COLUMNS.get(spec.name, lit(0))).alias("money_total"),
        )

    return union_all(map(compute_table_totals, warehouse))


@contextmanager
def logged_step(job: str, load_time: datetime) -> Iterator[None]:
    """Log any exception from the enclosed step with its job and load time, then re-raise it."""
    try:
        yield
    except Exception as error:
        logger.error(
            "job %s failed at load time %s: %s: %s",
            job,
            load_time,
            type(error).__name__,
            error,
        )
        raise
