"""Recovery drill that injects a failure between a write and its commit, to test restarting a refresh."""

from __future__ import annotations

import logging
from contextlib import suppress
from datetime import datetime
from typing import NoReturn

from pyspark.sql import SparkSession

from starload.plans.refresh import Sources, load_warehouse
from starload.warehouse.folder import VersionedFolder
from starload.warehouse.star import open_parquet_warehouse

logger = logging.getLogger(__name__)


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a failure during a recovery drill."""


class _FailBeforeCommit(VersionedFolder):
    def publish(self, *_: object) -> NoReturn:
        raise InjectedFailure(
            f"stopped on purpose after writing to {self.path}, before the commit"
        )


def run_until_customer_write(
    spark: SparkSession,
    sources: Sources,
    warehouse_path: str,
    load_time: datetime,
    run_id: str,
) -> None:
    """Load an existing warehouse and abort just before the customer commit.

    This leaves sales committed, customer files written but uncommitted, and products untouched.
    """
    warehouse = open_parquet_warehouse(spark, warehouse_path)
    customer_folder = warehouse.customers.folder
    version_before = customer_folder.current()
    warehouse.customers.folder = _FailBeforeCommit(spark, customer_folder.path)
    with suppress(InjectedFailure):
        load_warehouse(spark, sources, warehouse, load_time, run_id, parallel=False)
    if customer_folder.current() != version_before:
        raise RuntimeError(
            "Readers can see the customer write that was never committed"
        )
    logger.info(
        "drill: readers still see the old customers; abandoned: %s",
        customer_folder.unused_folders(),
    )
