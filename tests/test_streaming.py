"""Tests that streaming jobs reach the same final state regardless of batch boundaries or crash timing."""

import os
from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starload.cleaning.feeds import CUSTOMER_FEED, PRODUCT_FEED, SALES_FEED, Feed
from starload.sources.tables import read_table, read_tables, table_path
from starload.streaming import sql
from starload.streaming.loads import load_deliveries, load_sales_files
from starload.streaming.new_sales import publish_new_sales
from starload.streaming.quality import update_quality_windows
from starload.streaming.revenue import update_daily_revenue
from starload.streaming.stock_alerts import publish_stock_alerts
from starload.warehouse.table import ParquetTable
from tests.support.crashes import crash_at_commit
from tests.support.results import assert_matches_sql, collect_tuples, values
from tests.support.rows import nightly_delivery_time, table, write_table


class StreamingJobs:
    """Test harness that runs the streaming jobs against shared input and output directories."""

    def __init__(self, spark, data_dir: str, base_dir: Path) -> None:
        self.spark, self.data_dir = spark, data_dir
        self.inbox = base_dir / "inbox"
        self.output = str(base_dir / "output")
        self.inbox.mkdir()
        self.locations = spark, str(self.inbox), self.output

    def deliver(self, feed: Feed, after: datetime, until: datetime) -> None:
        time_filters = [("livre_le", ">", after), ("livre_le", "<=", until)]
        arrow_table = pq.read_table(
            table_path(self.data_dir, feed.table), filters=time_filters
        )
        pq.write_to_dataset(
            arrow_table,
            self.inbox / uuid4().hex,
            max_rows_per_file=200,
            row_group_size=200,
        )

    def load(self, feed: Feed):
        seed_path = table_path(self.data_dir, feed.target.name)
        target = ParquetTable(
            self.spark, f"{self.output}/table", feed.target, starting_from=seed_path
        )
        load_deliveries(
            self.spark, feed, str(self.inbox), target, f"{self.output}/checkpoint"
        )
        return target.read()

    def revenue(self, _: Feed):
        return update_daily_revenue(*self.locations)

    def quality(self, _: Feed):
        return update_quality_windows(*self.locations)

    def new_sales(self, _: Feed):
        warehouse_tables = read_tables(
            self.spark, self.data_dir, "fact_ventes", "dim_clients", "dim_produits"
        )
        return publish_new_sales(*self.locations, *warehouse_tables)

    def alerts(self, _: Feed):
        return publish_stock_alerts(
            *self.locations, read_table(self.spark, self.data_dir, "dim_produits")
        )


class StreamingCase(NamedTuple):
    job: Callable
    feed: Feed
    first_commit: str
    statement: str


CASES = {
    "sales": StreamingCase(
        StreamingJobs.load, SALES_FEED, "table", sql.INCREMENTAL_SALES_LOAD
    ),
    "customers": StreamingCase(
        StreamingJobs.load, CUSTOMER_FEED, "table", sql.INCREMENTAL_CUSTOMER_LOAD
    ),
    "products": StreamingCase(
        StreamingJobs.load, PRODUCT_FEED, "table", sql.INCREMENTAL_PRODUCT_LOAD
    ),
    "revenue": StreamingCase(
        StreamingJobs.revenue, SALES_FEED, "totals", sql.STREAM_DAILY_REVENUE
    ),
    "quality": StreamingCase(
        StreamingJobs.quality, SALES_FEED, "windows", sql.STREAM_QUALITY_WINDOWS
    ),
    "new sales": StreamingCase(
        StreamingJobs.new_sales, SALES_FEED, "sales", sql.STREAM_NEW_SALES_ENRICHED
    ),
    "alerts": StreamingCase(
        StreamingJobs.alerts, PRODUCT_FEED, "alerts", sql.STREAM_STOCK_ALERTS
    ),
}


@pytest.fixture
def streams(spark, awkward_dir, tmp_path):
    return StreamingJobs(spark, awkward_dir, tmp_path)


@pytest.mark.parametrize("case", CASES.values(), ids=CASES)
def test_crashes_before_and_after_commit_cause_no_data_loss_or_duplicates(
    streams, case
):
    streams.deliver(case.feed, nightly_delivery_time(0), nightly_delivery_time(1))
    with crash_at_commit(case.first_commit):
        case.job(streams, case.feed)
    case.job(streams, case.feed)

    streams.deliver(case.feed, nightly_delivery_time(1), nightly_delivery_time(5))
    with crash_at_commit(case.first_commit, after=True):
        case.job(streams, case.feed)

    streams.deliver(case.feed, nightly_delivery_time(5), nightly_delivery_time(99))
    assert_matches_sql(case.job(streams, case.feed), case.statement, streams.data_dir)


def test_correction_moves_sale_to_new_group_and_drops_empty_group(streams):
    assert streams.revenue(SALES_FEED).isEmpty()
    for delivery_number, channel in ((1, "site"), (400, "appli")):
        write_table(
            streams.inbox / f"{delivery_number}.parquet",
            "ventes_raw",
            [{"livre_le": nightly_delivery_time(delivery_number), "canal": channel}],
        )
        assert collect_tuples(
            streams.revenue(SALES_FEED), "canal", "sale_count", "revenue"
        ) == [(channel, 1, 9)]


def test_new_sales_job_rereads_fact_table_only_when_its_files_change(
    spark, streams, tmp_path
):
    fact_dir = tmp_path / "fact_ventes.parquet"

    def deliver_and_publish(delivery_number, *sale_ids):
        rows = [
            {"livre_le": nightly_delivery_time(delivery_number), "vente_id": sale_id}
            for sale_id in sale_ids
        ]
        write_table(streams.inbox / f"{delivery_number}.parquet", "ventes_raw", rows)
        warehouse_tables = (
            read_table(spark, str(tmp_path), "fact_ventes"),
            table("dim_clients"),
            table("dim_produits"),
        )
        return values(
            publish_new_sales(*streams.locations, *warehouse_tables), "vente_id"
        )

    write_table(fact_dir / "a.parquet", "fact_ventes", [{"vente_id": 1}])
    assert deliver_and_publish(1, 1, 2) == [2]
    # Deliberately corrupt the file so that any attempt to reread it fails.
    (fact_dir / "a.parquet").write_text("not Parquet")
    assert deliver_and_publish(2, 1, 2, 3) == [2, 3]
    for name, sale_id in (("a", 1), ("b", 4)):
        write_table(
            fact_dir / f"{name}.parquet", "fact_ventes", [{"vente_id": sale_id}]
        )
    assert deliver_and_publish(3, 1, 3, 4, 5) == [2, 3, 5]


def test_out_of_order_delivery_fails_without_overwriting_newer_values(streams):
    write_table(
        streams.inbox / "a.parquet",
        "clients_raw",
        [{"livre_le": nightly_delivery_time(2), "id": "77", "nom": "newer"}],
    )
    streams.load(CUSTOMER_FEED)
    write_table(
        streams.inbox / "b.parquet",
        "clients_raw",
        [{"livre_le": nightly_delivery_time(1), "id": "77", "nom": "older"}],
    )
    with pytest.raises(StreamingQueryException, match="DeliveryOrderError"):
        streams.load(CUSTOMER_FEED)
    customers = ParquetTable(
        streams.spark, f"{streams.output}/table", CUSTOMER_FEED.target
    ).read()
    assert values(customers.filter("client_id = 77"), "nom") == ["newer"]


def test_sales_files_load_exactly_once_and_latest_file_takes_precedence(spark, streams):
    files = {
        "b.csv": [(1, "early"), (2, "first"), (2, "copy")],
        "empty.csv": [],
        "a.csv": [(1, "late")],
    }
    for delivery_number, (name, sales) in enumerate(files.items(), start=1):
        (streams.inbox / name).write_text(
            "".join(
                f"{sale_id},2026-03-01,1,1,1,1,{channel}\n"
                for sale_id, channel in sales
            )
        )
        os.utime(
            streams.inbox / name,
            (nightly_delivery_time(delivery_number).timestamp(),) * 2,
        )
    target = ParquetTable(spark, f"{streams.output}/table", SALES_FEED.target)
    load_args = spark, str(streams.inbox), target, f"{streams.output}/checkpoint"

    with crash_at_commit("table", after=True):
        load_sales_files(*load_args)
    assert [report.rows_loaded for report in load_sales_files(*load_args)] == [1]
    assert collect_tuples(target.read(), "vente_id", "canal") == [
        (1, "late"),
        (2, "first"),
    ]
