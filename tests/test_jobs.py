"""Tests for nightly loads, full refresh and restart, backfill and export, using synthetic data."""

import logging
from dataclasses import replace
from datetime import date

import pytest
from starload.plans.export import export_star
from starload.plans.refresh import Sources, compute_control_totals, refresh
from starload.plans.retries import RetryPolicy, load_customers_with_retries
from starload.quality.gate import QualityError
from starload.streaming.sql import INCREMENTAL_CUSTOMER_LOAD
from starload.warehouse.loading import SourceError
from starload.warehouse.star import open_parquet_warehouse
from tests.support.crashes import crash_at_commit
from tests.support.results import collect_tuples, values
from tests.support.rows import nightly_delivery_time, make_page_body, sales_file, table

SOURCES = Sources(
    sales_file=lambda: sales_file("1,2026-03-01,1,1,2,4.50,site"),
    customer_responses=lambda: table(
        "api_reponses", {"corps": make_page_body({"id": 1, "nom": "A"})}
    ),
    products_and_stocks=lambda: (table("produits", {}), table("stocks", {})),
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return open_parquet_warehouse(spark, str(tmp_path))


def test_customer_run_is_recorded_only_after_complete_extraction(warehouse, caplog):
    retry_delays = []
    error_responses_df = table("api_reponses", {"statut_http": 503})

    def run_load(source):
        policy = RetryPolicy(retries=1, wait=retry_delays.append)
        return load_customers_with_retries(
            source,
            warehouse.customers,
            "tonight",
            nightly_delivery_time(1),
            policy=policy,
        )

    with pytest.raises(SourceError):
        run_load(lambda attempt: error_responses_df)
    assert (
        retry_delays,
        warehouse.customers.marks(),
        caplog.text.count("job customers failed"),
    ) == ([120], {}, 2)
    assert len(run_load(lambda attempt: SOURCES.customer_responses())) == 1
    assert run_load(pytest.fail) == []


class TestRefresh:
    def test_rejected_load_does_not_block_others_and_quality_gate_reports_all_failures(
        self, spark, warehouse
    ):
        invalid_product_tables = table("produits", {"nom": None}), table("stocks")
        sources = replace(
            SOURCES,
            sales_file=sales_file,
            products_and_stocks=lambda: invalid_product_tables,
        )
        result = refresh(spark, sources, warehouse, nightly_delivery_time(1))
        with pytest.raises(
            QualityError,
            match="2 quality check.*dim_produits is empty; fact_ventes is empty",
        ):
            result.require_success()
        assert collect_tuples(
            compute_control_totals(warehouse), "table_name", "row_count", "max_key"
        ) == [
            ("dim_clients", 1, 1),
            ("dim_produits", 0, None),
            ("fact_ventes", 0, None),
        ]

    def test_restart_reruns_only_uncommitted_loads(
        self, spark, warehouse, tmp_path, caplog
    ):
        with crash_at_commit("dim_clients"):
            refresh(
                spark, SOURCES, warehouse, nightly_delivery_time(1), run_id="tonight"
            )
        assert (
            f"job customers failed at load time {nightly_delivery_time(1)}: OSError: planned crash"
            in caplog.text
        )
        assert warehouse.customers.read().isEmpty()

        reopened_warehouse = open_parquet_warehouse(spark, str(tmp_path))
        customer_only_sources = replace(
            SOURCES, sales_file=pytest.fail, products_and_stocks=pytest.fail
        )
        refresh(
            spark,
            customer_only_sources,
            reopened_warehouse,
            nightly_delivery_time(2),
            run_id="tonight",
        ).require_success()
        assert collect_tuples(reopened_warehouse.rows_by_audit_times()) == [
            ("dim_clients", nightly_delivery_time(2), nightly_delivery_time(2), 1),
            ("dim_produits", nightly_delivery_time(1), nightly_delivery_time(1), 1),
            ("fact_ventes", nightly_delivery_time(1), nightly_delivery_time(1), 1),
        ]


def test_export_overwrites_on_rerun_and_partitions_by_month(spark, tmp_path):
    dimensions = table("dim_clients"), table("dim_produits")
    export_star(
        table("fact_ventes", {"date_vente": date(2025, 5, 9)}),
        *dimensions,
        str(tmp_path),
    )
    exported_df = export_star(
        table("fact_ventes", {}, {"date_vente": None}), *dimensions, str(tmp_path)
    )
    assert values(exported_df, "sale_month") == [None, date(2026, 2, 1)]
    assert any("/sale_month=2026-02-01/" in path for path in exported_df.inputFiles())
    assert collect_tuples(
        spark.read.parquet(str(tmp_path)), *exported_df.columns
    ) == collect_tuples(exported_df)
