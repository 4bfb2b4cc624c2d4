"""End-to-end CLI tests using real files."""

from datetime import date

import pytest

from starload.cli import main
from starload.schemas import SALE_FIELDS
from starload.warehouse.folder import VersionedFolder
from starload.warehouse.star import open_parquet_warehouse
from tests.support.results import collect_tuples, values
from tests.support.rows import nightly_delivery_time, make_page_body, write_table


@pytest.fixture
def run(tmp_path):
    """Write sample inputs and provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the exit code."""
    (tmp_path / "sales.csv").write_text(
        f"{','.join(SALE_FIELDS)}\n1,01/03/2026,1,1,2,4.50,site\n2,hier,1,1,2,1,site\n"
    )
    write_table(
        tmp_path / "responses.parquet",
        "api_reponses",
        [{"corps": make_page_body({"id": 1, "nom": "A"})}],
    )
    write_table(tmp_path / "source" / "produits.parquet", "produits", [{}])
    write_table(tmp_path / "source" / "stocks.parquet", "stocks", [{}])
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return open_parquet_warehouse(spark, str(tmp_path / "dw"))


def test_refresh_export_and_query_end_to_end(spark, run, tmp_path):
    source_args = "--csv ~/sales.csv --recorded-responses ~/responses.parquet --catalogue ~/source"
    assert run(f"refresh --warehouse ~/dw {source_args}") == 0

    assert (
        run("sales --warehouse ~/dw --csv ~/sales.csv")
        == run("compact sales --warehouse ~/dw")
        == 0
    )
    assert run("sales --warehouse ~/dw --csv ~/sales.csv") == 0
    assert run("export --warehouse ~/dw --output ~/wide") == 0
    wide_df = spark.read.parquet(str(tmp_path / "wide"))
    assert collect_tuples(wide_df, "vente_id", "nom_produit", "nom_client") == [
        (1, "Arrosoir", "A")
    ]

    assert run("query daily_channel_revenue --data ~/dw --output ~/report") == 0
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "report")), "canal", "revenue"
    ) == [("site", 9)]

    assert run("query customer_rfm --data ~/dw --at 2026-03-11 --output ~/scores") == 0
    assert values(spark.read.parquet(str(tmp_path / "scores")), "recency_days") == [10]


def test_rerun_after_outage_loads_customers_without_reloading_sales(
    run, warehouse, tmp_path
):
    write_table(tmp_path / "down.parquet", "api_reponses", [{"statut_http": 503}])
    assert (
        run(
            f"customers --warehouse ~/dw --recorded-responses ~/responses.parquet --load-time {nightly_delivery_time(0):%FT%T}"
        )
        == 0
    )
    refresh_command = "refresh --warehouse ~/dw --csv ~/sales.csv --catalogue ~/source --run-id tonight --recorded-responses"
    assert (
        run(
            f"{refresh_command} ~/down.parquet --load-time {nightly_delivery_time(1):%FT%T}"
        )
        == 1
    )
    assert (
        run(
            f"{refresh_command} ~/responses.parquet --load-time {nightly_delivery_time(2):%FT%T}"
        )
        == 0
    )
    assert [values(table.read(), "date_modification") for table in warehouse] == [
        [nightly_delivery_time(1)],
        [nightly_delivery_time(2)],
        [nightly_delivery_time(1)],
    ]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("customers --recorded-responses ~/dotted.parquet", "customers"),
        ("backfill customers --inbox ~/deliveries", "customers"),
        ("follow customers --inbox ~/deliveries --checkpoint ~/progress", "customers"),
        ("follow sales-files --inbox ~/files --checkpoint ~/progress", "sales"),
        ("exports --delivery 2026-03-16 ~/files", "sales"),
    ],
)
def test_load_commands_accept_extra_date_formats(
    run, warehouse, tmp_path, command, table
):
    customer = {"id": "1", "nom": "A", "date_inscription": "2026.03.15"}
    write_table(
        tmp_path / "dotted.parquet",
        "api_reponses",
        [{"corps": make_page_body(customer)}],
    )
    write_table(tmp_path / "deliveries" / "part.parquet", "clients_raw", [customer])
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text(
        f"{','.join(SALE_FIELDS)}\n1,2026.03.15,1,1,1,1,a\n2,26.3.1,1,1,1,1,a"
    )
    assert run(f"{command} --warehouse ~/dw --date-format yyyy.MM.dd") == 0
    (row,) = getattr(warehouse, table).read().collect()
    assert date(2026, 3, 15) in tuple(row)


@pytest.mark.parametrize(
    "command", ["sales --csv", "follow sales-files --checkpoint ~/progress --inbox"]
)
def test_rejects_sales_file_with_misspelled_column(run, warehouse, tmp_path, command):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text(
        (tmp_path / "sales.csv").read_text().replace("canal", "Canal")
    )
    warehouse.create()
    assert run(f"{command} ~/files --warehouse ~/dw") == 1
    assert warehouse.sales.read().isEmpty()


def test_failed_checks_log_single_error_and_exit_with_code_1(run, caplog):
    assert run("init --warehouse ~/dw") == 0
    assert run("check --warehouse ~/dw") == 1
    (error,) = [
        record.message for record in caplog.records if record.levelname == "ERROR"
    ]
    assert "dim_clients is empty; dim_produits is empty; fact_ventes is empty" in error


def test_sales_load_accepts_load_time_and_quarantine_options(
    spark, run, warehouse, tmp_path
):
    assert (
        run(
            f"sales --warehouse ~/dw --csv ~/sales.csv --quarantine ~/bad --load-time {nightly_delivery_time(1).isoformat()}"
        )
        == 0
    )
    assert collect_tuples(warehouse.sales.read(), "vente_id", "date_chargement") == [
        (1, nightly_delivery_time(1))
    ]
    assert collect_tuples(
        VersionedFolder(spark, str(tmp_path / "bad")).read(), "ligne_id", "reason"
    ) == [(3, "bad_date")]


@pytest.mark.parametrize("command", ["backfill", "follow --checkpoint ~/progress"])
def test_rejected_delivery_exits_with_code_1_after_loading_valid_deliveries(
    run, warehouse, tmp_path, command
):
    deliveries = [
        {"livre_le": nightly_delivery_time(1), "nom": None},
        {"livre_le": nightly_delivery_time(2)},
    ]
    write_table(
        tmp_path / "inbox" / "march" / "part.parquet", "produits_raw", deliveries
    )
    assert run(f"{command} products --warehouse ~/dw --inbox ~/inbox") == 1
    assert values(warehouse.products.read(), "date_chargement") == [
        nightly_delivery_time(2)
    ]


def test_stock_monitor_compares_deliveries_with_warehouse(spark, run, tmp_path):
    write_table(
        tmp_path / "inbox" / "part.parquet", "produits_raw", [{"quantite_dispo": 0}]
    )
    assert run("products --warehouse ~/dw --catalogue ~/source") == 0
    assert run("monitor stock --warehouse ~/dw --inbox ~/inbox --output ~/watch") == 0
    assert collect_tuples(
        VersionedFolder(spark, str(tmp_path / "watch" / "alerts")).read()
    ) == [(1, nightly_delivery_time(1), "out", 4, 0)]
