"""Tests for customer, sales and stock history, using synthetic data and hand-computed expected results."""

from datetime import date
from decimal import Decimal

from starload.history.customers import customer_changes
from starload.history.prices import compute_discounts, build_price_periods
from starload.history.sales import (
    audit_loads,
    find_never_loaded_sales,
    compute_revenue_restatements,
)
from starload.history.stock import compute_stock_movements, find_stockout_periods
from tests.support.results import collect_tuples
from tests.support.rows import nightly_delivery_time, table

OUT_OF_RANGE_SALE = {"vente_id": 9, "prix_unitaire": "1e9"}


def deliveries(table_name, *batches):
    rows = (
        {"livre_le": nightly_delivery_time(night), **row}
        for night, batch in enumerate(batches, start=1)
        for row in batch
    )
    return table(table_name, *rows)


def test_customer_changes_tracks_update_delete_and_reinsert():
    existing_df = table(
        "dim_clients",
        {"nom": "Old", "date_inscription": date(2024, 11, 2), "pays": "Valdorie"},
    )
    changes_df = customer_changes(
        deliveries("clients_raw", [{}], [{}], [{"nom": None}], [{"nom": "New"}]),
        existing_df,
    )
    assert collect_tuples(
        changes_df, "livre_le", "change_type", "changed_fields", "nom"
    ) == [
        (nightly_delivery_time(1), "update", "nom,pays", "Zoé Brumel"),
        (nightly_delivery_time(3), "delete", "", "Zoé Brumel"),
        (nightly_delivery_time(4), "insert", "", "New"),
    ]


def test_load_audit_ignores_changes_from_rejected_deliveries():
    corrected_sale = {"quantite": "3"}
    raw_df = deliveries(
        "ventes_raw",
        [{}, {"vente_id": 2}],
        [corrected_sale, OUT_OF_RANGE_SALE],
        [corrected_sale],
        [{"canal": None}],
    )
    assert collect_tuples(audit_loads(raw_df, table("fact_ventes", {}))) == [
        (nightly_delivery_time(1), 2, False, 1, 0, 1, 2),
        (nightly_delivery_time(2), 2, True, 0, 0, 0, 2),
        (nightly_delivery_time(3), 1, False, 0, 1, 0, 2),
        (nightly_delivery_time(4), 0, False, 0, 0, 0, 2),
    ]


def test_restatements_regroup_corrected_sales_and_exclude_unreported_days():
    late_sale = {"vente_id": 2, "canal": "appli"}
    unreported_sale = {"vente_id": 3, "date_vente": "2026-02-21"}
    raw_df = deliveries("ventes_raw", [{"canal": "appli"}, late_sale, unreported_sale])
    restatements = collect_tuples(
        compute_revenue_restatements(raw_df, table("fact_ventes", {})),
        "canal",
        "revenue_change",
        "late_sales",
    )
    assert restatements == [("appli", 18, 1), ("site", -9, 0)]


def test_reports_rejected_sales_only_if_never_loaded():
    undated_sales = [{"vente_id": key, "date_vente": None} for key in (1, 2, 3)]
    raw_df = deliveries(
        "ventes_raw",
        undated_sales,
        [{"vente_id": 2}, {"vente_id": 3, "quantite": "-1"}],
        [OUT_OF_RANGE_SALE],
    )
    assert collect_tuples(
        find_never_loaded_sales(raw_df, table("fact_ventes", {}))
    ) == [
        (3, 2, nightly_delivery_time(1), nightly_delivery_time(2), "bad_quantity"),
        (9, 1, nightly_delivery_time(3), nightly_delivery_time(3), "refused_delivery"),
    ]


def test_discounts_use_price_as_of_sale_date_even_if_null():
    catalogues_df = deliveries(
        "produits_raw", [{"prix_catalogue": Decimal(5)}], [{"prix_catalogue": None}]
    )
    sales = [
        {
            "vente_id": day,
            "produit_id": 1,
            "date_vente": f"{nightly_delivery_time(day):%Y-%m-%d}",
        }
        for day in range(3)
    ]
    discounts_df = compute_discounts(
        deliveries("ventes_raw", sales),
        build_price_periods(catalogues_df, table("dim_produits", {})),
    )
    assert collect_tuples(discounts_df, "vente_id", "priced_at", "discount") == [
        (0, None, 16),
        (1, nightly_delivery_time(1), 1),
        (2, nightly_delivery_time(2), None),
    ]


def test_stock_movements_treat_missing_depot_as_zero_stock():
    movements_df = compute_stock_movements(
        deliveries("produits_raw", [{}], [{}], [{"entrepot": None}])
    )
    assert collect_tuples(movements_df) == [
        (nightly_delivery_time(3), 1, None, 0, 4, 4),
        (nightly_delivery_time(3), 1, "Nord", 4, 0, -4),
    ]


def test_stockout_periods_are_classified_as_restocked_delisted_or_open():
    stockout = [{"quantite_dispo": 0}]
    in_stock = [{}]
    delisted = [{"produit_id": 2}]
    assert collect_tuples(
        find_stockout_periods(
            deliveries(
                "produits_raw",
                stockout,
                stockout,
                in_stock,
                stockout,
                delisted,
                stockout,
            )
        )
    ) == [
        (
            1,
            nightly_delivery_time(1),
            nightly_delivery_time(2),
            2,
            nightly_delivery_time(3),
            "restocked",
        ),
        (
            1,
            nightly_delivery_time(4),
            nightly_delivery_time(4),
            1,
            nightly_delivery_time(5),
            "delisted",
        ),
        (1, nightly_delivery_time(6), nightly_delivery_time(6), 1, None, "open"),
    ]
