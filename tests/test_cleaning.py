"""Tests for the cleaning rules for raw sales, customer and stock records. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from starload.cleaning.customers import clean_customers
from starload.cleaning.feeds import CUSTOMER_FEED, PRODUCT_FEED, SALES_FEED
from starload.cleaning.products import join_stock, roll_up_catalogue, roll_up_stock
from starload.cleaning.sales import clean_sales
from starload.schemas import SALE_FIELDS
from starload.sources.tables import read_tables
from tests.support.results import collect_single_row, collect_tuples, values
from tests.support.rows import make_df, nightly_delivery_time, table

STOCK_METRIC_COLUMNS = ("quantite_total_stock", "valeur_stock", "entrepots_concernes")


def sales(*overrides):
    return SALES_FEED.clean(table("ventes_raw", *overrides))


def customers(*overrides):
    return CUSTOMER_FEED.clean(table("clients_raw", *overrides))


def products(*overrides):
    return PRODUCT_FEED.clean(table("produits_raw", *overrides))


class TestSales:
    @pytest.mark.parametrize(
        ("sent", "expected"),
        [
            ({"date_vente": "2026-03-05"}, {"date_vente": date(2026, 3, 5)}),
            ({"date_vente": "05/03/2026"}, {"date_vente": date(2026, 3, 5)}),
            ({"date_vente": "2999-01-01"}, {"date_vente": date(2999, 1, 1)}),
            (
                {"produit_id": None, "client_id": None},
                {"produit_id": -1, "client_id": -1},
            ),
            ({"quantite": "0"}, {"quantite": 0, "montant_total": 0}),
            (
                {"quantite": "4.0", "prix_unitaire": " 2.25 "},
                {"quantite": 4, "montant_total": 9},
            ),
            (
                {"quantite": "3", "prix_unitaire": "1.004"},
                {"prix_unitaire": 1, "montant_total": Decimal("3.01")},
            ),
            (
                {"quantite": "1", "prix_unitaire": "0.125"},
                {"prix_unitaire": Decimal("0.12")},
            ),
            ({"prix_unitaire": "-5"}, {"prix_unitaire": -5, "montant_total": -10}),
            ({"prix_unitaire": "1e11"}, {"montant_total": 2 * 10**11}),
            ({"canal": ""}, {"canal": ""}),
            ({"canal": " " + "É" * 60}, {"canal": " " + "É" * 49}),
        ],
    )
    def test_casts_valid_sales_and_computes_totals(self, sent, expected):
        assert collect_single_row(sales(sent).select(*expected)) == expected

    def test_drops_only_rows_with_invalid_fields(self):
        invalid_overrides = [
            *({"date_vente": text} for text in (None, "hier", "31/02/2026")),
            *({"quantite": text} for text in (None, "-3", "2.5", "deux")),
            *({"prix_unitaire": text} for text in (None, "gratuit", "9,99")),
            {"canal": None},
            {"vente_id": None},
        ]
        rows = [
            {"vente_id": sale_id, **override}
            for sale_id, override in enumerate([{}, *invalid_overrides])
        ]
        assert values(sales(*rows), "vente_id") == [0]

    def test_deduplication_keeps_lowest_line_id_regardless_of_row_order(self):
        duplicates = [
            {"ligne_id": line_id, "quantite": str(line_id)} for line_id in (9, 4, 6)
        ]
        assert values(sales(*duplicates), "quantite") == [4]

    def test_deduplicates_before_dropping_invalid_rows(self):
        assert sales({"quantite": "-1"}, {"quantite": "5"}).isEmpty()

    def test_does_not_deduplicate_across_deliveries(self):
        assert values(
            sales({}, {"livre_le": nightly_delivery_time(2)}), "livre_le"
        ) == [nightly_delivery_time(1), nightly_delivery_time(2)]

    @pytest.mark.parametrize("field", SALE_FIELDS)
    def test_skips_rules_for_missing_columns(self, field):
        cleaned_df = clean_sales(table("ventes_raw", {field: None}).drop(field))
        amount_columns = (
            [] if field in ("quantite", "prix_unitaire") else ["montant_total"]
        )
        assert (
            list(collect_single_row(cleaned_df))
            == [name for name in SALE_FIELDS if name != field] + amount_columns
        )

    def test_deduplicates_with_only_id_and_quantity_columns(self):
        raw_df = make_df(
            "ligne_id int, vente_id int, quantite int", [(1, 8, 2), (2, 8, 3)]
        )
        assert collect_tuples(clean_sales(raw_df)) == [(8, 2)]

    def test_compares_string_ids_numerically(self):
        raw_df = make_df(
            "ligne_id int, vente_id string, canal string",
            [(1, "8.5", "a"), (2, "8.0", "b"), (3, "8", "c")],
        )
        assert collect_tuples(clean_sales(raw_df)) == [(8, "b")]

    def test_skips_deduplication_without_id_column(self):
        assert clean_sales(table("ventes_raw", {}, {}).drop("vente_id")).count() == 2

    def test_accepts_already_typed_columns(self):
        schema = "ligne_id int, vente_id double, date_vente date, quantite int, prix_unitaire double"
        raw_df = make_df(
            schema,
            [
                (1, 5e9, date(2026, 3, 5), 3, 1.1),
                (2, 6.0, date(2026, 3, 5), 3, float("nan")),
            ],
        )
        assert collect_tuples(clean_sales(raw_df)) == [
            (5_000_000_000, date(2026, 3, 5), 3, Decimal("1.10"), Decimal("3.30"))
        ]


class TestCustomers:
    def test_preserves_string_values(self):
        raw_fields = {
            "nom": " zoé ",
            "email": "",
            "telephone": None,
            "code_postal": "01000",
            "statut": "x" * 99,
        }
        assert (
            collect_single_row(customers(raw_fields).select(*raw_fields)) == raw_fields
        )

    def test_requires_numeric_id_and_non_null_name(self):
        assert customers(
            {"id": None}, {"id": "tmp-1"}, {"id": ""}, {"nom": None}
        ).isEmpty()

    def test_accepts_zero_id_and_empty_name(self):
        assert collect_tuples(
            customers({"id": "0", "nom": ""}), "client_id", "nom"
        ) == [(0, "")]

    def test_deduplication_keeps_first_valid_record_without_merging_fields(self):
        deduplicated_df = customers(
            {"id": "42", "nom": None},
            {"id": "42.0", "nom": "B"},
            {"id": "42.7", "ville": "Brumeville"},
        )
        assert collect_tuples(deduplicated_df, "client_id", "nom", "ville") == [
            (42, "B", None)
        ]

    def test_invalid_date_becomes_null_without_dropping_row(self):
        cleaned_df = customers(
            {"date_inscription": "02/11/2024"},
            {"id": "2", "date_inscription": "un jour"},
        )
        assert collect_tuples(cleaned_df, "client_id", "date_inscription") == [
            (1, date(2024, 11, 2)),
            (2, None),
        ]

    def test_fills_missing_columns_with_null_and_casts_numbers_to_strings(self):
        raw_df = make_df(
            "ligne_id int, id double, nom string, code_postal int",
            [(1, 42.0, "A", 1000)],
        )
        assert collect_tuples(
            clean_customers(raw_df), "client_id", "code_postal", "email"
        ) == [(42, "1000", None)]


class TestProducts:
    @pytest.mark.parametrize(
        ("held", "figures"),
        [
            ([("Sud", 2), ("Est", 4), ("Nord", 2)], (8, 100, "Est, Nord, Sud")),
            ([("Nord", 2), ("Nord", 2)], (4, 50, "Nord")),
            ([("Nord", 2), ("Sud", 0)], (2, 25, "Nord")),
            ([("Nord", 5), ("Nord", -5)], (0, 0, "Nord")),
            ([("Nord", -2)], (-2, -25, "")),
            ([("nord", 1), ("Nord ", 1), (None, 2)], (4, 50, "Nord , nord")),
            ([(None, None)], (0, 0, "")),
        ],
    )
    def test_aggregates_stock_metrics(self, held, figures):
        rows = [
            {"entrepot": depot, "quantite_dispo": quantity} for depot, quantity in held
        ]
        assert collect_tuples(products(*rows), *STOCK_METRIC_COLUMNS) == [figures]

    def test_returns_one_row_per_delivery_and_non_null_product_id(self):
        aggregated_df = products(
            {},
            {},
            {"produit_id": 2},
            {"produit_id": None},
            {"livre_le": nightly_delivery_time(2)},
        )
        assert collect_tuples(aggregated_df, "livre_le", "produit_id") == [
            (nightly_delivery_time(1), 1),
            (nightly_delivery_time(1), 2),
            (nightly_delivery_time(2), 1),
        ]

    def test_takes_first_non_null_value_per_attribute(self):
        aggregated_df = products(
            {"nom": None, "categorie": "Z"},
            {"nom": "B", "categorie": "A"},
            {"nom": "A"},
        )
        assert collect_tuples(aggregated_df, "nom", "categorie", "fournisseur") == [
            ("B", "Z", None)
        ]

    def test_stock_value_uses_per_row_price(self):
        aggregated_df = products(
            {"prix_catalogue": None},
            {"prix_catalogue": Decimal(1)},
            {"prix_catalogue": Decimal(2)},
        )
        assert collect_tuples(
            aggregated_df, "prix_catalogue", "quantite_total_stock", "valeur_stock"
        ) == [(1, 12, 12)]

    def test_join_keeps_unmatched_products_and_duplicates_but_drops_orphan_stock(self):
        joined_df = join_stock(
            table("produits", {}, {}),
            table("stocks", {}, {}, {"produit_id": 9}, {"produit_id": None}),
        )
        assert collect_tuples(joined_df, "produit_id", "entrepot") == [
            (1, "Nord"),
            (1, "Nord"),
            (2, None),
        ]

    def test_pre_aggregation_matches_aggregation_after_join(self, spark, awkward_dir):
        source_dfs = read_tables(spark, awkward_dir, "produits", "stocks")
        assert collect_tuples(roll_up_catalogue(*source_dfs)) == collect_tuples(
            roll_up_stock(join_stock(*source_dfs))
        )
