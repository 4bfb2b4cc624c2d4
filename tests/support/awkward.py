"""A small dataset dense in edge cases: nulls, duplicates, extreme ids, hot keys and boundary values.

All names, contact details and malformed strings are synthetic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from starload.schemas import SALE_FIELDS
from tests.support.rows import (
    nightly_delivery_time,
    make_page_body,
    records,
    write_table,
)

LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)

# Two deliveries share a date, one has microseconds, and one falls in the European spring DST gap.
DELIVERY_TIMES = (
    nightly_delivery_time(1),
    nightly_delivery_time(2),
    datetime(2026, 3, 3, 23, 59, 59, 999_999),
    nightly_delivery_time(9),
    datetime(2026, 3, 29, 2, 30),
)
REFUSED_NIGHT = nightly_delivery_time(2)
WORTHLESS_NIGHT = nightly_delivery_time(5)

EDGE_CASE_KEYS = (None, -1, 0, 999, LARGEST_ID, SMALLEST_ID)
EDGE_CASE_DATES = (
    None,
    "",
    "hier",
    "2026-02-30",
    "29/02/2025",
    "0000-01-01",
    "0001-1-1",
    " 5/3/2026\t",
    "2026-03-01 10:00",
)
EDGE_CASE_QUANTITIES = (
    None,
    "",
    "0",
    "-1",
    "2.0",
    "2.5",
    "1e1",
    "deux",
    " 3\n",
    "-0",
    "٣",
)
EDGE_CASE_PRICES = (
    None,
    "",
    "0",
    "-5",
    "0.125",
    "0.135",
    "1.004",
    ".5",
    "5.",
    "9,99",
    "NaN",
    "12 €",
    "1e12",
    "-1.5e2",
)
EDGE_CASE_CHANNELS = (None, "", " site", "SITE", "é" * 60, "🛒" * 51)
EDGE_CASE_NAMES = (
    None,
    "",
    " Zoé Brumel ",
    "ZOÉ BRUMEL",
    "Zoé Brumel",
    'Al "le" Grand\nFils',
    "🙂" * 255,
)
EDGE_CASE_ID_STRINGS = (
    None,
    "",
    "0",
    "-1",
    "4.0",
    "4.9",
    " 5 ",
    "6e0",
    "tmp-4",
    str(LARGEST_ID),
    str(LARGEST_ID + 1),
)
EDGE_CASE_DEPOTS = (None, "", "nord", "Nord ", "Est, quai 2", "Évian", "Ａ", "😀")
EDGE_CASE_RESPONSE_BODIES = (
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"items": null}',
    '{"items": [1]}',
    '{"items": [], "total_pages": "2"}',
)
EDGE_CASE_CSV_LINES = (
    "",
    " ",
    ",".join(SALE_FIELDS),
    "7",
    '8,2026-03-01,1,1,1,"4',
    "9,2026-03-01,1,1,1,4,50,site",
)


class EdgeCaseRowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def pick(
        self,
        typical_values: Sequence,
        edge_cases: Sequence = (None,),
        edge_case_rate: float = 0.12,
    ) -> object:
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else typical_values
        )

    def key(self, count: int) -> int | None:
        """Return a random key, skewed so that about a third of the rows get key 1."""
        return (
            1
            if self.random.random() < 1 / 3
            else self.pick(range(1, count), EDGE_CASE_KEYS)
        )

    def some_ids(self, count: int) -> list[int]:
        return self.random.sample(
            [*range(-1, count), LARGEST_ID, SMALLEST_ID], count * 4 // 5
        )

    def day(self) -> date:
        return date(2026, 2, 28) - timedelta(
            self.random.choice([*range(5), *range(0, 420, 27)])
        )

    def day_text(self) -> str | None:
        day = self.day() + timedelta(self.random.choice([0, 4, 11]))
        return self.pick([f"{day:%Y-%m-%d}", f"{day:%d/%m/%Y}"], EDGE_CASE_DATES)

    def raw_sale(self) -> dict:
        return {
            "vente_id": self.key(900),
            "date_vente": self.day_text(),
            "produit_id": self.key(30),
            "client_id": self.key(40),
            "quantite": self.pick(["1", "2", "3"], EDGE_CASE_QUANTITIES),
            "prix_unitaire": self.pick(["4.50", "19.9"], EDGE_CASE_PRICES, 0.25),
            "canal": self.pick(["site", "appli"], EDGE_CASE_CHANNELS),
        }

    def stored_sale(self) -> dict:
        edge_case_amounts = (
            None,
            Decimal(0),
            Decimal("-4.50"),
            Decimal("22.50"),
            Decimal("0.89"),
            Decimal("99999999.99"),
        )
        return {
            "date_vente": self.pick(
                [self.day()], [None, date(1, 1, 1), date(1582, 10, 10)], 0.05
            ),
            "produit_id": self.key(30),
            "client_id": self.key(40),
            "quantite": self.pick([1, 2, 3], [None, 0, -2, 2**31 - 1]),
            "prix_unitaire": self.pick(
                [Decimal("4.50"), Decimal("4.90")], edge_case_amounts
            ),
            "canal": self.pick(["site", "appli"], EDGE_CASE_CHANNELS),
            "montant_total": self.pick(
                [Decimal("4.50"), Decimal("9.00")], edge_case_amounts
            ),
        }

    def csv_line(self) -> str:
        sale = self.raw_sale()
        sale |= {
            name: self.pick([sale[name]], EDGE_CASE_ID_STRINGS)
            for name in ("vente_id", "produit_id", "client_id")
        }
        fields = (
            self.pick(["", "NA", "null"], ["na"]) if value is None else str(value)
            for value in sale.values()
        )
        line = ",".join(
            self.pick([field], [f'"{field}"', f'"{field}, ""bis"""'], 0.08)
            for field in fields
        )
        return self.pick([line.replace("\n", " ")], EDGE_CASE_CSV_LINES)

    def customer(self) -> dict:
        return {
            "nom": self.pick(
                ["Zoé Brumel", "Zoé Brumal", "Noé Brumelle", "Léo Tarvin", "Léo T"],
                EDGE_CASE_NAMES,
            ),
            "email": self.pick(
                [None],
                [f" Box{n}@post.example" for n in range(9)]
                + ["box1@post.example", "N/A"],
                0.4,
            ),
            "telephone": self.pick(
                [None],
                [f"+999 00 00 0{n}" for n in range(9)] + ["999000001", "9" * 20, "0"],
                0.4,
            ),
            "adresse": self.pick(["1 quai Fictif"], [None, "", "a\\b  "]),
            "ville": self.pick(["Brumeville"], [None, "v" * 2_000]),
            "code_postal": self.pick(["01000", "02000"], [None, "", "1000"]),
            "pays": self.pick(["Valdorie", "Ostrénie"], [None, "", "valdorie"]),
            "statut": self.pick(["actif"], [None, "dormant"]),
        }

    def raw_customer(self) -> dict:
        key = self.pick([str(self.key(60))], EDGE_CASE_ID_STRINGS)
        return {"id": key, "date_inscription": self.day_text(), **self.customer()}

    def product(self) -> dict:
        return {
            "nom": self.pick(["Arrosoir", "Poêle"], ["", "n" * 255, 'Écran 12"']),
            "categorie": self.pick(["Jardin", "Cuisine"], [None, "", "jardin"]),
            "prix_catalogue": self.pick(
                [Decimal("4.90"), Decimal("12.50")],
                [None, Decimal(0), Decimal("-1.01")],
            ),
            "fournisseur": self.pick(["Brumel & fils", "Tarvin, ateliers "]),
            "actif": self.pick([True, False]),
        }

    def stock(self) -> dict:
        depot = self.pick(["Nord", "Sud"], EDGE_CASE_DEPOTS, 0.4)
        return {
            "produit_id": self.key(30),
            "entrepot": depot,
            "quantite_dispo": self.pick([-5, 0, 5, 8]),
        }

    def deliveries(
        self,
        row_factory: Callable[[], dict],
        rows_per_delivery: int,
        constraint_violation_row: dict,
        invalid_row: dict,
    ) -> list[dict]:
        rows = [
            {**row_factory(), "livre_le": delivered_at}
            for delivered_at in DELIVERY_TIMES
            for _ in range(rows_per_delivery)
        ]
        return [
            *rows,
            {**constraint_violation_row, "livre_le": REFUSED_NIGHT},
            {**invalid_row, "livre_le": WORTHLESS_NIGHT},
        ]

    def responses(self) -> Iterator[dict]:
        for listing_id in (SMALLEST_ID, *range(60), LARGEST_ID):
            total_pages = self.random.choice([1, 1, 2, 4])
            for page in range(1, total_pages + 2):
                retry_statuses = [
                    self.pick([429], [204]) for _ in range(self.pick([0, 0, 1], [4, 5]))
                ]
                for status in [
                    *retry_statuses,
                    *self.pick([[200]], [[], [503, 200], [200, 200]]),
                ]:
                    yield {
                        "collecte_id": listing_id,
                        "page": page,
                        "statut_http": status,
                        "retry_after": self.pick(
                            ["0", "3"],
                            [None, "", "1.5", "-1", " 1", "9" * 9, "9" * 10],
                            0.4,
                        ),
                        "corps": self.body(
                            self.pick([total_pages], [0, total_pages + 1])
                        ),
                    }

    def body(self, total_pages: int) -> str | None:
        edge_case_overrides = [
            {"id": 4.0},
            {"id": LARGEST_ID},
            {"id": True},
            {"code_postal": 1000},
            {"telephone": "9" * 21},
        ]
        items = [
            self.raw_customer() | self.pick([{"notes": {"id": 1}}], edge_case_overrides)
            for _ in range(self.pick([3], [0]))
        ]
        body = make_page_body(*items, total_pages=total_pages)
        return self.pick([body], [*EDGE_CASE_RESPONSE_BODIES, body[:-9], body + "}"])

    def tables(self) -> dict[str, list[dict]]:
        return {
            "ventes_csv": [{"texte": self.csv_line()} for _ in range(500)],
            "api_reponses": list(self.responses()),
            "produits": [
                {"produit_id": key, **self.product()} for key in self.some_ids(35)
            ],
            "stocks": [self.stock() for _ in range(120)],
            "ventes_raw": self.deliveries(
                self.raw_sale,
                300,
                {"vente_id": 5_000, "prix_unitaire": "99999999.995"},
                {"date_vente": None},
            ),
            "clients_raw": self.deliveries(
                self.raw_customer, 90, {"id": "500", "pays": "p" * 101}, {"nom": None}
            ),
            "produits_raw": self.deliveries(
                lambda: self.product() | self.stock(),
                90,
                {"produit_id": 500, "nom": None},
                {"produit_id": None},
            ),
            "fact_ventes": [
                {"vente_id": key, **self.stored_sale()} for key in self.some_ids(700)
            ],
            "dim_clients": [
                {
                    "client_id": key,
                    "date_inscription": self.pick([self.day()]),
                    **self.customer(),
                }
                for key in self.some_ids(50)
            ],
            "dim_produits": [
                {
                    "produit_id": key,
                    "quantite_total_stock": self.pick([-3, 0, 1, 2**31 - 1]),
                    **self.product(),
                }
                for key in self.some_ids(30)
            ],
        }


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write each of the ten tables as two Parquet files with rows in random order, and return the directory path."""
    generator = EdgeCaseRowGenerator(seed)
    for name, overrides in generator.tables().items():
        rows = records(name, overrides)
        generator.random.shuffle(rows)
        for part in range(2):
            write_table(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::2],
            )
    return str(data_dir)
