"""Factories that build small tables from a valid default row and per-test overrides. All data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.schemas import TABLE_SCHEMAS
from starload.sources.sales_csv import SalesFile

STORED_AT = datetime(2026, 3, 1, 2, 0)


def nightly_delivery_time(day_offset: int) -> datetime:
    """Return the delivery timestamp ``day_offset`` days after the last warehouse load."""
    return STORED_AT + timedelta(days=day_offset)


_AUDIT_DEFAULTS = {"date_chargement": STORED_AT, "date_modification": STORED_AT}
_SALE_DEFAULTS = {"produit_id": 7, "client_id": 3, "canal": "site"}
_PRODUCT_DEFAULTS = {
    "nom": "Arrosoir",
    "categorie": "Jardin",
    "prix_catalogue": Decimal("12.50"),
    "actif": True,
}
_STOCK_DEFAULTS = {"produit_id": 1, "entrepot": "Nord", "quantite_dispo": 4}
_PRICING_DEFAULTS = {
    "quantite": 2,
    "prix_unitaire": Decimal("4.50"),
    "montant_total": Decimal("9.00"),
}
_RAW_PRICING_DEFAULTS = {"quantite": "2", "prix_unitaire": "4.50"}

DEFAULT_ROWS = {
    "ventes_csv": {},
    "api_reponses": {"collecte_id": 1, "page": 1, "statut_http": 200},
    "produits": _PRODUCT_DEFAULTS,
    "stocks": _STOCK_DEFAULTS,
    "ventes_raw": {
        "livre_le": nightly_delivery_time(1),
        "vente_id": 1,
        "date_vente": "2026-02-20",
        **_SALE_DEFAULTS,
        **_RAW_PRICING_DEFAULTS,
    },
    "clients_raw": {
        "livre_le": nightly_delivery_time(1),
        "id": "1",
        "nom": "Zoé Brumel",
        "date_inscription": "2024-11-02",
    },
    "produits_raw": {
        "livre_le": nightly_delivery_time(1),
        **_PRODUCT_DEFAULTS,
        **_STOCK_DEFAULTS,
    },
    "fact_ventes": {
        "date_vente": date(2026, 2, 20),
        **_SALE_DEFAULTS,
        **_PRICING_DEFAULTS,
        **_AUDIT_DEFAULTS,
    },
    "dim_clients": {"nom": "Zoé Brumel", **_AUDIT_DEFAULTS},
    "dim_produits": {
        **_PRODUCT_DEFAULTS,
        "quantite_total_stock": 4,
        "valeur_stock": Decimal("50.00"),
        **_AUDIT_DEFAULTS,
    },
}


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: Iterable[Mapping | Sequence]) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def records(table_name: str, overrides: Iterable[Mapping]) -> list[dict]:
    """Apply each override to the table's default row. Unless set, the first column is the 1-based row number."""
    first_column = TABLE_SCHEMAS[table_name].split()[0]
    return [
        {first_column: row_number, **DEFAULT_ROWS[table_name], **override}
        for row_number, override in enumerate(overrides, start=1)
    ]


def table(table_name: str, *overrides: Mapping) -> DataFrame:
    return make_df(TABLE_SCHEMAS[table_name], records(table_name, overrides))


def write_table(path: Path, table_name: str, overrides: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[table_name], records(table_name, overrides)),
        path,
    )


def sales_file(*lines: str) -> SalesFile:
    return SalesFile(table("ventes_csv", *({"texte": line} for line in lines)))


def make_page_body(*items: Mapping, total_pages: int = 1) -> str:
    return json.dumps({"items": items, "total_pages": total_pages})
