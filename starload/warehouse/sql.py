"""Limits and upserts restated in DuckDB SQL. The tests compare the two."""

from starload.cleaning.sql import CLEAN_CUSTOMERS, PRODUCT_STOCK_ROLLUP
from starload.schemas import DIM_CUSTOMERS, DIM_PRODUCTS
from starload.warehouse.spec import TableSpec

VIOLATION_PREDICATES = {
    "fact_ventes": {
        "quantite": "quantite > 2147483647",
        "prix_unitaire": "abs(prix_unitaire) >= 100000000",
        "montant_total": "abs(montant_total) >= 10000000000",
    },
    "dim_clients": {
        "nom": "nom IS NULL OR length(nom) > 255",
        "email": "length(email) > 255",
        "telephone": "length(telephone) > 20",
        "adresse": "length(adresse) > 255",
        "code_postal": "length(code_postal) > 10",
        "pays": "length(pays) > 100",
        "statut": "length(statut) > 20",
    },
    "dim_produits": {
        "nom": "nom IS NULL OR length(nom) > 255",
        "categorie": "length(categorie) > 100",
        "fournisseur": "length(fournisseur) > 255",
        "quantite_total_stock": "quantite_total_stock NOT BETWEEN -2147483648 AND 2147483647",
        "valeur_stock": "abs(valeur_stock) >= 10000000000000",
    },
}


def build_valid_batches_sql(spec: TableSpec, rows: str, batch: str = "livre_le") -> str:
    """The rows of the batches that break no limit."""
    broken = " OR ".join(VIOLATION_PREDICATES[spec.name].values())
    return f"SELECT * FROM ({rows}) QUALIFY count(*) FILTER ({broken}) OVER (PARTITION BY {batch}) = 0"


def build_upsert_sql(
    spec: TableSpec,
    rows: str,
    batch: str = "livre_le",
    load_time: str = "livre_le",
    stored: str = "",
) -> str:
    """The table after the accepted batches of ``rows`` were upserted into ``stored``, by default the stored table."""
    key, stored = spec.key.name, stored or spec.name
    typed = ", ".join(
        f"sent.{name}::{data_type} AS {name}" for name, data_type in spec.types.items()
    )
    return f"""
    WITH sent AS (
        SELECT *, {load_time} AS last_load, min({load_time}) OVER (PARTITION BY {key}) AS first_load
        FROM ({build_valid_batches_sql(spec, rows, batch)}) QUALIFY {batch} = max({batch}) OVER (PARTITION BY {key})
    )
    SELECT {typed}, coalesce(date_chargement, first_load) AS date_chargement, last_load AS date_modification
    FROM sent LEFT JOIN {stored} USING ({key})
    UNION ALL
    SELECT * FROM {stored} ANTI JOIN sent USING ({key})
    """


_MAINTENANCE_TIME = "TIMESTAMP '2026-03-30 04:00:00'"

INFER_MISSING_MEMBERS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS member_id, nom, 'stored' AS origin, date_chargement FROM {table}
    UNION ALL
    SELECT '{table}', {key}, 'inconnu', if({key} = -1, 'unknown', 'inferred'), {_MAINTENANCE_TIME}
    FROM (SELECT {key} FROM fact_ventes WHERE {key} IS NOT NULL UNION SELECT -1) ANTI JOIN {table} USING ({key})
    """ for table, key in (("dim_clients", "client_id"), ("dim_produits", "produit_id"))
)

ENSURE_TABLE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, true AS created, false AS created_again, count(*) AS row_count FROM {table}"
    for table in VIOLATION_PREDICATES
)

UPSERT_BY_KEY = build_upsert_sql(
    DIM_PRODUCTS, PRODUCT_STOCK_ROLLUP, load_time=_MAINTENANCE_TIME
)

AUDIT_TIMESTAMPS = f"""
SELECT client_id, date_chargement, date_modification FROM ({build_upsert_sql(DIM_CUSTOMERS, CLEAN_CUSTOMERS)})
"""
