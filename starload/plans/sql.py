"""DuckDB SQL equivalents of the batch jobs, used as reference results in the tests."""

from starload.cleaning.sql import (
    CLEAN_SALES,
    VALIDATED_SALES,
    LEFT_JOIN_AGGREGATE,
    PRICED_FIELDS,
    TYPED_CUSTOMER_FIELDS,
)
from starload.functions.sql import REVENUE, SALE_MONTH
from starload.quality.sql import VALIDATED_LINES, checks
from starload.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from starload.sources.sql import SCAN_CUSTOMER_PAGES
from starload.warehouse.spec import TableSpec
from starload.warehouse.sql import VIOLATION_PREDICATES, build_upsert_sql

_BATCHES = {
    FACT_SALES: f"""
        SELECT 1 AS batch, sale AS vente_id, sale_date AS date_vente,
            coalesce(product, -1) AS produit_id, coalesce(buyer, -1) AS client_id, {PRICED_FIELDS}
        FROM ({VALIDATED_LINES}) WHERE reason IS NULL
    """,
    DIM_CUSTOMERS: f"""
        SELECT collecte_id AS batch, {TYPED_CUSTOMER_FIELDS} FROM ({SCAN_CUSTOMER_PAGES})
        WHERE client_id IS NOT NULL AND nom IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY collecte_id, client_id ORDER BY page, position) = 1
    """,
    DIM_PRODUCTS: f"SELECT 1 AS batch, * FROM ({LEFT_JOIN_AGGREGATE})",
}


def _at(time: str) -> str:
    return f"TIMESTAMP '2026-03-30 {time}:00'"


def _nightly_load_sql(spec: TableSpec, time: str, from_empty: bool = False) -> str:
    target = f"(SELECT * FROM {spec.name} WHERE false)" if from_empty else spec.name
    return build_upsert_sql(spec, _BATCHES[spec], "batch", _at(time), target)


def _refresh_ctes(*load_times: str, from_empty: bool = False) -> str:
    loads = zip(_BATCHES, load_times, strict=True)
    return "WITH " + ", ".join(
        f"new_{spec.name} AS ({_nightly_load_sql(spec, time, from_empty)})"
        for spec, time in loads
    )


SALES_ETL = _nightly_load_sql(FACT_SALES, "02:00")

CUSTOMERS_ETL = _nightly_load_sql(DIM_CUSTOMERS, "02:30")

PRODUCTS_ETL = _nightly_load_sql(DIM_PRODUCTS, "03:00")

_AUDIT_TIMES = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, date_chargement, date_modification FROM new_{spec.name}"
    for spec in _BATCHES
)

REFRESH_WAREHOUSE = f"""
{_refresh_ctes("01:45", "01:45", "01:45")}
SELECT gate.*, count(*) FILTER (date_modification = {_at("01:45")}) AS rows_written,
    count(*) FILTER (date_chargement = {_at("01:45")}) AS rows_inserted
FROM ({checks("new_")}) gate LEFT JOIN ({_AUDIT_TIMES}) USING (table_name) GROUP BY ALL
"""

REFRESH_RESTART = f"""
{_refresh_ctes("01:45", "01:50", "01:50")}
SELECT *, count(*) AS row_count FROM ({_AUDIT_TIMES}) GROUP BY ALL
"""

FIRST_WAREHOUSE_LOAD = _refresh_ctes(
    "01:45", "01:45", "01:45", from_empty=True
) + " UNION ALL ".join(
    f"""
    SELECT '{spec.name}' AS table_name, count(*) AS row_count,
        min({spec.key.name}) AS min_key, max({spec.key.name}) AS max_key,
        {" + ".join(f"count(*) FILTER ({name} IS NULL)" for name in spec.stored_types)} AS null_cells,
        coalesce(sum({amount_expr}), 0)::DECIMAL(38, 2) AS money_total
    FROM new_{spec.name}
    """
    for spec, amount_expr in (
        (FACT_SALES, "montant_total"),
        (DIM_CUSTOMERS, "0"),
        (DIM_PRODUCTS, "valeur_stock"),
    )
)

SALES_BACKFILL = build_upsert_sql(FACT_SALES, CLEAN_SALES)

COMPACT_FACT_TABLE = f"""
SELECT {SALE_MONTH} AS sale_month, count(*) AS sale_count, coalesce(sum(quantite), 0)::BIGINT AS units,
    {REVENUE} AS revenue, min(date_chargement) AS first_loaded, max(date_modification) AS last_modified,
    count(*) AS stored_records
FROM ({SALES_BACKFILL}) GROUP BY ALL
"""

_VIOLATES_CONSTRAINTS = " OR ".join(VIOLATION_PREDICATES[FACT_SALES.name].values())

REPLAY_REJECTED_SALES = f"""
WITH quarantined AS (
    SELECT ligne_id, livre_le, vente_id, date_vente, produit_id, client_id, quantite, canal,
        replace(replace(prix_unitaire, '€', ''), ',', '.') AS prix_unitaire
    FROM ({VALIDATED_SALES})
    WHERE reason = 'missing_required' AND livre_le NOT IN (SELECT livre_le FROM ({CLEAN_SALES}) WHERE {_VIOLATES_CONSTRAINTS})
), repaired AS (
    WITH ventes_raw AS (SELECT * FROM quarantined)
    SELECT * FROM ({CLEAN_SALES}) WHERE NOT ({_VIOLATES_CONSTRAINTS})
    QUALIFY livre_le = max(livre_le) OVER (PARTITION BY vente_id)
)
SELECT {", ".join(f"repaired.{name}::{data_type} AS {name}" for name, data_type in FACT_SALES.types.items())},
    coalesce(held.date_chargement, {_at("05:00")}) AS date_chargement, {_at("05:00")} AS date_modification,
    if(held.vente_id IS NULL, 'insert', 'update') AS action, ligne_id, livre_le
FROM repaired JOIN quarantined USING (livre_le, vente_id)
LEFT JOIN ({SALES_BACKFILL}) held ON held.vente_id = repaired.vente_id
WHERE held.vente_id IS NULL OR held.date_modification < livre_le
"""

SALES_STAR_EXPORT = f"""
SELECT vente_id, date_vente, {SALE_MONTH} AS sale_month, sale.produit_id, sale.client_id, quantite, canal,
    montant_total, product.nom AS nom_produit, categorie, fournisseur, buyer.nom AS nom_client, ville, pays, statut
FROM fact_ventes sale
LEFT JOIN dim_produits product ON product.produit_id = nullif(sale.produit_id, -1)
LEFT JOIN dim_clients buyer ON buyer.client_id = nullif(sale.client_id, -1)
"""
