"""The single cleaning steps restated in DuckDB SQL. The tests compare the two."""

from starload.functions.sql import day, id_number, number

FIRST_SALE_COPIES = "SELECT * FROM ventes_raw QUALIFY ligne_id = min(ligne_id) OVER (PARTITION BY livre_le, vente_id)"

SALES_WITH_REQUIRED_FIELDS = """
SELECT * FROM ventes_raw WHERE COLUMNS(['vente_id', 'date_vente', 'quantite', 'prix_unitaire', 'canal']) IS NOT NULL
"""

SALES_WITH_VALID_QUANTITY = f"""
SELECT * FROM (SELECT * REPLACE ({number("quantite")} AS quantite) FROM ventes_raw) WHERE quantite >= 0
"""

SALES_WITH_VALID_DATE = f"""
SELECT * FROM (SELECT * REPLACE ({day("date_vente")} AS date_vente) FROM ventes_raw) WHERE date_vente IS NOT NULL
"""

SALES_WITH_UNKNOWN_KEYS_FILLED = """
SELECT * REPLACE (coalesce(produit_id, -1) AS produit_id, coalesce(client_id, -1) AS client_id) FROM ventes_raw
"""

STOCK_ROWS_WITH_DEFAULTS = """
SELECT * REPLACE (
    coalesce(quantite_dispo, 0) AS quantite_dispo,
    coalesce(prix_catalogue, 0)::DECIMAL(10, 2) AS prix_catalogue,
    coalesce(entrepot, '') AS entrepot
) FROM produits_raw
"""

CUSTOMERS_IN_TARGET_COLUMNS = (
    "SELECT id AS client_id, * EXCLUDE (ligne_id, livre_le, id) FROM clients_raw"
)

CUSTOMERS_IN_TARGET_TYPES = f"""
SELECT * REPLACE ({id_number("client_id")} AS client_id, {day("date_inscription")} AS date_inscription)
FROM ({CUSTOMERS_IN_TARGET_COLUMNS})
"""
