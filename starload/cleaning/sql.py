"""The cleaning rules restated in DuckDB SQL. The tests compare the two."""

from starload.functions.sql import (
    IN_STOCK_WAREHOUSES,
    FIRST_ATTRIBUTES,
    TOTAL_STOCK_UNITS,
    TOTAL_STOCK_VALUE,
    round_to_cents,
    day,
    id_number,
    number,
)

VALIDATED_SALES = f"""
SELECT *,
    CASE
        WHEN sale_date IS NULL THEN 'bad_date'
        WHEN quantity IS NULL OR quantity < 0 THEN 'bad_quantity'
        WHEN vente_id IS NULL OR canal IS NULL OR price IS NULL THEN 'missing_required'
        WHEN quantity <> trunc(quantity) THEN 'bad_type'
    END AS fault,
    if(vente_id IS NOT NULL AND ligne_id > first_ligne_id, 'duplicate', fault) AS reason
FROM (
    SELECT *, {day("date_vente")} AS sale_date, {number("quantite")} AS quantity, {number("prix_unitaire")} AS price,
        min(ligne_id) OVER (PARTITION BY livre_le, vente_id) AS first_ligne_id
    FROM ventes_raw
)
"""

PRICED_FIELDS = f"""
quantity::BIGINT AS quantite, {round_to_cents("price")} AS prix_unitaire, left(canal, 50) AS canal,
{round_to_cents("quantity::DECIMAL(19, 0) * price")} AS montant_total
"""

CLEAN_SALES = f"""
SELECT livre_le, vente_id, sale_date AS date_vente,
    coalesce(produit_id, -1) AS produit_id, coalesce(client_id, -1) AS client_id, {PRICED_FIELDS}
FROM ({VALIDATED_SALES}) WHERE reason IS NULL
"""

CLEAN_SALES_PARTIAL_COLUMNS = f"""
SELECT livre_le, vente_id, coalesce(produit_id, -1) AS produit_id, quantity::BIGINT AS quantite
FROM ({VALIDATED_SALES})
WHERE ligne_id = first_ligne_id AND vente_id IS NOT NULL AND quantity >= 0 AND quantity = trunc(quantity)
"""

VALIDATED_CUSTOMERS = f"""
SELECT *, coalesce(fault, if(ligne_id > first_ligne_id, 'duplicate', NULL)) AS reason
FROM (
    SELECT *, min(ligne_id) FILTER (fault IS NULL) OVER (PARTITION BY livre_le, client_id) AS first_ligne_id
    FROM (
        SELECT *, {id_number("id")} AS client_id,
            CASE WHEN id IS NULL OR nom IS NULL THEN 'missing_required' WHEN client_id IS NULL THEN 'bad_type' END fault
        FROM clients_raw
    )
)
"""

TYPED_CUSTOMER_FIELDS = f"""
client_id, nom, email, telephone, adresse, ville, code_postal, pays,
{day("date_inscription")} AS date_inscription, statut
"""

CLEAN_CUSTOMERS = f"SELECT livre_le, {TYPED_CUSTOMER_FIELDS} FROM ({VALIDATED_CUSTOMERS}) WHERE reason IS NULL"

PRODUCT_STOCK_ROLLUP = f"""
SELECT livre_le, produit_id, {FIRST_ATTRIBUTES},
    {TOTAL_STOCK_UNITS} AS quantite_total_stock, {TOTAL_STOCK_VALUE} AS valeur_stock, {IN_STOCK_WAREHOUSES} AS entrepots_concernes
FROM produits_raw WHERE produit_id IS NOT NULL GROUP BY livre_le, produit_id
"""

LEFT_JOIN_STOCK = "SELECT produits.*, entrepot, quantite_dispo FROM produits LEFT JOIN stocks USING (produit_id)"

LEFT_JOIN_AGGREGATE = f"""
SELECT * EXCLUDE (entrepot, quantite_dispo),
    {TOTAL_STOCK_UNITS} AS quantite_total_stock, {TOTAL_STOCK_VALUE} AS valeur_stock, {IN_STOCK_WAREHOUSES} AS entrepots_concernes
FROM ({LEFT_JOIN_STOCK}) GROUP BY ALL
"""
