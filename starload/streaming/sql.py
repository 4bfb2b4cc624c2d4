"""The final results of the streaming jobs restated in DuckDB SQL. The tests compare the two."""

from starload.cleaning.sql import (
    CLEAN_CUSTOMERS,
    CLEAN_SALES,
    VALIDATED_SALES,
    PRODUCT_STOCK_ROLLUP,
)
from starload.functions.sql import REVENUE, TOTAL_STOCK_UNITS
from starload.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from starload.warehouse.sql import build_valid_batches_sql, build_upsert_sql

INCREMENTAL_SALES_LOAD = build_upsert_sql(FACT_SALES, CLEAN_SALES)

INCREMENTAL_CUSTOMER_LOAD = build_upsert_sql(DIM_CUSTOMERS, CLEAN_CUSTOMERS)

INCREMENTAL_PRODUCT_LOAD = build_upsert_sql(DIM_PRODUCTS, PRODUCT_STOCK_ROLLUP)

STREAM_DAILY_REVENUE = f"""
SELECT date_vente, canal, count(*) AS sale_count, sum(quantite)::BIGINT AS units, {REVENUE} AS revenue
FROM (SELECT * FROM ({build_valid_batches_sql(FACT_SALES, CLEAN_SALES)}) QUALIFY livre_le = max(livre_le) OVER (PARTITION BY vente_id))
GROUP BY ALL
"""

STREAM_QUALITY_WINDOWS = f"""
SELECT (livre_le::DATE - days_back::INTEGER)::TIMESTAMP AS window_start, canal, count(*) AS rows_read,
    count(*) FILTER (sale_date IS NULL) AS bad_dates,
    count(*) FILTER (quantity IS NULL OR quantity < 0 OR quantity <> trunc(quantity)) AS bad_quantities,
    count(*) FILTER (price IS NULL) AS bad_prices,
    count(*) FILTER (vente_id IS NULL OR produit_id IS NULL OR client_id IS NULL) AS missing_keys,
    count(*) FILTER (livre_le::DATE - sale_date > 14) AS old_sales
FROM (SELECT *, unnest(range(7)) AS days_back FROM ({VALIDATED_SALES})) GROUP BY ALL
"""

STREAM_NEW_SALES_ENRICHED = f"""
SELECT vente_id, livre_le, date_vente, sale.produit_id, sale.client_id, canal,
    montant_total::DECIMAL(12, 2) AS montant_total, categorie, pays
FROM ({build_valid_batches_sql(FACT_SALES, CLEAN_SALES)}) sale
ANTI JOIN fact_ventes USING (vente_id)
LEFT JOIN dim_produits product ON product.produit_id = nullif(sale.produit_id, -1)
LEFT JOIN dim_clients buyer ON buyer.client_id = nullif(sale.client_id, -1)
QUALIFY livre_le = min(livre_le) OVER (PARTITION BY vente_id)
"""

STREAM_STOCK_ALERTS = f"""
SELECT produit_id, livre_le,
    CASE
        WHEN units_after <= 0 AND coalesce(units_before, 1) > 0 THEN 'out'
        WHEN units_after > 0 AND units_before <= 0 THEN 'back'
    END AS alert,
    units_before, units_after
FROM (
    SELECT *, coalesce(lag(units_after) OVER by_delivery, quantite_total_stock) AS units_before
    FROM (SELECT livre_le, produit_id, {TOTAL_STOCK_UNITS} AS units_after FROM produits_raw WHERE produit_id NOT NULL GROUP BY ALL)
    LEFT JOIN dim_produits USING (produit_id)
    WINDOW by_delivery AS (PARTITION BY produit_id ORDER BY livre_le)
)
WHERE alert IS NOT NULL
"""
