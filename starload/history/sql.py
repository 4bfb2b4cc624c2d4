"""The history queries restated in DuckDB SQL. The tests compare the two."""

from starload.cleaning.sql import (
    CLEAN_CUSTOMERS,
    CLEAN_SALES,
    VALIDATED_SALES,
    PRODUCT_STOCK_ROLLUP,
)
from starload.functions.sql import TOTAL_STOCK_UNITS, changed_fields
from starload.plans.sql import SALES_BACKFILL
from starload.schemas import CUSTOMER_FIELDS, FACT_SALES, PRODUCT_FIELDS
from starload.warehouse.sql import build_valid_batches_sql

_CUSTOMER_COLUMNS = ", ".join(CUSTOMER_FIELDS)
_SALE_COLUMNS = ", ".join(FACT_SALES.attribute_names)


def _calendar_sql(raw: str) -> str:
    return f"SELECT livre_le, row_number() OVER (ORDER BY livre_le) AS step FROM (SELECT DISTINCT livre_le FROM {raw})"


def _scd2_sql(snapshots: str, key: str, fields: str) -> str:
    return f"""
    SELECT {key}, (row_number() OVER by_delivery)::INTEGER AS version, livre_le AS valid_from,
        lead(livre_le) OVER by_delivery AS valid_to, valid_to IS NULL AS is_current, {fields}
    FROM (
        SELECT * FROM (SELECT *, json_array({fields}) AS state FROM ({snapshots}))
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {key} ORDER BY livre_le)
    )
    WINDOW by_delivery AS (PARTITION BY {key} ORDER BY livre_le)
    """


CUSTOMER_CHANGE_FEED = f"""
WITH calendar AS ({_calendar_sql("clients_raw")}), snapshots AS (
    SELECT step, client_id, {_CUSTOMER_COLUMNS} FROM ({CLEAN_CUSTOMERS}) JOIN calendar USING (livre_le)
    UNION ALL
    SELECT 0, client_id, {_CUSTOMER_COLUMNS} FROM dim_clients
)
SELECT * FROM (
    SELECT livre_le, coalesce(new.client_id, old.client_id) AS client_id,
        CASE WHEN old.step IS NULL THEN 'insert' WHEN new.step IS NULL THEN 'delete' ELSE 'update' END AS change_type,
        if(change_type = 'update', {changed_fields(*CUSTOMER_FIELDS)}, '') AS changed_fields,
        {", ".join(f"if(new.step IS NULL, old.{name}, new.{name}) AS {name}" for name in CUSTOMER_FIELDS)}
    FROM snapshots old FULL JOIN snapshots new ON new.client_id = old.client_id AND new.step = old.step + 1
    JOIN calendar ON calendar.step = coalesce(new.step, old.step + 1)
) WHERE change_type <> 'update' OR changed_fields <> ''
"""

CUSTOMER_HISTORY = _scd2_sql(CLEAN_CUSTOMERS, "client_id", _CUSTOMER_COLUMNS)

PRODUCT_HISTORY = _scd2_sql(
    PRODUCT_STOCK_ROLLUP, "produit_id", ", ".join(PRODUCT_FIELDS)
)

STOCK_MOVEMENTS = f"""
WITH calendar AS ({_calendar_sql("produits_raw")}), levels AS (
    SELECT step, produit_id, entrepot, {TOTAL_STOCK_UNITS} AS units
    FROM produits_raw JOIN calendar USING (livre_le) WHERE produit_id IS NOT NULL GROUP BY ALL
)
SELECT livre_le, coalesce(new.produit_id, old.produit_id) AS produit_id, coalesce(new.entrepot, old.entrepot) entrepot,
    coalesce(old.units, 0) AS units_before, coalesce(new.units, 0) AS units_after, units_after - units_before movement
FROM levels old
FULL JOIN levels new
    ON new.step = old.step + 1 AND new.produit_id = old.produit_id AND new.entrepot IS NOT DISTINCT FROM old.entrepot
JOIN calendar ON calendar.step = coalesce(new.step, old.step + 1)
WHERE calendar.step > 1 AND movement <> 0
"""

STOCKOUT_SPELLS = f"""
WITH calendar AS ({_calendar_sql("produits_raw")}), levels AS (
    SELECT step, livre_le, produit_id, {TOTAL_STOCK_UNITS} AS units
    FROM produits_raw JOIN calendar USING (livre_le) WHERE produit_id IS NOT NULL GROUP BY ALL
), spells AS (
    SELECT produit_id, min(livre_le) AS first_out, max(livre_le) AS last_out, count(*)::INTEGER AS deliveries,
        max(step) + 1 AS step
    FROM (SELECT *, step - rank() OVER (PARTITION BY produit_id ORDER BY step) AS spell FROM levels WHERE units <= 0)
    GROUP BY produit_id, spell
)
SELECT produit_id, first_out, last_out, deliveries, calendar.livre_le AS ended_at,
    CASE WHEN ended_at IS NULL THEN 'open' WHEN units IS NULL THEN 'delisted' ELSE 'restocked' END AS ending
FROM spells LEFT JOIN calendar USING (step) LEFT JOIN levels USING (step, produit_id)
"""

SALES_LOAD_AUDIT = f"""
WITH sent AS ({CLEAN_SALES}), versions AS (
    SELECT vente_id, livre_le, {_SALE_COLUMNS} FROM ({build_valid_batches_sql(FACT_SALES, "FROM sent")})
    UNION ALL
    SELECT vente_id, NULL, {_SALE_COLUMNS} FROM fact_ventes
), effects AS (
    SELECT livre_le, count(*) FILTER (previous IS NULL) AS inserted,
        count(*) FILTER (previous <> state) AS changed, count(*) FILTER (previous = state) AS unchanged
    FROM (
        SELECT *, lag(state) OVER (PARTITION BY vente_id ORDER BY livre_le NULLS FIRST) AS previous
        FROM (SELECT *, json_array({_SALE_COLUMNS})::VARCHAR AS state FROM versions)
    ) GROUP BY livre_le
)
SELECT livre_le, coalesce(size, 0) AS rows_sent, size IS NOT NULL AND inserted IS NULL AS refused,
    coalesce(inserted, 0) AS inserted, coalesce(changed, 0) AS changed, coalesce(unchanged, 0) AS unchanged,
    ((SELECT count(*) FROM fact_ventes) + sum(coalesce(inserted, 0)) OVER (ORDER BY livre_le))::BIGINT AS table_rows
FROM (SELECT DISTINCT livre_le FROM ventes_raw)
LEFT JOIN (SELECT livre_le, count(*) AS size FROM sent GROUP BY livre_le) USING (livre_le)
LEFT JOIN effects USING (livre_le)
"""

REVENUE_RESTATEMENTS = f"""
SELECT date_vente, canal, count(*) FILTER (NOT is_after) AS sales_before, count(*) FILTER (is_after) AS sales_after,
    coalesce(sum(montant_total) FILTER (NOT is_after), 0) AS revenue_before,
    coalesce(sum(montant_total) FILTER (is_after), 0) AS revenue_after,
    revenue_after - revenue_before AS revenue_change,
    count(*) FILTER (vente_id NOT IN (SELECT vente_id FROM fact_ventes)) AS late_sales
FROM (SELECT *, false AS is_after FROM fact_ventes UNION ALL SELECT *, true FROM ({SALES_BACKFILL}))
WHERE date_vente <= (SELECT max(date_vente) FROM fact_ventes)
GROUP BY date_vente, canal HAVING sales_before <> sales_after OR revenue_change <> 0 OR late_sales > 0
"""

SALES_ARRIVAL_LAG = f"""
SELECT *, sum(sale_count) OVER (channel ORDER BY lag_days) / sum(sale_count) OVER channel AS cumulative_share
FROM (
    SELECT canal, (livre_le::DATE - date_vente)::INTEGER AS lag_days, count(*) AS sale_count
    FROM (SELECT * FROM ({CLEAN_SALES}) QUALIFY livre_le = min(livre_le) OVER (PARTITION BY vente_id))
    ANTI JOIN fact_ventes USING (vente_id) GROUP BY ALL
)
WINDOW channel AS (PARTITION BY canal)
"""

SALES_NEVER_LOADED = f"""
SELECT vente_id, count(*) AS deliveries, min(livre_le) AS first_delivered, max(livre_le) AS last_delivered,
    arg_max(coalesce(fault, 'refused_delivery'), livre_le) AS reason
FROM ({VALIDATED_SALES}) ANTI JOIN ({SALES_BACKFILL}) USING (vente_id)
WHERE vente_id IS NOT NULL AND ligne_id = first_ligne_id GROUP BY vente_id
"""

SALES_AGAINST_CATALOGUE_PRICE = f"""
SELECT *, (quantite * prix_catalogue - montant_total)::DECIMAL(38, 2) AS discount
FROM (
    SELECT vente_id, date_vente, sale.produit_id, quantite, montant_total, listed.livre_le AS priced_at,
        if(priced_at IS NULL, dim.prix_catalogue, listed.prix_catalogue) AS prix_catalogue
    FROM (SELECT * FROM ({CLEAN_SALES}) QUALIFY livre_le = max(livre_le) OVER (PARTITION BY vente_id)) sale
    LEFT JOIN dim_produits dim ON dim.produit_id = nullif(sale.produit_id, -1)
    LEFT JOIN ({PRODUCT_STOCK_ROLLUP}) listed
        ON listed.produit_id = nullif(sale.produit_id, -1) AND listed.livre_le::DATE <= date_vente
    QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY listed.livre_le DESC) = 1
)
"""
