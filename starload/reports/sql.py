"""The exact reports restated in DuckDB SQL, in the plainest way and not the scalable one. The tests compare the two."""

from starload.functions.sql import REVENUE, SALE_MONTH, TOTAL_STOCK_VALUE
from starload.plans.sql import SALES_STAR_EXPORT

_BUYERS = "count(DISTINCT nullif(client_id, -1))"
_UNITS_SOLD = "coalesce(sum(quantite), 0)::BIGINT"

DAILY_CHANNEL_REVENUE = f"""
SELECT *, sum(revenue) OVER (PARTITION BY canal ORDER BY date_vente RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY canal, year(date_vente) ORDER BY date_vente) AS revenue_ytd
FROM (
    SELECT date_vente, canal, count(*) AS sale_count, {_UNITS_SOLD} AS units, {REVENUE} AS revenue, {_BUYERS} AS buyers
    FROM fact_ventes WHERE date_vente IS NOT NULL GROUP BY ALL
)
"""

REVENUE_CUBE = f"""
SELECT grouping(sale_month, categorie, pays)::INTEGER AS rolled_up, sale_month, categorie, pays,
    count(*) AS sale_count, {REVENUE} AS revenue, {_BUYERS} AS buyers
FROM ({SALES_STAR_EXPORT}) GROUP BY CUBE (sale_month, categorie, pays) HAVING count(*) > 0
"""

CATEGORY_GROWTH = f"""
WITH monthly AS (
    SELECT categorie, sale_month, {REVENUE} AS revenue FROM ({SALES_STAR_EXPORT}) WHERE sale_month NOT NULL GROUP BY ALL
)
SELECT present.*, last_month.revenue AS previous_month, last_year.revenue AS previous_year,
    if(previous_month > 0, (present.revenue - previous_month)::DOUBLE / previous_month, NULL) AS month_growth,
    if(previous_year > 0, (present.revenue - previous_year)::DOUBLE / previous_year, NULL) AS year_growth
FROM monthly present
LEFT JOIN monthly last_month ON last_month.categorie IS NOT DISTINCT FROM present.categorie
    AND last_month.sale_month = present.sale_month - INTERVAL 1 MONTH
LEFT JOIN monthly last_year ON last_year.categorie IS NOT DISTINCT FROM present.categorie
    AND last_year.sale_month = present.sale_month - INTERVAL 12 MONTH
"""

TOP_PRODUCTS_BY_CATEGORY = f"""
SELECT sale_month, categorie,
    (row_number() OVER (PARTITION BY sale_month, categorie ORDER BY revenue DESC, produit_id))::INTEGER AS place,
    produit_id, nom, units, revenue
FROM (
    SELECT {SALE_MONTH} AS sale_month, categorie, produit_id, nom, {_UNITS_SOLD} AS units, {REVENUE} AS revenue
    FROM fact_ventes JOIN dim_produits USING (produit_id) WHERE date_vente IS NOT NULL AND produit_id <> -1 GROUP BY ALL
)
QUALIFY place <= 10
"""

PRODUCT_ABC_CLASSES = f"""
SELECT produit_id, revenue, place, running::DOUBLE / whole AS cumulative_share,
    CASE WHEN (running - revenue) * 100 < whole * 80 THEN 'A' WHEN (running - revenue) * 100 < whole * 95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS place, sum(revenue) OVER best_first AS running, sum(revenue) OVER () whole
    FROM (SELECT produit_id, {REVENUE} revenue FROM fact_ventes WHERE produit_id <> -1 GROUP BY ALL HAVING revenue > 0)
    WINDOW best_first AS (ORDER BY revenue DESC, produit_id)
)
"""

CUSTOMER_RFM = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT client_id, (DATE '2026-03-01' - max(date_vente))::INTEGER AS recency_days,
        count(DISTINCT date_vente) AS frequency, {REVENUE} AS monetary
    FROM fact_ventes WHERE date_vente < DATE '2026-03-01' AND client_id <> -1 GROUP BY client_id
)
"""

SIGNUP_COHORT_RETENTION = f"""
SELECT cohort_month, date_diff('month', cohort_month, {SALE_MONTH})::INTEGER AS months_since, cohort_size,
    {_BUYERS} AS buyers, buyers / cohort_size AS retention, {REVENUE} AS revenue
FROM fact_ventes JOIN (
    SELECT client_id, date_trunc('month', date_inscription)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dim_clients WHERE client_id <> -1 AND date_inscription IS NOT NULL
) USING (client_id)
WHERE months_since >= 0 GROUP BY cohort_month, months_since, cohort_size
"""

_BASKETS_CTE = """
baskets AS (
    SELECT DISTINCT client_id, date_vente, produit_id FROM fact_ventes
    WHERE date_vente IS NOT NULL AND client_id <> -1 AND produit_id <> -1
), pairs AS (
    SELECT a.produit_id AS produit_a, b.produit_id AS produit_b, count(*) AS baskets_both
    FROM baskets a JOIN baskets b USING (client_id, date_vente) WHERE a.produit_id <> b.produit_id GROUP BY ALL
)
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_BASKETS_CTE}, support AS (SELECT produit_id, count(*) AS size FROM baskets GROUP BY produit_id)
SELECT pairs.*, a.size AS baskets_a, b.size AS baskets_b,
    baskets_both / a.size AS confidence_ab, baskets_both / b.size AS confidence_ba,
    baskets_both * (SELECT count(DISTINCT (client_id, date_vente)) FROM baskets) / (a.size * b.size) AS lift
FROM pairs JOIN support a ON a.produit_id = produit_a JOIN support b ON b.produit_id = produit_b
WHERE produit_a < produit_b AND baskets_both >= 3
"""

PRODUCT_COPURCHASE_RANK = f"""
WITH RECURSIVE {_BASKETS_CTE}, nodes AS (
    SELECT produit_a AS produit_id, count(*) AS partners, sum(baskets_both) AS weight, count(*) OVER () AS size
    FROM pairs GROUP BY produit_a
), ranks AS (
    SELECT 0 AS iteration, produit_id, 1 / size AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, produit_b, 0.15 / size + 0.85 * sum(score * baskets_both / weight)
    FROM ranks JOIN nodes USING (produit_id) JOIN pairs ON produit_a = produit_id
    WHERE iteration < 20 GROUP BY iteration, produit_b, size
)
SELECT produit_id, partners, score FROM ranks JOIN nodes USING (produit_id) WHERE iteration = 20
"""

DEPOT_STOCK_VALUE = f"""
SELECT entrepot, count(DISTINCT produit_id) FILTER (listed AND quantite_dispo > 0) AS products_held,
    coalesce(sum(quantite_dispo) FILTER (listed), 0)::BIGINT AS units, {TOTAL_STOCK_VALUE} AS stock_value,
    count(*) FILTER (listed IS NULL) AS orphan_rows,
    coalesce(sum(quantite_dispo) FILTER (listed IS NULL), 0)::BIGINT AS orphan_units,
    count(*) FILTER (quantite_dispo < 0) AS negative_rows, count(*) FILTER (quantite_dispo IS NULL) AS uncounted_rows
FROM stocks LEFT JOIN (SELECT *, true AS listed FROM produits) USING (produit_id) GROUP BY entrepot
"""

STOCK_COVER_DAYS = f"""
SELECT produit_id, fournisseur, coalesce(quantite_total_stock, 0)::BIGINT AS stock, coalesce(sold, 0) AS units_28d,
    if(units_28d > 0, 28 * greatest(stock, 0) / units_28d, NULL) AS cover_days,
    CASE WHEN stock <= 0 THEN 'out' WHEN units_28d <= 0 THEN 'dead' WHEN cover_days < 14 THEN 'low' ELSE 'ok' END status
FROM dim_produits LEFT JOIN (
    SELECT produit_id, {_UNITS_SOLD} AS sold FROM fact_ventes
    WHERE date_vente BETWEEN DATE '2026-02-01' AND DATE '2026-02-28' AND produit_id <> -1 GROUP BY produit_id
) USING (produit_id)
"""
