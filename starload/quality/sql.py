"""DuckDB SQL equivalents of the quality checks and diagnostics, used as reference results in the tests."""

from starload.cleaning.sql import (
    CLEAN_CUSTOMERS,
    CLEAN_SALES,
    VALIDATED_CUSTOMERS,
    VALIDATED_SALES,
    LEFT_JOIN_AGGREGATE,
    PRODUCT_STOCK_ROLLUP,
)
from starload.functions.sql import (
    REVENUE,
    SALE_MONTH,
    changed_fields,
    day,
    id_number,
    number,
)
from starload.schemas import CUSTOMER_FIELDS, DIM_PRODUCTS, PRODUCT_FIELDS, SALE_FIELDS
from starload.sources.sql import SPLIT_LINES
from starload.warehouse.sql import VIOLATION_PREDICATES

_REQUIRED_COLUMNS = {
    "fact_ventes": ("date_vente", "quantite", "prix_unitaire", "canal"),
    "dim_clients": ("nom",),
    "dim_produits": ("nom",),
}


def checks(prefix: str = "") -> str:
    """Build the SQL for the nine warehouse quality checks, prepending ``prefix`` to the name of each table read."""
    not_empty = [
        f"""SELECT '{table}' AS table_name, 'not_empty' AS check_name, '*' AS column_name,
            count(*) AS observed, observed > 0 AS passed FROM {prefix}{table}"""
        for table in _REQUIRED_COLUMNS
    ]
    not_null = [
        f"SELECT '{table}', 'not_null', '{name}', count(*), count(*) = 0 FROM {prefix}{table} WHERE {name} IS NULL"
        for table, columns in _REQUIRED_COLUMNS.items()
        for name in columns
    ]
    return " UNION ALL ".join(not_empty + not_null)


QUALITY_GATE = checks()

COUNT_ROWS = f"SELECT table_name, observed AS row_count FROM ({QUALITY_GATE}) WHERE check_name = 'not_empty'"

COUNT_NULLS = f"""
SELECT table_name, column_name, observed AS null_count FROM ({QUALITY_GATE}) WHERE check_name = 'not_null'
"""


def _violations_sql(table: str, raw_table: str, cleaned_sql: str) -> str:
    counts = ", ".join(
        f"count(sent) FILTER ({predicate}) AS {name}"
        for name, predicate in VIOLATION_PREDICATES[table].items()
    )
    return f"""
    SELECT '{table}' AS table_name, livre_le, column_name, rows_checked, violations,
        max(violations) OVER (PARTITION BY livre_le) > 0 AS refused
    FROM (
        SELECT livre_le, count(sent) AS rows_checked, {counts}
        FROM (SELECT DISTINCT livre_le FROM {raw_table}) LEFT JOIN (SELECT *, true AS sent FROM ({cleaned_sql})) USING (livre_le)
        GROUP BY livre_le
    ) UNPIVOT (violations FOR column_name IN ({", ".join(VIOLATION_PREDICATES[table])}))
    """


ENFORCE_CONSTRAINTS = " UNION ALL ".join(
    [
        _violations_sql("fact_ventes", "ventes_raw", CLEAN_SALES),
        _violations_sql("dim_clients", "clients_raw", CLEAN_CUSTOMERS),
        _violations_sql("dim_produits", "produits_raw", PRODUCT_STOCK_ROLLUP),
    ]
)

CLEANING_METRICS = f"""
SELECT feed, livre_le, count(*) AS rows_read,
    count(*) FILTER (reason = 'duplicate') AS duplicate,
    count(*) FILTER (reason = 'bad_date') AS bad_date,
    count(*) FILTER (reason = 'bad_quantity') AS bad_quantity,
    count(*) FILTER (reason = 'missing_required') AS missing_required,
    count(*) FILTER (reason = 'bad_type') AS bad_type,
    count(*) FILTER (reason IS NULL) AS kept
FROM (
    SELECT 'ventes' AS feed, livre_le, reason FROM ({VALIDATED_SALES})
    UNION ALL
    SELECT 'clients', livre_le, reason FROM ({VALIDATED_CUSTOMERS})
)
GROUP BY feed, livre_le
"""

DELIVERY_ANOMALIES = f"""
SELECT *, coalesce(rows_read NOT BETWEEN 0.5 * usual_rows AND 1.5 * usual_rows, false) AS volume_alert,
    coalesce(round(reject_share - usual_reject_share, 14) > 0.1, false) AS reject_alert
FROM (
    SELECT *, median(rows_read) OVER recent AS usual_rows, median(reject_share) OVER recent AS usual_reject_share
    FROM (
        SELECT livre_le, count(*) AS rows_read, count(reason) / count(*) AS reject_share
        FROM ({VALIDATED_SALES}) GROUP BY livre_le
    )
    WINDOW recent AS (ORDER BY livre_le ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
"""

VALIDATED_LINES = f"""
SELECT *,
    CASE
        WHEN malformed THEN 'malformed'
        WHEN sale IS NOT NULL AND ligne_id > min(ligne_id) OVER (PARTITION BY exact_sale) THEN 'duplicate'
        WHEN sale_date IS NULL THEN 'bad_date'
        WHEN quantity IS NULL OR quantity < 0 THEN 'bad_quantity'
        WHEN vente_id IS NULL OR canal IS NULL OR price IS NULL THEN 'missing_required'
        WHEN sale IS NULL OR sale <> exact_sale OR quantity <> trunc(quantity) THEN 'bad_type'
        WHEN (produit_id IS NOT NULL AND product IS NULL) OR (client_id IS NOT NULL AND buyer IS NULL) THEN 'bad_type'
    END AS reason
FROM (
    SELECT *, {id_number("vente_id")} AS sale, {number("vente_id", 25)} AS exact_sale, {day("date_vente")} AS sale_date,
        {id_number("produit_id")} AS product, {id_number("client_id")} AS buyer,
        {number("quantite")} AS quantity, {number("prix_unitaire")} AS price
    FROM ({SPLIT_LINES})
)
"""

SALES_REJECTED_ROWS = (
    f"SELECT ligne_id, texte, reason FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL"
)

CUSTOMER_REJECTED_ROWS = f"""
SELECT ligne_id, livre_le, id, nom, reason, if(reason = 'duplicate', first_ligne_id, NULL) AS kept_ligne_id
FROM ({VALIDATED_CUSTOMERS}) WHERE reason IS NOT NULL
"""

REJECTED_ROWS = f"""
SELECT ligne_id, livre_le, {", ".join(SALE_FIELDS)}, reason FROM ({VALIDATED_SALES}) WHERE reason IS NOT NULL
"""

SALES_DUPLICATE_CONFLICTS = f"""
SELECT livre_le, vente_id, count(*) AS copies, min(ligne_id) AS first_ligne_id,
    count(DISTINCT row(date_vente, produit_id, client_id, quantite, prix_unitaire, canal)) AS versions,
    count(*) FILTER (fault IS NULL) AS valid_copies, valid_copies > 0 AND count(reason) = copies AS sale_lost
FROM ({VALIDATED_SALES}) WHERE vente_id IS NOT NULL GROUP BY livre_le, vente_id HAVING count(*) > 1
"""

_RAW_COLUMNS = {
    "ventes_raw": SALE_FIELDS,
    "clients_raw": ("id", *CUSTOMER_FIELDS),
    "produits_raw": ("produit_id", *PRODUCT_FIELDS, "entrepot", "quantite_dispo"),
}
_NON_TEXT_COLUMNS = (
    "vente_id",
    "produit_id",
    "client_id",
    "prix_catalogue",
    "actif",
    "quantite_dispo",
)

RAW_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        coalesce(max(frequency), 0) AS top_count,
        if({name in _NON_TEXT_COLUMNS}, NULL, count(*) FILTER (regexp_full_match({name}::VARCHAR, ' *'))) AS blank_count,
        if({name in _NON_TEXT_COLUMNS}, NULL, coalesce(max(length({name}::VARCHAR)), 0))::INTEGER AS max_length
    FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS frequency FROM {table})
    """ for table, columns in _RAW_COLUMNS.items() for name in columns)

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS column_name, {SALE_MONTH} AS sale_month,
        if(coalesce(sale.{key}, -1) = -1, 'unknown', if(dim.{key} IS NULL, 'orphan', 'matched')) AS status,
        count(*) AS sale_count, count(DISTINCT nullif(sale.{key}, -1)) AS distinct_keys, {REVENUE} AS revenue
    FROM fact_ventes sale LEFT JOIN {table} dim ON sale.{key} = dim.{key} GROUP BY ALL
    """ for table, key in (("dim_produits", "produit_id"), ("dim_clients", "client_id"))
)

STALE_DIMENSION_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, dim.{key} AS member_id, dim.nom, dim.date_modification,
        count(vente_id) AS sale_count, max(date_vente) AS last_sale
    FROM {table} dim
    ANTI JOIN (SELECT {source_key_expr} AS sent FROM {raw_table} WHERE livre_le = (SELECT max(livre_le) FROM {raw_table})) ON sent = dim.{key}
    LEFT JOIN fact_ventes sale ON nullif(sale.{key}, -1) = dim.{key}
    GROUP BY ALL
    """
    for table, key, raw_table, source_key_expr in (
        ("dim_clients", "client_id", "clients_raw", id_number("id")),
        ("dim_produits", "produit_id", "produits_raw", "produit_id"),
    )
)

PRODUCT_RECONCILIATION = f"""
SELECT * FROM (
    SELECT coalesce(old.produit_id, new.produit_id) AS produit_id,
        if(old.produit_id IS NULL, 'only_source', if(new.produit_id IS NULL, 'only_warehouse', 'different')) AS status,
        if(status = 'different', {changed_fields(*DIM_PRODUCTS.attribute_names)}, '') AS changed_fields,
        coalesce(new.quantite_total_stock, 0) - coalesce(old.quantite_total_stock, 0) AS stock_change,
        (coalesce(new.valeur_stock, 0) - coalesce(old.valeur_stock, 0))::DECIMAL(38, 2) AS value_change
    FROM dim_produits old FULL JOIN ({LEFT_JOIN_AGGREGATE}) new ON old.produit_id = new.produit_id
) WHERE status <> 'different' OR changed_fields <> ''
"""

SALE_ID_GAPS = """
SELECT low + 1 AS gap_start, high - 1 AS gap_end, (high::HUGEINT - low - 1)::DECIMAL(20, 0) AS missing_ids,
    date_before, date_after, count(vente_id) AS pending_ids
FROM (
    SELECT lag(vente_id) OVER by_id AS low, vente_id AS high,
        lag(date_vente) OVER by_id AS date_before, date_vente AS date_after
    FROM fact_ventes WINDOW by_id AS (ORDER BY vente_id) QUALIFY high::HUGEINT - low > 1
) LEFT JOIN (SELECT DISTINCT vente_id FROM ventes_raw) ON vente_id > low AND vente_id < high
GROUP BY ALL
"""

SALE_PRICE_OUTLIERS = """
SELECT vente_id, produit_id, prix_unitaire, median_price, priced_sales,
    CASE
        WHEN prix_unitaire <= 0 THEN 'not_positive'
        WHEN 5 * prix_unitaire < median_price THEN 'low'
        WHEN prix_unitaire > 5 * median_price THEN 'high'
    END AS outlier_type
FROM fact_ventes JOIN (
    SELECT produit_id, count(*) AS priced_sales, list_sort(list(prix_unitaire))[(count(*) + 1) // 2] AS median_price
    FROM fact_ventes WHERE produit_id <> -1 AND prix_unitaire > 0 GROUP BY produit_id HAVING count(*) >= 5
) USING (produit_id)
WHERE outlier_type IS NOT NULL
"""
