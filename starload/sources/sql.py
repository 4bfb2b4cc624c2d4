"""The extracts restated in DuckDB SQL. The tests compare the two."""

from starload.cleaning.sql import CLEAN_CUSTOMERS
from starload.functions.sql import id_number
from starload.schemas import CUSTOMER_FIELDS, SALE_FIELDS
from starload.sources.sales_csv import NULL_MARKERS

_CELL_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_LINE_PATTERN = (
    "^" + _CELL_PATTERN + f"(?:,{_CELL_PATTERN})?" * (len(SALE_FIELDS) - 1) + "$"
)
_UNQUOTED_FIELDS = ", ".join(
    f"""if(cells.{name} LIKE '"%', replace(cells.{name}[2:-2], '""', '"'), cells.{name}) AS {name}"""
    for name in SALE_FIELDS
)
_NULL_NORMALIZED_FIELDS = ", ".join(
    f"if({name} IN {NULL_MARKERS}, NULL, {name}) AS {name}" for name in SALE_FIELDS
)

SPLIT_LINES = f"""
SELECT ligne_id, texte, NOT regexp_matches(texte, '{_LINE_PATTERN}') AS malformed, {_NULL_NORMALIZED_FIELDS}
FROM (
    SELECT ligne_id, texte, {_UNQUOTED_FIELDS}
    FROM (SELECT *, regexp_extract(texte, '{_LINE_PATTERN}', {list(SALE_FIELDS)}) AS cells FROM ventes_csv)
)
WHERE texte NOT IN ('', '{",".join(SALE_FIELDS)}')
"""

SCAN_SALES_CSV = (
    f"SELECT * EXCLUDE (texte, malformed) FROM ({SPLIT_LINES}) WHERE NOT malformed"
)

_ITEM_FIELDS = ", ".join(
    f"item ->> '{name}' AS {name}" for name in ("id", *CUSTOMER_FIELDS)
)
_RESPONSE_BODIES = """
SELECT *, if(statut_http = 200 AND json_valid(corps), corps, NULL)::JSON AS body,
    json_type(body) = 'OBJECT'
        AND coalesce(json_type(body, '$.items'), 'ARRAY') = 'ARRAY'
        AND list_has_all(['OBJECT'], json_type(body, '$.items[*]'))
        AND coalesce(json_type(body, '$.total_pages'), 'BIGINT') IN ('BIGINT', 'UBIGINT') AS usable
FROM api_reponses
"""

EXPLODE_PAGE_ITEMS = f"""
SELECT reponse_id, position::INTEGER AS position, {_ITEM_FIELDS}
FROM (
    SELECT reponse_id, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM (SELECT reponse_id, json_extract(body, '$.items[*]') AS items FROM ({_RESPONSE_BODIES}) WHERE usable)
)
"""

FETCHED_PAGES = f"""
WITH RECURSIVE attempts AS (
    SELECT *, statut_http = 200 OR (statut_http >= 400 AND statut_http <> 429) AS decides
    FROM ({_RESPONSE_BODIES}) QUALIFY row_number() OVER (PARTITION BY collecte_id, page ORDER BY reponse_id) <= 5
), used AS (
    SELECT * FROM attempts
    QUALIFY coalesce(reponse_id <= min(reponse_id) FILTER (decides) OVER (PARTITION BY collecte_id, page), true)
), asked AS (
    SELECT collecte_id, page, max(reponse_id) AS reponse_id, count(*) AS requests,
        count(*) FILTER (statut_http = 429) AS throttled,
        sum(if(regexp_full_match(retry_after, '[0-9]{{1,9}}'), try_cast(retry_after AS INTEGER), 2))
            FILTER (statut_http = 429) AS waited,
        max(coalesce(json_array_length(body, '$.items'), 0)) FILTER (usable) AS items,
        max(coalesce(try_cast(body ->> 'total_pages' AS BIGINT), 1)) FILTER (usable) AS total_pages,
        CASE
            WHEN bool_or(usable) THEN if(page >= total_pages, 'complete', 'more')
            WHEN bool_or(statut_http = 200) THEN 'bad_body'
            WHEN bool_or(decides) THEN 'http_error'
            WHEN count(*) = 5 THEN 'exhausted'
        END AS state
    FROM used GROUP BY collecte_id, page
), walk AS (
    SELECT DISTINCT collecte_id, 1 AS page FROM api_reponses
    UNION ALL
    SELECT collecte_id, page + 1 FROM walk JOIN asked USING (collecte_id, page) WHERE state = 'more'
)
SELECT *, arg_max(coalesce(state, 'missing'), page) OVER (PARTITION BY collecte_id) AS outcome
FROM walk LEFT JOIN asked USING (collecte_id, page)
"""

CUSTOMER_FETCH_REPORT = f"""
SELECT collecte_id, outcome, count(items) AS pages_read, coalesce(sum(items), 0)::BIGINT AS items_read,
    coalesce(sum(requests), 0)::BIGINT AS requests, coalesce(sum(throttled), 0)::BIGINT AS throttled,
    coalesce(sum(waited), 0)::BIGINT AS wait_seconds
FROM ({FETCHED_PAGES}) GROUP BY collecte_id, outcome
"""

SCAN_CUSTOMER_PAGES = f"""
SELECT collecte_id, page, position, {id_number("id")} AS client_id, {", ".join(CUSTOMER_FIELDS)}
FROM ({FETCHED_PAGES}) JOIN ({EXPLODE_PAGE_ITEMS}) USING (reponse_id) WHERE outcome = 'complete'
"""

STAGE_JSON_RECORDS = f"SELECT * REPLACE (date_inscription::VARCHAR AS date_inscription) FROM ({CLEAN_CUSTOMERS})"
