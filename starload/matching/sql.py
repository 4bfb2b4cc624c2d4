"""Account matching restated in DuckDB SQL by brute force. The tests compare the two."""

CUSTOMER_DUPLICATE_GROUPS = """
WITH RECURSIVE contacts AS (
    SELECT client_id, lower(trim(email, ' ')) AS contact FROM dim_clients WHERE contains(email, '@')
    UNION ALL
    SELECT client_id, regexp_replace(telephone, '[^0-9]', '', 'g') AS digits FROM dim_clients WHERE length(digits) >= 9
), reach AS (
    SELECT client_id, client_id AS linked FROM dim_clients
    UNION
    SELECT reach.client_id, other.client_id
    FROM reach JOIN contacts own ON own.client_id = linked JOIN contacts other USING (contact)
)
SELECT client_id, min(linked) AS group_id, count(*) AS group_size FROM reach GROUP BY client_id
"""

_LATEST_FIRST = "date_modification DESC, client_id DESC"


def _latest_non_null_sql(*names: str) -> str:
    return ", ".join(
        f"first({name} ORDER BY {name} IS NULL, {_LATEST_FIRST}) AS {name}"
        for name in names
    )


def _latest_address_sql(*names: str) -> str:
    return ", ".join(
        f"first({name} ORDER BY adresse IS NULL, {_LATEST_FIRST}) AS {name}"
        for name in names
    )


MERGE_CUSTOMER_ACCOUNTS = f"""
SELECT group_id AS client_id, * EXCLUDE (group_id) FROM (
    SELECT group_id, count(*) AS accounts, {_latest_non_null_sql("nom", "email", "telephone")},
        {_latest_address_sql("adresse", "ville", "code_postal", "pays")},
        min(date_inscription) AS date_inscription, {_latest_non_null_sql("statut")},
        coalesce(sum(sales), 0)::BIGINT AS sale_count, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS revenue
    FROM (
        WITH dim_clients AS (SELECT * FROM main.dim_clients WHERE client_id <> -1)
        SELECT * FROM ({CUSTOMER_DUPLICATE_GROUPS}) JOIN dim_clients USING (client_id)
    )
    LEFT JOIN (SELECT client_id, count(*) AS sales, sum(montant_total) AS amount FROM fact_ventes GROUP BY client_id)
        USING (client_id)
    GROUP BY group_id
)
"""

# DuckDB counts edits in bytes, so each pair of names is first rewritten in an ASCII alphabet of its own.
CUSTOMER_NAME_MATCHES = """
WITH named AS (
    SELECT client_id, code_postal, lower(trim(nom, ' ')) AS spelling FROM dim_clients
    WHERE length(spelling) >= 6 AND code_postal <> ''
), pairs AS (
    SELECT a.client_id AS client_a, b.client_id AS client_b, code_postal, a.spelling AS name_a, b.spelling AS name_b,
        array_to_string(list_sort(list_distinct(string_split(name_a || name_b, ''))), '') AS letters,
        (SELECT string_agg(chr(code::INTEGER), '' ORDER BY code) FROM range(1, 128) codes(code)) AS alphabet
    FROM named a JOIN named b USING (code_postal)
    WHERE a.client_id < b.client_id AND abs(length(a.spelling) - length(b.spelling)) <= 2
)
SELECT client_a, client_b, code_postal,
    levenshtein(translate(name_a, letters, alphabet), translate(name_b, letters, alphabet))::INTEGER AS distance
FROM pairs WHERE distance <= 2
"""
