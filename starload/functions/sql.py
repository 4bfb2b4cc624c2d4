"""The expressions restated in DuckDB SQL. The tests compare the two."""


def _trim_whitespace(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(13))"


def number(text: str, digits: int = 18) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"if(regexp_full_match({_trim_whitespace(text)}, '{pattern}'), try_cast({text} AS DECIMAL({digits}, 6)), NULL)"


def id_number(text: str) -> str:
    return f"try_cast(trunc({number(text, 25)}) AS BIGINT)"


def day(text: str) -> str:
    text = _trim_whitespace(text)
    return f"""CASE
        WHEN contains({text}, '0000') THEN NULL
        WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({text}, '%Y-%m-%d')
        WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({text}, '%d/%m/%Y')
    END::DATE"""


def round_to_cents(amount: str) -> str:
    return f"if(abs({amount}) % 0.02 = 0.005, {amount} - sign({amount}) * 0.005, round({amount}, 2))::DECIMAL(38, 2)"


def changed_fields(*fields: str) -> str:
    tests = ", ".join(
        f"if(old.{name} IS DISTINCT FROM new.{name}, '{name}', NULL)" for name in fields
    )
    return f"concat_ws(',', {tests})"


TOTAL_STOCK_UNITS = "coalesce(sum(quantite_dispo), 0)::BIGINT"
TOTAL_STOCK_VALUE = (
    "coalesce(sum(quantite_dispo * prix_catalogue::DECIMAL(24, 2)), 0)::DECIMAL(38, 2)"
)
IN_STOCK_WAREHOUSES = "coalesce(string_agg(DISTINCT entrepot, ', ' ORDER BY entrepot) FILTER (quantite_dispo > 0), '')"
FIRST_ATTRIBUTES = ", ".join(
    f"first({name} ORDER BY ligne_id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("nom", "categorie", "prix_catalogue", "fournisseur", "actif")
)
REVENUE = "coalesce(sum(montant_total), 0)::DECIMAL(38, 2)"
SALE_MONTH = "date_trunc('month', date_vente)::DATE"

PARSED_SALE_DATES = (
    f"SELECT ligne_id, date_vente, {day('date_vente')} AS sale_date FROM ventes_raw"
)

ISO_SIGNUP_DATES = f"SELECT ligne_id, date_inscription, {day('date_inscription')}::VARCHAR AS iso_date FROM clients_raw"

PARSED_SALE_NUMBERS = f"""
SELECT ligne_id, quantite, prix_unitaire, {number("quantite")} AS quantity, {number("prix_unitaire")} AS price
FROM ventes_raw
"""

RAW_SALE_AMOUNTS = f"""
SELECT ligne_id, quantity, price, {round_to_cents("quantity::DECIMAL(19, 6) * price")} AS montant_total
FROM ({PARSED_SALE_NUMBERS})
"""

ROUNDED_SALE_PRICES = f"SELECT ligne_id, price, {round_to_cents('price')} AS rounded FROM ({PARSED_SALE_NUMBERS})"

TRUNCATED_CHANNELS = (
    "SELECT ligne_id, canal, left(canal, 50) AS truncated FROM ventes_raw"
)

CATALOGUE_AS_TEXT = "SELECT COLUMNS(*)::VARCHAR FROM produits"

UNITS_PER_PRODUCT = f"SELECT produit_id, {TOTAL_STOCK_UNITS} AS quantite_total_stock FROM stocks GROUP BY ALL"

DEPOTS_PER_PRODUCT = f"SELECT produit_id, {IN_STOCK_WAREHOUSES} AS entrepots_concernes FROM stocks GROUP BY ALL"

VALUE_PER_DELIVERED_PRODUCT = f"SELECT livre_le, produit_id, {TOTAL_STOCK_VALUE} AS valeur_stock FROM produits_raw GROUP BY ALL"

FIRST_PRODUCT_ATTRIBUTES = (
    f"SELECT livre_le, produit_id, {FIRST_ATTRIBUTES} FROM produits_raw GROUP BY ALL"
)
