"""Source and warehouse table schemas for the retail data model.

Table and column names are in French to match the source systems. See the README for a glossary.
"""

from __future__ import annotations

from starload.warehouse.spec import Field, TableSpec

LINE_ID = "ligne_id"
DELIVERED_AT = "livre_le"

SALE_FIELDS = (
    "vente_id",
    "date_vente",
    "produit_id",
    "client_id",
    "quantite",
    "prix_unitaire",
    "canal",
)
CUSTOMER_FIELDS = (
    "nom",
    "email",
    "telephone",
    "adresse",
    "ville",
    "code_postal",
    "pays",
    "date_inscription",
    "statut",
)
PRODUCT_FIELDS = ("nom", "categorie", "prix_catalogue", "fournisseur", "actif")

FACT_SALES = TableSpec(
    name="fact_ventes",
    key=Field("vente_id", "bigint", required=True),
    attributes=(
        Field("date_vente", "date", required=True),
        Field("produit_id", "bigint"),
        Field("client_id", "bigint"),
        Field("quantite", "int", required=True),
        Field("prix_unitaire", "decimal(10,2)", required=True),
        Field("canal", "string", required=True, max_length=50),
        Field("montant_total", "decimal(12,2)"),
    ),
)

DIM_CUSTOMERS = TableSpec(
    name="dim_clients",
    key=Field("client_id", "bigint", required=True),
    attributes=(
        Field("nom", "string", required=True, max_length=255),
        Field("email", "string", max_length=255),
        Field("telephone", "string", max_length=20),
        Field("adresse", "string", max_length=255),
        Field("ville", "string"),
        Field("code_postal", "string", max_length=10),
        Field("pays", "string", max_length=100),
        Field("date_inscription", "date"),
        Field("statut", "string", max_length=20),
    ),
)

DIM_PRODUCTS = TableSpec(
    name="dim_produits",
    key=Field("produit_id", "bigint", required=True),
    attributes=(
        Field("nom", "string", required=True, max_length=255),
        Field("categorie", "string", max_length=100),
        Field("prix_catalogue", "decimal(10,2)"),
        Field("fournisseur", "string", max_length=255),
        Field("actif", "boolean"),
        Field("quantite_total_stock", "int", default=0),
        Field("valeur_stock", "decimal(15,2)", default=0),
        Field("entrepots_concernes", "string", default=""),
    ),
)

_DELIVERY_SCHEMA = f"{LINE_ID} bigint, {DELIVERED_AT} timestamp_ntz"
_CATALOGUE_SCHEMA = "produit_id bigint, nom string, categorie string, prix_catalogue decimal(10,2), fournisseur string, actif boolean"

TABLE_SCHEMAS = {
    "ventes_csv": f"{LINE_ID} bigint, texte string",
    "api_reponses": (
        "reponse_id bigint, collecte_id bigint, page int, statut_http int, retry_after string, corps string"
    ),
    "produits": _CATALOGUE_SCHEMA,
    "stocks": "produit_id bigint, entrepot string, quantite_dispo int",
    "ventes_raw": (
        f"{_DELIVERY_SCHEMA}, vente_id bigint, date_vente string, produit_id bigint, client_id bigint, "
        "quantite string, prix_unitaire string, canal string"
    ),
    "clients_raw": ", ".join(
        [_DELIVERY_SCHEMA, *(f"{name} string" for name in ("id", *CUSTOMER_FIELDS))]
    ),
    "produits_raw": f"{_DELIVERY_SCHEMA}, {_CATALOGUE_SCHEMA}, entrepot string, quantite_dispo int",
    FACT_SALES.name: FACT_SALES.ddl,
    DIM_CUSTOMERS.name: DIM_CUSTOMERS.ddl,
    DIM_PRODUCTS.name: DIM_PRODUCTS.ddl,
}
