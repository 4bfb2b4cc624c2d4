"""Sales cleaning: keep the first record for each sale, and only if it is valid.

A feed may contain any subset of the seven sale fields, as strings or typed. Rules for missing columns are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from starload.cleaning.faults import (
    BAD_DATE,
    BAD_QUANTITY,
    BAD_TYPE,
    MALFORMED,
    MISSING_REQUIRED,
)
from starload.functions.keys import key_or_unknown
from starload.functions.money import line_amount, round_money
from starload.functions.parsing import (
    ID_NUMBER_TYPE,
    is_non_negative,
    is_whole,
    parse_date,
    parse_id,
    parse_number,
)
from starload.functions.text import truncate_text
from starload.operators.columns import INTEGER_TYPES, filter_without_pushdown
from starload.operators.dedup import keep_first
from starload.operators.screening import DEDUP_KEY, REJECT_REASON, first_reject_reason
from starload.schemas import FACT_SALES, LINE_ID


def _parsed_col(field: str) -> Column:
    return col(f"parsed_{field}")


def _parsed_as_bigint(field: str) -> Column:
    return _parsed_col(field).try_cast("bigint")


def _is_integer_column(raw: DataFrame, field: str) -> bool:
    return dict(raw.dtypes).get(field) in INTEGER_TYPES


def _numeric_sale_id(raw: DataFrame) -> Column:
    """Return the numeric sale id with its fractional part, so ``42.0`` is a duplicate of ``42`` but ``42.5`` is not."""
    return (
        col("vente_id")
        if _is_integer_column(raw, "vente_id")
        else parse_number(col("vente_id"), ID_NUMBER_TYPE)
    )


def _build_field_parsers(
    raw: DataFrame, date_formats: Sequence[str] = ()
) -> dict[str, Column]:
    """Return a parsing expression for each sale field present in ``raw``."""
    parsers = {
        "vente_id": _numeric_sale_id(raw),
        "date_vente": parse_date(col("date_vente"), *date_formats),
        "produit_id": parse_id(col("produit_id")),
        "client_id": parse_id(col("client_id")),
        "quantite": parse_number(col("quantite")),
        "prix_unitaire": parse_number(col("prix_unitaire")),
        "canal": truncate_text(col("canal"), FACT_SALES.field("canal").max_length),
    }
    parsers |= {
        field: col(field)
        for field in ("produit_id", "client_id")
        if _is_integer_column(raw, field)
    }
    return {field: parser for field, parser in parsers.items() if field in raw.columns}


def validate_sales(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Add a ``parsed_`` column per field, the ``fault`` column and, for rows with an id, ``copy_key``.

    ``date_formats`` are Spark datetime patterns accepted in addition to year-month-day and day/month/year.
    """
    input_cols = set(raw.columns)
    rules = [
        ("malformed", MALFORMED, col("malformed")),
        ("date_vente", BAD_DATE, _parsed_col("date_vente").isNull()),
        ("quantite", BAD_QUANTITY, ~is_non_negative(_parsed_col("quantite"))),
        ("vente_id", MISSING_REQUIRED, col("vente_id").isNull()),
        ("prix_unitaire", MISSING_REQUIRED, _parsed_col("prix_unitaire").isNull()),
        ("canal", MISSING_REQUIRED, col("canal").isNull()),
        (
            "vente_id",
            BAD_TYPE,
            _parsed_as_bigint("vente_id").isNull() | ~is_whole(_parsed_col("vente_id")),
        ),
        ("quantite", BAD_TYPE, ~is_whole(_parsed_col("quantite"))),
        (
            "produit_id",
            BAD_TYPE,
            col("produit_id").isNotNull() & _parsed_col("produit_id").isNull(),
        ),
        (
            "client_id",
            BAD_TYPE,
            col("client_id").isNotNull() & _parsed_col("client_id").isNull(),
        ),
    ]
    validation_cols = {
        REJECT_REASON: first_reject_reason(
            (reason, is_invalid)
            for field, reason, is_invalid in rules
            if field in input_cols
        )
    }
    if "vente_id" in input_cols:
        validation_cols[DEDUP_KEY] = when(
            _parsed_as_bigint("vente_id").isNotNull(), _parsed_col("vente_id")
        )
    parsed = raw.withColumns(
        {
            f"parsed_{field}": parser
            for field, parser in _build_field_parsers(raw, date_formats).items()
        }
    )
    return parsed.withColumns(validation_cols)


def build_sales_facts(validated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert validated rows to fact rows, with the ``keep`` columns first. The amount uses the unrounded price."""
    field_exprs = {
        "vente_id": _parsed_as_bigint("vente_id"),
        "date_vente": _parsed_col("date_vente"),
        "produit_id": key_or_unknown(_parsed_col("produit_id")),
        "client_id": key_or_unknown(_parsed_col("client_id")),
        "quantite": _parsed_as_bigint("quantite"),
        "prix_unitaire": round_money(_parsed_col("prix_unitaire")),
        "canal": _parsed_col("canal"),
    }
    input_cols = set(validated.columns)
    output_cols = {
        field: expr
        for field, expr in field_exprs.items()
        if f"parsed_{field}" in input_cols
    }
    if "quantite" in output_cols and "prix_unitaire" in output_cols:
        output_cols["montant_total"] = line_amount(
            _parsed_col("quantite"), _parsed_col("prix_unitaire")
        )
    return validated.select(
        *keep, *(expr.alias(field) for field, expr in output_cols.items())
    )


def clean_sales(
    raw: DataFrame,
    batch: Sequence[str] = (),
    order: str = LINE_ID,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate and validate raw sales within each ``batch``, and compute line amounts.

    Deduplication runs first: a sale whose first record is invalid is dropped even if a later duplicate is valid.
    """
    validated = validate_sales(_deduplicate_sales(raw, batch, order), date_formats)
    return build_sales_facts(
        filter_without_pushdown(validated, col(REJECT_REASON).isNull()), batch
    )


def screen_sales(
    raw: DataFrame,
    batch: Sequence[str] = (),
    order: str = LINE_ID,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return deduplicated fact rows with their ``fault``. :func:`clean_sales` keeps the rows where it is null."""
    return build_sales_facts(
        validate_sales(_deduplicate_sales(raw, batch, order), date_formats),
        [*batch, REJECT_REASON],
    )


def _deduplicate_sales(raw: DataFrame, batch: Sequence[str], order: str) -> DataFrame:
    return (
        keep_first(raw, [_numeric_sale_id(raw), *batch], order)
        if "vente_id" in raw.columns
        else raw
    )
