"""Parse the JSON body of a customer page: ``{"items": [...], "total_pages": n}``, where both keys are optional."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    get_json_object,
    isnull,
    json_object_keys,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    when,
    zip_with,
)

from starload.schemas import CUSTOMER_FIELDS
from starload.sources.http_client import HTTP_OK

_ITEM_FIELDS = ("id", *CUSTOMER_FIELDS)
_ITEMS_SCHEMA = (
    f"items array<struct<{', '.join(f'{name} string' for name in _ITEM_FIELDS)}>>"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FIELD_WITH_FRACTION = (
    rf'("(?:{"|".join(_ITEM_FIELDS)})"\s*+:\s*+)(-?[0-9]++[.eE][0-9eE+-]++)'
)
_MAX_PAGES = 2**63 - 1

# The JSON reader ignores trailing content. To detect it, each body is parsed as the first element of an array and must
# be followed directly by a sentinel. The array and the sentinel both use this random key, so a body can forge neither.
_SENTINEL = f"_{uuid4().hex}"


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Replace ``corps`` with its ``records``, their count (``items``) and ``total_pages``; all null if it is invalid.

    Record fields are returned as strings: string values unchanged, and other values as their JSON text.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), "corps", lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<{_ITEMS_SCHEMA}, total_pages variant, {_SENTINEL} boolean>>, unreadable string"
    options = {**_STRICT_JSON, "columnNameOfCorruptRecord": "unreadable"}
    envelope = col("envelope")
    usable = col("usable")
    body, sentinel = (get(envelope[_SENTINEL], index) for index in range(2))

    def default_if_absent(key: str, value: Column, default: Column) -> Column:
        return when(body[key].isNotNull(), value).when(
            ~array_contains(json_object_keys("corps"), key), default
        )

    records = default_if_absent("items", body["items"], array())
    total_pages = default_if_absent(
        "total_pages", _parse_page_count(body["total_pages"]), lit(1)
    )
    is_usable = (
        envelope["unreadable"].isNull()
        & sentinel[_SENTINEL]
        & ~exists(records, isnull)
        & total_pages.isNotNull()
    )
    columns = {
        "records": _restore_number_literals(records),
        "items": array_size(records),
        "total_pages": total_pages,
    }
    return (
        responses.withColumn(
            "envelope",
            from_json(when(col("statut_http") == HTTP_OK, wrapped), schema, options),
        )
        .withColumn("usable", is_usable)
        .withColumns({name: when(usable, column) for name, column in columns.items()})
        .drop("corps", "envelope", "usable")
    )


def explode_records(parsed: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per record of :func:`parse_bodies`, with ``keep_columns``, a 1-based ``position`` and its fields."""
    # Exploding the column directly would make Spark infer a filter on it, which would parse each body a second time.
    exploded = parsed.select(
        *keep_columns, posexplode(coalesce("records", array())).alias("index", "record")
    )
    return exploded.select(
        *keep_columns, (col("index") + 1).alias("position"), "record.*"
    )


def _parse_page_count(value: Column) -> Column:
    """Parse a JSON integer of any size, clamped to fit 64 bits. Return null for any other value."""
    variant_type = schema_of_variant(value)
    raw_text = get_json_object("corps", "$.total_pages")
    clamped = when(raw_text.startswith("-"), 0).otherwise(_MAX_PAGES)
    is_overflow = (variant_type != "STRING") & raw_text.rlike(r"\A-?[0-9]+\z")
    return when(variant_type == "BIGINT", value.try_cast("bigint")).when(
        is_overflow, clamped
    )


def _restore_number_literals(records: Column) -> Column:
    """Restore numeric literals altered by the JSON reader's conversion to double, such as ``1.50`` or a long id.

    Only affected bodies are parsed again, with their numbers quoted. Nested values are never replaced.
    """
    numbers = regexp_extract_all("corps", lit(_FIELD_WITH_FRACTION), 2)
    is_altered = exists(
        numbers, lambda literal: literal.try_cast("double").cast("string") != literal
    )
    quoted = from_json(
        regexp_replace("corps", _FIELD_WITH_FRACTION, '$1"$2"'),
        _ITEMS_SCHEMA,
        _STRICT_JSON,
    )

    def restore_record(parsed: Column, raw: Column) -> Column:
        fields = {
            name: when(parsed[name].rlike(r"\A[\[{]"), parsed[name]).otherwise(
                raw[name]
            )
            for name in _ITEM_FIELDS
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return when(
        is_altered, zip_with(records, quoted["items"], restore_record)
    ).otherwise(records)
