"""Strict parsers that convert raw strings to typed values. Invalid input returns null instead of raising.

Spark's casts alone are too lenient (they accept non-ASCII digits, ``2024`` as a date, or trailing characters after
a date), so values are validated with a regex before casting.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    floor,
    lit,
    regexp_replace,
    try_to_date,
    when,
)

MEASURE_TYPE = "decimal(18,6)"
ID_NUMBER_TYPE = "decimal(25,6)"


def _anchor_with_whitespace(pattern: str) -> str:
    return rf"\A[ \t\r\n]*+{pattern}[ \t\r\n]*+\z"


_SHORT_INTEGER = r"\A[0-9]{1,18}+\z"
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = _anchor_with_whitespace(_MANTISSA)
# A ten-digit exponent would overflow inside the cast and fail the task.
_SCIENTIFIC_NUMBER = _anchor_with_whitespace(rf"{_MANTISSA}[eE][+-]?0*[0-9]{{1,9}}")
# The cast rejects 0e50 as too large and would spend minutes expanding 1e-99999999. Treat both as zero.
_ZERO_OR_UNDERFLOW_NUMBER = _anchor_with_whitespace(
    rf"(?:[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?[0-9]++|{_MANTISSA}[eE]-0*+[1-9][0-9]{{5,}}+)"
)

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _anchor_with_whitespace(_YEAR + "-[0-9]{1,2}-[0-9]{1,2}")
_DAY_FIRST_DATE = _anchor_with_whitespace("([0-9]{1,2})/([0-9]{1,2})/(" + _YEAR + ")")


def parse_number(value: Column, decimal_type: str = MEASURE_TYPE) -> Column:
    """Parse a decimal such as ``5``, ``5.``, ``.5`` or ``-1.5e2``. Return null if it does not fit ``decimal_type``."""
    text = value.cast("string")
    return (
        when(text.rlike(_PLAIN_NUMBER), text)
        .when(text.rlike(_ZERO_OR_UNDERFLOW_NUMBER), lit("0"))
        .when(text.rlike(_SCIENTIFIC_NUMBER), text)
        .try_cast(decimal_type)
    )


def parse_id(value: Column) -> Column:
    """Parse a 64-bit ID, truncating any fractional part so ``42``, ``42.0`` and ``42.5`` map to the same ID."""
    text = value.cast("string")
    fallback_id = parse_number(text, ID_NUMBER_TYPE).try_cast("bigint")
    return when(text.rlike(_SHORT_INTEGER), text.try_cast("bigint")).otherwise(
        fallback_id
    )


def is_whole(number: Column) -> Column:
    """Check whether a parsed number has no fractional part. Return false for null."""
    return coalesce(number == floor(number), lit(False))


def is_non_negative(number: Column) -> Column:
    """Check whether a parsed number is non-negative. Return false for null."""
    return coalesce(number >= 0, lit(False))


def parse_date(value: Column, *fallback_formats: str) -> Column:
    """Parse a ``year-month-day`` or ``day/month/year`` date, falling back to the given Spark datetime patterns."""
    text = value.cast("string")
    iso_text = when(text.rlike(_ISO_DATE), text).when(
        text.rlike(_DAY_FIRST_DATE), regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1")
    )
    trimmed = btrim(text, lit(" \t\r\n"))
    fallback_dates = (
        when(
            trimmed.rlike(_datetime_pattern_to_regex(pattern)),
            try_to_date(trimmed, pattern),
        )
        for pattern in fallback_formats
    )
    return coalesce(iso_text.try_cast("date"), *fallback_dates)


def _datetime_pattern_to_regex(pattern: str) -> str:
    """Convert a datetime pattern to a validation regex, since Spark raises an error on some near matches."""

    def token_to_regex(token: re.Match) -> str:
        if token[0] == "yyyy":
            return "(?!0000)[0-9]{4}"
        if re.fullmatch("([yMdHhms])\\1?", token[0]):
            return f"[0-9]{{{len(token[0])},2}}"
        if token[0].startswith("'"):
            return re.escape(token[0][1:-1] or "'")
        return (
            ".+?"
            if token[1]
            else {"[": "(?:", "]": ")?"}.get(token[0], re.escape(token[0]))
        )

    return r"\A" + re.sub(r"([A-Za-z])\1*|'[^']*'|.", token_to_regex, pattern) + r"\z"
