"""Tests for column expressions on synthetic inputs, using Python's decimal and datetime as references."""

import re
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from starload.functions.aggregates import (
    first_non_null,
    money_total,
    concat_sorted_distinct,
    total,
)
from starload.functions.dates import format_iso_date, timestamp_literal
from starload.functions.money import line_amount, ratio, round_money
from starload.functions.parsing import parse_date, parse_id, parse_number
from starload.functions.text import null_if_in, to_text, truncate_text
from tests.support.results import collect_single_row
from tests.support.rows import make_df
from tests.support.sessions import configured

EXACT = Context(prec=400)
EXACT_DECIMAL_CONTEXT = " \t\r\n"
property_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
numeric_like_strings = st.from_regex(
    r" ?[+-]?[0-9]{0,14}[.,]?[0-9]{0,9}([eE][+-]?[0-9]{1,2})?\n?", fullmatch=True
)


def evaluate(expression, inputs, input_type="string"):
    """Map each input to the expression's result, using generated code rather than constant folding."""
    df = make_df(f"value {input_type}", [(value,) for value in inputs]).repartition(1)
    return dict(df.select("value", expression(col("value"))).collect())


def assert_evaluates_to(expression, expected, input_type="string"):
    assert evaluate(expression, expected, input_type) == expected


def parse_exact_number(text):
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
        text.strip(EXACT_DECIMAL_CONTEXT),
    ):
        return None
    number = Decimal(text).quantize(Decimal("1e-6"), ROUND_HALF_UP, EXACT)
    return number if abs(number) < 10**12 else None


def test_parse_number_accepts_supported_formats():
    cases = {
        "5": "5",
        "5.": "5",
        ".5": "0.5",
        "+5": "5",
        "-1.5e2": "-150",
        "1E-2": "0.01",
        " 9.99\t\r\n": "9.99",
    }
    assert_evaluates_to(
        parse_number, {text: Decimal(number) for text, number in cases.items()}
    )


def test_parse_number_returns_null_for_invalid_input():
    texts = [
        None,
        "",
        " ",
        ".",
        "-",
        "9,99",
        "12 €",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1 0",
        "1e",
        "٣",
        "\xa05",
        "5\f",
    ]
    assert_evaluates_to(parse_number, dict.fromkeys(texts))


def test_parse_number_rounds_half_away_from_zero_and_returns_null_on_overflow():
    assert_evaluates_to(
        parse_number,
        {
            "0.0000005": Decimal("0.000001"),
            "-0.0000005": Decimal("-0.000001"),
            "0.000000" + "4" + "9" * 60: Decimal(0),
            "0" * 60 + "7": Decimal(7),
            "999999999999.999999": Decimal("999999999999.999999"),
            "999999999999.9999995": None,
            "-1e12": None,
        },
    )


def test_parse_number_handles_extreme_exponents():
    zeros = ["0e50", "0.0e99999999999", "1e-99999999", "1e-2147483648"]
    too_large = ["1e39", "1e99999999", "1e2147483647", "12e2147483646", "1e99999999999"]
    assert_evaluates_to(
        parse_number, dict.fromkeys(zeros, Decimal(0)) | dict.fromkeys(too_large)
    )


@property_test_settings
@given(st.lists(numeric_like_strings, min_size=40))
def test_parse_number_matches_python_decimal(texts):
    assert_evaluates_to(
        parse_number, {text: parse_exact_number(text) for text in texts}
    )


def test_parse_id_truncates_fractions_and_preserves_64_bit_precision():
    valid_ids = {
        "42": 42,
        "42.0": 42,
        "42.9": 42,
        "-42.9": -42,
        "4.2e1": 42,
        " 007 ": 7,
        "41.9999995": 42,
    }
    boundary_ids = {str(number): number for number in (2**63 - 1, -(2**63), 2**53 + 1)}
    assert_evaluates_to(
        parse_id,
        valid_ids | boundary_ids | dict.fromkeys([str(2**63), "REF-42", "", None]),
    )


def test_parse_date_matches_python_calendar():
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = [
        (year, month, day)
        for year in (0, 1, 1582, 1900, 2024)
        for month in range(14)
        for day in range(33)
    ]
    formats = (
        "{0:04}-{1:02}-{2:02}",
        "{0:04}-{1}-{2}",
        "{2:02}/{1:02}/{0:04}",
        " {2}/{1}/{0:04}\n",
    )
    assert_evaluates_to(
        parse_date,
        {fmt.format(*ymd): date_or_none(*ymd) for ymd in date_parts for fmt in formats},
    )


def test_parse_date_returns_null_for_invalid_input():
    texts = [
        None,
        "",
        "demain",
        "2024",
        "2024-03",
        "5/3/24",
        "2024/03/05",
        "2024-03-05T10:00",
        "12024-03-05",
    ]
    assert_evaluates_to(parse_date, dict.fromkeys(texts))


def test_parse_date_tries_extra_formats_after_defaults():
    expected = {
        "03/04/2024": date(2024, 4, 3),
        "03/25/2024": date(2024, 3, 25),
        " 20240305 ": date(2024, 3, 5),
    }
    assert_evaluates_to(
        lambda text: parse_date(text, "M/d/yyyy", "yyyyMMdd"),
        expected | {"25/25/2024": None},
    )


def test_format_iso_date_zero_pads_and_drops_time():
    assert_evaluates_to(
        format_iso_date,
        {datetime(987, 3, 5, 23, 59): "0987-03-05", None: None},
        "timestamp_ntz",
    )


def test_timestamp_literal_ignores_session_time_zone(spark):
    naive_ts = datetime(2026, 3, 29, 2, 30)
    aware_ts = naive_ts.replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=9)))
    with configured({"spark.sql.session.timeZone": "Europe/Paris"}):
        assert spark.range(1).select(
            *map(timestamp_literal, (naive_ts, aware_ts))
        ).first() == (naive_ts, naive_ts)


def test_round_money_rounds_half_to_even():
    cases = {
        "0.125": "0.12",
        "0.135": "0.14",
        "-0.125": "-0.12",
        "1.015": "1.02",
        "0.125001": "0.13",
    }
    assert_evaluates_to(
        round_money,
        {Decimal(raw): Decimal(rounded) for raw, rounded in cases.items()},
        "decimal(18,6)",
    )


@property_test_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 10**12 - 1), st.integers(1 - 10**18, 10**18 - 1)),
        min_size=40,
    )
)
def test_line_amount_is_exact_across_input_range(pairs):
    rows = [
        (Decimal(quantity), Decimal(unscaled_price).scaleb(-6))
        for quantity, unscaled_price in pairs
    ]
    df = make_df("quantity decimal(18,6), price decimal(18,6)", rows)
    for quantity, price, amount in df.withColumn(
        "amount", line_amount(df.quantity, df.price)
    ).collect():
        assert amount == EXACT.multiply(quantity, price).quantize(
            Decimal("0.01"), ROUND_HALF_EVEN, EXACT
        )


def test_ratio_is_null_unless_denominator_is_positive():
    assert_evaluates_to(
        lambda denominator: ratio(lit(1), denominator),
        {4: 0.25, 0: None, -4: None, None: None},
        "int",
    )


def test_truncate_text_counts_code_points():
    assert_evaluates_to(
        lambda text: truncate_text(text, 3),
        {"🛒é a": "🛒é ", "ab": "ab", "": "", None: None},
    )


def test_to_text_casts_scalars_and_preserves_nulls():
    assert_evaluates_to(to_text, {True: "true", None: None}, "boolean")


def test_null_if_in_requires_exact_match():
    assert_evaluates_to(
        lambda text: null_if_in(text, ["", "NA"]),
        {"NA": None, "": None, "na": "na", " NA": " NA"},
    )


def test_totals_are_zero_for_all_null_input():
    df = make_df("units int, amount decimal(12,2)", [(None, None)])
    assert df.agg(total("units"), money_total("amount")).first() == (0, 0)


def test_first_non_null_respects_order_column():
    df = make_df(
        "place int, value string", [(3, "c"), (1, None), (2, "z")]
    ).repartition(3)
    assert collect_single_row(
        df.agg(first_non_null("value", "place").alias("first"))
    ) == {"first": "z"}


def test_concat_sorted_distinct_deduplicates_and_sorts_by_code_point():
    df = make_df(
        "value string", [(value,) for value in ["b", "😀", "É", "Ａ", None, "Z", "b"]]
    )
    assert df.agg(concat_sorted_distinct(df.value)).first()[0] == "Z, b, É, Ａ, 😀"
