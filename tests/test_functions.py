"""Tests for date, number and CSV parsing and for SQL quoting."""

import csv
import sys
from datetime import UTC, date, datetime
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimlake.functions import csv_text, parsing
from claimlake.functions.quoting import identifier, literal
from tests.brute_force import parse_date, parse_number
from tests.made_up import EDGE_CASE_DATES, EDGE_CASE_NUMBERS


def evaluate_column(spark, values, column):
    df = spark.createDataFrame(pa.table({"text": values}))
    return df.select(column).toArrow().column(0).to_pylist()


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_strict_date_accepts_only_valid_yyyymmdd(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    years = ("0000", "0001", "1582", "1900", "2000", "2008", "2009", "9999")
    texts = [f"{y}{m:02}{d:02}" for y in years for m in range(14) for d in range(33)]
    texts += [
        f"{'20090111'[:i]}{c}{'20090111'[i + 1 :]}"
        for i in range(9)
        for c in " \n\0+-.T٣é"
    ]
    texts += [f"2009{suffix}" for suffix in generate_all_strings("01 -T", 4)] + list(
        EDGE_CASE_DATES
    )
    assert evaluate_column(spark, texts, parsing.strict_date("text")) == [
        parse_date(t) for t in texts
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_number_accepts_only_finite_decimals(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    texts = [
        *generate_all_strings("1-.e ", 4),
        *EDGE_CASE_NUMBERS,
        "+1E+2",
        "1\n",
        "\t1",
        "0x1p3",
        "inf",
        "1f",
        "٣",
    ]
    texts += ["9" * 400, "0" * 400 + "1", "1e-999999999", "2e18"]
    expected = [parse_number(text) for text in texts]
    assert evaluate_column(spark, texts, parsing.number("text")) == expected


def test_whole_number_truncates_toward_zero_within_int32_range(spark):
    cases = {
        "30.900": 30,
        "-2.9": -2,
        "1e2": 100,
        "2147483647.9": 2147483647,
        "2147483648": None,
        "-2147483648.5": -2147483648,
        "-2147483649": None,
        "30 TAB": None,
    }
    assert evaluate_column(spark, list(cases), parsing.whole_number("text")) == list(
        cases.values()
    )


def test_utc_day_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps = [
        datetime(2009, 1, 5, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    expected = [date(2009, 1, 5), date(1969, 12, 31)]
    assert evaluate_column(spark, timestamps, parsing.utc_day("text")) == expected


def test_parse_fields_matches_stdlib_csv_reader(spark):
    def parse_line(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    lines = generate_all_strings('a," ', 6)[1:]
    parse_expr = (
        f"IF({csv_text.is_well_quoted('text')}, {csv_text.parse_fields('text')}, NULL)"
    )
    assert evaluate_column(spark, lines, F.expr(parse_expr)) == [
        parse_line(line) for line in lines
    ]


def test_parse_fields_handles_very_long_quoted_lines(spark):
    line = ",".join(['"a""b"'] * 20_000 + ['"' + 'x""' * 20_000 + '"'])
    parse_expr = (
        f"IF({csv_text.is_well_quoted('text')}, {csv_text.parse_fields('text')}, NULL)"
    )
    assert evaluate_column(spark, [line], F.expr(parse_expr)) == [
        ['a"b'] * 20_000 + ['x"' * 20_000]
    ]


def test_is_blank_and_strip_handle_all_unicode_whitespace(spark):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    texts = [
        "",
        '""',
        "\u200b",
        "\ufeff",
        "\0",
        *whitespace,
        *(f"{s}a{s}b{s}{s}" for s in whitespace),
    ]
    blank_flags = evaluate_column(spark, texts, F.expr(csv_text.is_blank("text")))
    assert blank_flags == [not text.strip() for text in texts]
    assert evaluate_column(spark, texts, F.expr(csv_text.strip_whitespace("text"))) == [
        t.strip() for t in texts
    ]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash", "a`b", "two\nlines", "${env:HOME}"]
)
def test_literal_escapes_special_characters(spark, text):
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_identifier_escapes_special_characters(spark):
    assert spark.sql(f"SELECT 1 AS {identifier('a`b. c')}").columns == ["a`b. c"]
