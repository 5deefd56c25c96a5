"""Tests for the money, time and free-text column functions."""

import csv
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pledgebook import Policy
from pledgebook.functions import clock, money, text
from tests.support import NOW, evaluate, hours_ago


def assert_maps(spark, column_fn, expected: dict, input_type: str = "string") -> None:
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, input_type)))
        == expected
    )


def test_from_cents_preserves_precision(spark):
    expected = {
        1: Decimal("0.01"),
        -250: Decimal("-2.50"),
        2**63 - 1: Decimal(2**63 - 1) / 100,
    }
    assert_maps(spark, money.from_cents, expected, "bigint")


def test_plain_decimal_returns_null_for_other_formats(spark):
    invalid_inputs = ["1e3", "+1", "1.", ".5", " 1", "1\n", "١٢", "NaN", ""]
    expected = {
        "-0.5": Decimal("-0.5"),
        "007": Decimal(7),
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps(spark, money.plain_decimal, expected)


def test_csv_cells_matches_stdlib_csv_reader(spark):
    lines = [
        "a,b",
        ",",
        'a,"b,c",d',
        '"say ""hi""",',
        '"",""""',
        'x,"",y',
        " a , b ",
        "а,🟢",
    ]
    assert evaluate(spark, text.csv_cells, lines) == list(csv.reader(lines))


def test_strips_only_leading_and_trailing_unicode_whitespace(spark):
    padded = "\t\N{NO-BREAK SPACE}Р а\N{EM SPACE}\r"
    assert_maps(spark, text.strip_white_space, {padded: "Р а", "\N{THIN SPACE}": ""})


def test_clean_identifier_removes_spaces_tabs_and_hyphens(spark):
    assert_maps(
        spark, text.clean_identifier, {" qq-a\t1 ": "QQA1", "- -": None, "б/н": "Б/Н"}
    )


def test_encoding_finding_distinguishes_mojibake_from_readable_text(spark):
    # The mojibake samples are synthetic, built by deliberately decoding with the wrong code page.
    word = "Закрыт"
    expected = {
        "OPEN": "ascii",
        f"{word} by Renée": "readable",
        word.encode("utf-8").decode("latin-1"): "wrong_code_page",
        word.encode("utf-8").decode("cp1251"): "wrong_code_page",
        word.encode("cp1251").decode("latin-1"): "wrong_code_page",
        word.encode("cp1251").decode("utf-8", "replace"): "lost_characters",
        "QQ1\N{CYRILLIC CAPITAL LETTER A}": "mixed_alphabets",
        " ": None,
    }
    assert_maps(spark, text.encoding_finding, expected)


@pytest.mark.parametrize(
    "age, minutes, stale",
    [
        (timedelta(hours=26), 1560, False),
        (timedelta(hours=26, microseconds=1), 1560, True),
        (timedelta(seconds=-1), -1, False),
    ],
)
def test_age_rounds_down_but_staleness_is_exact(spark, age, minutes, stale):
    def build_freshness_struct(loaded_at):
        now = F.lit(NOW)
        return F.struct(
            clock.age_minutes(loaded_at, now), clock.is_stale(loaded_at, now, Policy())
        )

    [actual] = evaluate(spark, build_freshness_struct, [NOW - age], "timestamp")
    assert tuple(actual.values()) == (minutes, stale)


def test_extracts_dates_in_utc(spark):
    timestamps = [hours_ago(2), hours_ago(2.001)]
    expected = [ts.date() for ts in timestamps]
    assert evaluate(spark, clock.utc_date, timestamps, "timestamp") == expected
