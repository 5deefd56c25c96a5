"""The check of export lines against a brute-force one. All damage is made up for the test."""

import json
import random
import re
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from pledgebook.operators import exports
from pledgebook.operators.journal import build_event_feed
from pledgebook.sources.inputs import (
    CONTRACTS,
    LANDING_LINES,
    LOAN_EVENTS,
    OPERATIONS,
    TERMS,
)
from tests.support import NOW, collect_by_key, make_df, collect_dicts

VALID_VALUE_BY_TYPE = {
    "bigint": "17",
    "double": "1.5e-3",
    "decimal(12,5)": '"3.50000"',
    "date": '"2025-01-31"',
    "timestamp": '"2025-06-20T23:59:59.5"',
    "string": r'"a \"b\": 1, \u0416\n"',
}
EDGE_CASE_VALUES = r"""
    null true [] [1] {} {"A":1} 0 -0 01 1.0 1e3 -1.25 1. +1 NaN 'a' "" "17" ":" "1:" "\x" "\\"
    9223372036854775807 9223372036854775808 -9223372036854775808 1.000001 1.500000 "1e2"
    "9999999.99999" "10000000" "-00000000001.5" "2024-02-29" "2025-02-29" "2025-6-1" "0001-01-01"
    "1582-10-10" "2025-06-20T24:00:00" "2025-06-20T10:00:00Z" "2025-06-20T10:00:00.1234567"
    "2025-04-31T10:00:00" "1500-01-01T10:00:00" "2024-02-29T10:00:00.123456"
""".split()


class RawJsonNumber(str):
    """A JSON number stored as its original text."""


def cast_strict(value, data_type: str):
    """Cast a JSON value to the given column type, raising ``ValueError`` if invalid or lossy."""
    if value is None:
        return None
    is_number = type(value) is RawJsonNumber
    is_string = type(value) is str
    if data_type == "bigint" and is_number and -(2**63) <= int(value) < 2**63:
        return int(value)
    if data_type == "double" and is_number:
        return float(value)
    if data_type.startswith("decimal") and re.fullmatch(r"-?\d+(\.\d+)?", str(value)):
        if abs(Decimal(value)) < 10**7 and Decimal(value) == round(Decimal(value), 5):
            return Decimal(value)
    if data_type == "date" and is_string and re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        return date.fromisoformat(value)
    if data_type == "timestamp" and is_string:
        if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", value):
            return datetime.fromisoformat(value).replace(tzinfo=timezone.utc)
    if data_type == "string" and is_string:
        return value
    raise ValueError(value)


def validate_line(line: str, column_types: dict[str, str]):
    """Return ``(reason, bad_key, None)`` for a rejected line or ``(None, None, row)`` if valid."""
    try:
        fields = json.loads(
            line, parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
        )
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "not_json_object", None, None
    if unknown_keys := fields.keys() - column_types.keys():
        return "unknown_key", min(unknown_keys), None
    row = {}
    for key in sorted(column_types):
        try:
            row[key.lower()] = cast_strict(fields.get(key), column_types[key])
        except ValueError:
            return "bad_value", key, None
    return None, None, row


def make_malformed_lines(column_types: dict[str, str]) -> list[str]:
    def format_line(fields):
        return "{" + ", ".join(f'"{key}": {value}' for key, value in fields) + "}"

    valid_fields = {
        key: VALID_VALUE_BY_TYPE[data_type] for key, data_type in column_types.items()
    }
    valid_line = format_line(valid_fields.items())
    rng = random.Random(3)
    lines = [
        valid_line,
        f"\t{valid_line} ",
        valid_line * 2,
        f"{valid_line},{valid_line}",
        f"[{valid_line}]",
        valid_line.lower(),
    ]
    lines += [
        *EDGE_CASE_VALUES,
        "{}]}",
        '{},{"end":"end"}]}',
        "{1:2}",
        '{"":1}',
        "\t",
        f"{valid_line}x",
    ]
    for key in {data_type: key for key, data_type in column_types.items()}.values():
        for value in EDGE_CASE_VALUES:
            lines.append(format_line({**valid_fields, key: value}.items()))
            lines.append(format_line([(key, value), *valid_fields.items()]))
            lines.append(format_line([(key, valid_fields[key]), (key, value)]))
    for _ in range(600):
        offset = rng.randrange(1, len(valid_line))
        replacement = rng.choice([*'"\\,}7 ', ""])
        lines.append(valid_line[:offset] + replacement + valid_line[offset + 1 :])
    return lines + [valid_line[:end] for end in range(1, len(valid_line), 7)]


@pytest.mark.parametrize(
    "table", [CONTRACTS, TERMS, OPERATIONS], ids=lambda table: table.name
)
def test_line_validation_and_parsing_match_reference(spark, table):
    column_types = {
        name.upper(): data_type for name, data_type in table.source_types.items()
    }
    texts = list(dict.fromkeys(make_malformed_lines(column_types)))
    path = f"agent/2025-06-20/b01/{table.source_name}.ndjson"
    lines_df = make_df(
        spark, LANDING_LINES.ddl, [(n, path, text) for n, text in enumerate(texts)]
    )
    validated_df = exports.validate_lines(
        exports.filter_export_lines(lines_df.repartition(4))
    )

    validation_results = collect_by_key(validated_df, "line_text", "reason", "bad_key")
    parsed_rows = collect_dicts(
        exports.parse_valid_lines(validated_df, table).drop("source_blob")
    )
    rows_by_text = {texts[row.pop("line_id")]: row for row in parsed_rows}
    for text in texts:
        assert (*validation_results[text], rows_by_text.get(text)) == validate_line(
            text, column_types
        ), text


def test_event_feed_extracts_only_correctly_typed_payload_fields(spark):
    all_nulls = (None, None, None)
    expected = {
        r'{"note": "a\n\u0416", "amount": "1.005"}': ("a\nЖ", Decimal("1.01"), None),
        '{"amount": -2.5, "delivery": {"attempts": 3}}': (None, Decimal("-2.50"), 3),
        '{"note": "", "delivery": "by hand", "other": [{"amount": 1}]}': (
            "",
            None,
            None,
        ),
        '{"note": 5, "amount": 1e3, "delivery": {"attempts": "3"}}': all_nulls,
        '{"Note": "x", "amount": 1000000000000000000, "delivery": {"attempts": 1.0}}': all_nulls,
        '{"note": "x"} and more': all_nulls,
        '[{"note": "x"}]': all_nulls,
        '"note"': all_nulls,
        None: all_nulls,
    }
    events = [
        (str(payload), NOW, 1, None, "IMPORT", payload, None, "key")
        for payload in expected
    ]
    feed_df = build_event_feed(make_df(spark, LOAN_EVENTS.ddl, events))
    actual = collect_by_key(feed_df, "event_id", "note", "amount", "attempts")
    assert actual == {str(payload): fields for payload, fields in expected.items()}


def test_very_long_lines_are_fully_validated(spark):
    note = 'a "quoted" line\n' * 100_000
    valid_line = json.dumps(
        {name.upper(): None for name in CONTRACTS.source_types} | {"NOTE": note}
    )
    texts = [valid_line, json.dumps({"NOTE": note}), valid_line[:-1]]
    rows = [
        (n, "agent/2025-06-20/b01/CONTRACTS.ndjson", text)
        for n, text in enumerate(texts)
    ]
    validated_df = exports.validate_lines(
        exports.filter_export_lines(make_df(spark, LANDING_LINES.ddl, rows))
    )
    assert collect_by_key(validated_df, "line_id", "reason") == {
        0: None,
        1: None,
        2: "not_json_object",
    }
    assert collect_by_key(
        exports.parse_valid_lines(validated_df, CONTRACTS), "line_id", "note"
    ) == {0: note, 1: note}
