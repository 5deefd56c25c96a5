"""Strict JSON object parsing that preserves value types and number formatting.

Spark's JSON functions are lenient: they ignore text after the closing brace, and reading values
as strings makes ``17`` indistinguishable from ``"17"``, and ``1e3`` from ``1000.0``. Validation
needs both distinctions, so each string and number is rewritten as a *token*, a type-tagged JSON
string, before being parsed with ``from_json``:

=============  ===================
input          token
=============  ===================
``"text"``     ``:text``
``1.50``       ``1.50:``
``null``       null
anything else  its JSON, tokenized
=============  ===================
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgebook.functions.expressions import once

JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'

# Leave a number before a colon unquoted so that it is not accepted as a key.
_STRING_OR_NUMBER = rf'(?s)"((?:[^"\\]++|\\.)*+)"?|({JSON_NUMBER})(?!\s*:)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _parse_single_object(text: Column, data_type: str) -> Column:
    """Parse exactly one JSON object into a map or struct of tokens. Return null for other input."""
    tokenized = F.regexp_replace(text, _STRING_OR_NUMBER, '"$2:$1"')
    # The sentinel is the second item only if the input contains exactly one value. The input
    # cannot spoof it, because tokenization prefixes all of its keys with a colon.
    wrapped = F.concat(F.lit('{"items":['), tokenized, F.lit(',{"end":"end"}]}'))

    def extract_object(parsed: Column) -> Column:
        items = parsed["items"]
        is_single_value = (F.size(items) == 2) & F.get(items, 1)["end"].isNotNull()
        return F.when(parsed["corrupt"].isNull() & is_single_value, F.get(items, 0))

    schema = f"items array<{data_type}>, corrupt string"
    return once(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_object)


def parse_object_members(text: Column) -> Column:
    """Parse exactly one JSON object into ``(key, token)`` pairs. Return null for other input.

    Pairs are in reverse order and include duplicate keys, so the first match for a key is its last
    occurrence, which takes precedence.
    """
    return F.transform(
        F.reverse(F.map_entries(_parse_single_object(text, "map<string, string>"))),
        lambda entry: F.struct(
            decode_string(entry["key"]).alias("key"), entry["value"].alias("token")
        ),
    )


def parse_named_members(text: Column, keys: Sequence[str]) -> Column:
    """Return a struct of tokens for the given keys, if the text is exactly one JSON object.

    Other members are skipped, which is cheaper than parsing them all.
    """

    def build_schema(prefix: str) -> str:
        return f"struct<{''.join(f'`{prefix}{key}` string, ' for key in keys)}`end` string>"

    return _parse_single_object(text, build_schema(":")).cast(build_schema(""))


def get_member(members: Column, key: Column | str) -> Column:
    """Return the token for a key, or null if the key is absent."""
    return F.get(
        members["token"], (F.array_position(members["key"], key) - 1).cast("int")
    )


def get_nested_member(token: Column, key: str) -> Column:
    """Look up a key in an object token. Return null for a missing key or a non-object token."""
    nested_object = F.from_json(
        F.when(token.startswith("{"), token), f"`:{key}` string"
    )
    return nested_object[f":{key}"]


def decode_string(token: Column) -> Column:
    """Return the decoded text of a string token, or null for other types."""
    return F.when(token.startswith(":"), F.substr(token, F.lit(2)))


def extract_number_text(token: Column) -> Column:
    """Return the original text of a number token, or null for other types."""
    return F.when(
        token.endswith(":") & ~token.startswith(":"), F.substring_index(token, ":", 1)
    )
