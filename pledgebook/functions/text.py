"""Cleaning of user-entered text. "Space" means U+0020 only, as distinct from "whitespace"."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgebook.functions.expressions import first_matching_label

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Cyrillic UTF-8 decoded with a single-byte code page, or Windows-1251 decoded as Latin-1.
_CYRILLIC_MOJIBAKE = r"(?:[ÐÑРС][^\p{ASCII}А-я]){2}|[À-ÿ]{4}"
# Latin and Cyrillic letters in the same word, such as a homoglyph in a VIN.
_MIXED_SCRIPT_WORD = r"[A-Za-z]\d*+\p{IsCyrillic}|\p{IsCyrillic}\d*+[A-Za-z]"

_CSV_CELL = r',((?:"[^"]*+"?|[^,"]++)*+)'
_CSV_QUOTED = r'"((?:[^"]++|"")*+)"?'


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_filled(text: Column | str) -> Column:
    """Check whether the text contains a non-space character. Null input returns false."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def to_catalog_key(text: Column | str) -> Column:
    """Trim and lowercase a make or model to form its catalog key, preserving inner spaces."""
    return F.lower(F.trim(text))


def normalize_name(text: Column | str) -> Column:
    """Normalize free text for catalog matching: trim, lowercase and collapse repeated spaces."""
    return F.regexp_replace(to_catalog_key(text), "  +", " ")


def clean_identifier(text: Column | str) -> Column:
    """Uppercase a VIN or plate and remove spaces, tabs and hyphens. Return null if empty."""
    return null_if_empty(F.upper(F.translate(text, " \t-", "")))


def vehicle_id(vin: Column, plate: Column, reference_date: Column) -> Column:
    """Return the VIN, or a surrogate key from the date and plate, as most pledges have no VIN."""
    date_key = F.translate(reference_date.cast("string"), "-", "")
    return F.coalesce(vin, F.concat(F.lit("VEH-"), date_key, F.lit("-"), plate))


def parse_unsigned_int(text: Column) -> Column:
    """Parse one to nine ASCII digits as an integer. Return null for other input."""
    return F.when(matches(text, "[0-9]{1,9}"), text.try_cast("bigint"))


def csv_cells(line: Column) -> Column:
    """Split a CSV record on commas outside double quotes, and unquote the cells.

    Unlike ``from_csv``, this preserves extra cells, which header validation needs.
    """
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_CELL))
    unquoted = F.transform(
        cells,
        lambda cell: F.replace(
            F.regexp_replace(cell, _CSV_QUOTED, "$1"), F.lit('""'), F.lit('"')
        ),
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def encoding_finding(text: Column) -> Column:
    """Classify text by checking for encoding errors and mixed scripts. Return null if blank."""
    findings = {
        "ascii": F.octet_length(text) == F.length(text),
        "lost_characters": text.contains("\N{REPLACEMENT CHARACTER}"),
        "wrong_code_page": text.rlike(_CYRILLIC_MOJIBAKE),
        "mixed_alphabets": text.rlike(_MIXED_SCRIPT_WORD),
    }
    return F.when(is_filled(text), first_matching_label(findings, "readable"))
