"""The NDJSON export format: one object per row, written losslessly and read without coercion.

Keys are the column names in upper case. Decimals are strings, dates are ``YYYY-MM-DD`` and
timestamps are ISO-8601 in UTC without a zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.expressions import typed_literal, once
from pledgebook.functions.money import principal
from pledgebook.functions.strict_json import (
    JSON_NUMBER,
    JSON_STRING,
    get_member,
    extract_number_text,
    parse_object_members,
    decode_string,
)
from pledgebook.functions.text import is_filled, matches
from pledgebook.operators.frames import union_all
from pledgebook.sources.inputs import EXPORTED_TABLES, RawTable
from pledgebook.sources.scratch import materialize

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_DECIMAL_12_5 = r"-?0*\d{1,7}(?:\.\d{1,5}0*)?"
_DATE_OF_ANY_YEAR = (
    r"[1-9]\d{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)

# Patterns for JSON values that are known to be valid for each declared type without parsing.
_FAST_PATH_PATTERNS = {
    "bigint": r"-?(?:0|[1-9]\d{0,17}+)",
    "double": JSON_NUMBER,
    "decimal(12,5)": f'"{_DECIMAL_12_5}"',
    "date": f'"{_DATE_OF_ANY_YEAR}"',
    "timestamp": f'"{_DATE_OF_ANY_YEAR}{_TIME}"',
    "string": JSON_STRING,
}


def to_json_lines(source_df: DataFrame) -> DataFrame:
    """Serialize each row of a source table to a ``json_line`` column."""
    fields = [
        F.expr(f"{_json_export_expr(name, dtype)} AS `{name.upper()}`")
        for name, dtype in source_df.dtypes
    ]
    iso_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": iso_format,
        "timestampNTZFormat": iso_format,
    }
    return source_df.select(F.to_json(F.struct(*fields), options).alias("json_line"))


def _json_export_expr(name: str, dtype: str) -> str:
    """Return the SQL to export a column. Decimals become strings to avoid float precision loss."""
    if dtype == "binary":
        return f"make_valid_utf8(CAST(`{name}` AS string))"
    return f"CAST(`{name}` AS string)" if dtype.startswith("decimal") else f"`{name}`"


def describe_json_lines(lines: DataFrame) -> DataFrame:
    """Add the row id, key count and null count of each ``json_line``."""
    values = F.map_values(F.from_json("json_line", "map<string, string>"))
    return (
        lines.withColumn("found", values)
        .withColumns(
            {
                "row_id": F.get("found", 0).try_cast("bigint"),
                "key_count": F.size("found"),
                "null_count": F.size("found") - F.size(F.array_compact("found")),
            }
        )
        .drop("found")
    )


def build_path_pattern(tables: Sequence[RawTable]) -> str:
    """Build a regex that captures the table name from an NDJSON file or part-file path."""
    names = "|".join(table.source_name for table in tables)
    return rf"/({names})(?:\.ndjson|/part-[^/]+)\z"


def filter_export_lines(
    lines: DataFrame, tables: Sequence[RawTable] = EXPORTED_TABLES
) -> DataFrame:
    """Keep lines from the export files of the given tables and add their ``target_table``."""
    source_name = F.regexp_extract("source_blob", build_path_pattern(tables), 1)
    target_by_source = typed_literal(
        {table.source_name: table.name for table in tables}, "map<string, string>"
    )
    return lines.withColumn("target_table", target_by_source[source_name]).dropna(
        subset="target_table"
    )


def _passes_fast_validation(tables: Sequence[RawTable]) -> Column:
    """Check that a line has all keys in column order and values matching the fast-path patterns.

    Nearly every line passes, and one regex match costs a tenth as much as parsing. A line that
    fails is not necessarily invalid; it falls back to full validation.
    """
    is_valid = F.lit(False)
    for table in tables:
        members_pattern = ", ?+".join(
            f'"{name.upper()}": ?+(?:null|{_FAST_PATH_PATTERNS[dtype]})'
            for name, dtype in table.source_types.items()
        )
        matches_schema = matches(F.col("line_text"), rf"\{{{members_pattern}\}}")
        is_valid = F.when(
            F.col("target_table") == table.name, matches_schema
        ).otherwise(is_valid)
    return is_valid


def _declared_types(tables: Sequence[RawTable]) -> Column:
    """Return the map from JSON key to column type for a line's target table."""
    types_by_table = {
        table.name: {name.upper(): dtype for name, dtype in table.source_types.items()}
        for table in tables
    }
    return typed_literal(types_by_table, "map<string, map<string, string>>")[
        F.col("target_table")
    ]


def _matches_type(token: Column, dtype: Column) -> Column:
    """Check that a JSON value fits ``dtype`` without coercion. Null is valid for any type."""
    number = extract_number_text(token)
    text = decode_string(token)
    is_valid_date = F.substring(text, 1, 10).try_cast("date").isNotNull()
    rules = {
        "bigint": matches(number, r"-?\d+") & number.try_cast("bigint").isNotNull(),
        "double": number.isNotNull(),
        "decimal(12,5)": matches(F.coalesce(number, text), _DECIMAL_12_5),
        "date": matches(text, _DATE) & is_valid_date,
        "timestamp": matches(text, _DATE + _TIME) & is_valid_date,
        "string": text.isNotNull(),
    }
    type_checks = [F.when(dtype == name, rule) for name, rule in rules.items()]
    return token.isNull() | F.coalesce(*type_checks, F.lit(False))


def _validation_error(members: Column, types: Column) -> Column:
    """Return a ``(reason, bad_key)`` struct for an invalid line, or null for a valid one."""
    keys = members["key"]
    unknown_key = F.array_min(F.filter(keys, lambda key: types[key].isNull()))
    bad_value_key = F.array_min(
        F.transform(
            members,
            lambda member: F.when(
                ~_matches_type(member["token"], types[member["key"]])
                & (get_member(members, member["key"]) == member["token"]),
                member["key"],
            ),
        )
    )

    def build_error(reason: str, key: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), key.alias("bad_key"))

    return (
        F.when(
            members.isNull(), build_error("not_json_object", F.lit(None).cast("string"))
        )
        .when(unknown_key.isNotNull(), build_error("unknown_key", unknown_key))
        .when(bad_value_key.isNotNull(), build_error("bad_value", bad_value_key))
    )


def validate_lines(
    lines: DataFrame, tables: Sequence[RawTable] = EXPORTED_TABLES
) -> DataFrame:
    """Add ``is_blank`` and, for lines that fail validation, ``reason`` and ``bad_key``.

    Args:
        lines: The result of :func:`filter_export_lines` for the same tables.
    """
    types = _declared_types(tables)
    # The lambda ensures each line is parsed once, however often the rules reference it.
    full_validation = F.transform(
        F.array(parse_object_members(F.col("line_text"))),
        lambda members: _validation_error(members, types),
    )
    is_blank = ~is_filled("line_text")
    errors = F.when(~_passes_fast_validation(tables) & ~is_blank, full_validation)
    return lines.select("*", is_blank.alias("is_blank"), F.inline_outer(errors))


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation and should be quarantined."""
    return validated_lines.filter(F.col("reason").isNotNull())


def parse_valid_lines(validated_lines: DataFrame, table: RawTable) -> DataFrame:
    """Parse a table's valid lines into typed rows, keeping ``line_id`` and ``source_blob``."""
    is_valid = ~F.col("is_blank") & F.col("reason").isNull()
    schema = ", ".join(
        f"`{name.upper()}` {dtype}" for name, dtype in table.source_types.items()
    )
    # The generator ensures each line is parsed once, however its columns are used downstream.
    record = F.inline(F.array(F.from_json("line_text", schema, {"timeZone": "UTC"})))
    return (
        validated_lines.filter((F.col("target_table") == table.name) & is_valid)
        .select(record, "line_id", "source_blob")
        .toDF(*table.source_types, "line_id", "source_blob")
    )


def flag_missing_or_duplicate_ids(validated_lines: DataFrame) -> DataFrame:
    """Flag lines with a null or duplicate id as rejected. An id's first occurrence stays valid."""
    ids = materialize(
        union_all(
            parse_valid_lines(validated_lines, table).select(
                F.lit(table.name).alias("target"),
                F.col(table.id_column).alias("id"),
                "line_id",
            )
            for table in EXPORTED_TABLES
        )
    )
    first_occurrences = (
        ids.dropna().groupBy("target", "id").agg(F.min("line_id").alias("line_id"))
    )
    id_error = (
        F.when(F.col("id").isNull(), "null_id")
        .otherwise("repeated_id")
        .alias("id_fault")
    )
    rejected = materialize(
        ids.join(first_occurrences, "line_id", "anti").select("line_id", id_error)
    )
    joined = validated_lines.join(rejected, "line_id", "left")
    flagged = joined.withColumn("reason", F.coalesce("reason", "id_fault")).drop(
        "id_fault"
    )
    return materialize(flagged, partition_by="target_table")


def count_lines_per_file(validated_lines: DataFrame) -> DataFrame:
    """Count blank, rejected and valid lines per file. The counts sum to the file's line count."""
    blank_count = F.count_if("is_blank")
    rejected_count = F.count("reason")
    return validated_lines.groupBy("source_blob", "target_table").agg(
        blank_count.alias("blank_lines"),
        rejected_count.alias("rejected_lines"),
        (F.count("*") - blank_count - rejected_count).alias("loaded_rows"),
    )


def get_landed_ids(df: DataFrame, table: RawTable) -> DataFrame:
    """Return each landed row's table, source file, id and number of null source columns."""
    null_count_sql = " + ".join(f"int(`{name}` IS NULL)" for name in table.source_types)
    return df.selectExpr(
        f"'{table.name}' AS target_table",
        "source_blob",
        f"`{table.id_column}` AS row_id",
        f"{null_count_sql} AS null_cells",
    )


def detect_schema_drift(
    lines: DataFrame, tables: Sequence[RawTable] = EXPORTED_TABLES
) -> DataFrame:
    """Report each file's unexpected keys and the expected keys missing from any of its objects.

    Args:
        lines: The result of :func:`filter_export_lines` for the same tables.
    """
    expected_keys = F.map_keys(_declared_types(tables))

    def find_drifted_keys(keys: Column) -> Column:
        return F.concat(
            F.array_except(keys, expected_keys), F.array_except(expected_keys, keys)
        )

    key_diff = once(parse_object_members(F.col("line_text"))["key"], find_drifted_keys)
    drifted_keys = F.when(_passes_fast_validation(tables), F.array()).otherwise(
        key_diff
    )
    # Every object also yields one null key, so a single pass counts the objects as well.
    json_key = F.explode(
        F.array_append(drifted_keys, F.lit(None).cast("string"))
    ).alias("json_key")
    key_counts = (
        lines.select("source_blob", "target_table", "line_id", json_key)
        .groupBy("source_blob", "target_table", "json_key")
        .agg(
            F.count("*").alias("affected_lines"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    key_counts = materialize(key_counts)
    object_counts = key_counts.filter(F.col("json_key").isNull()).select(
        "source_blob", F.col("affected_lines").alias("object_lines")
    )
    drift_type = F.when(
        F.array_contains(expected_keys, F.col("json_key")), "absent"
    ).otherwise("unknown")
    return (
        key_counts.dropna(subset="json_key")
        .join(object_counts, "source_blob")
        .select(
            "source_blob",
            "json_key",
            drift_type.alias("drift"),
            "affected_lines",
            "first_line_id",
            "object_lines",
        )
    )


def to_staged_loans(contracts: DataFrame) -> DataFrame:
    """Map exported contracts to the staging schema. Columns that need other tables stay null."""
    placeholder_cols = (
        "vehicle_id",
        "client_name",
        "vehicle_make",
        "vehicle_model",
        "vehicle_year",
        "status_raw",
        "renewed",
        "renewed_date",
    )
    return contracts.dropna(subset="contract_id").select(
        F.col("contract_id").cast("string").alias("contract_id"),
        principal().alias("loan_amount"),
        F.col("contract_date").alias("issue_date"),
        F.col("plan_close_date").alias("due_date"),
        *[F.lit(None).alias(name) for name in placeholder_cols],
    )
