"""Build and compare schema fingerprints to detect schema drift.

A fingerprint lists the source system's columns, one per line, as
``table,position,column,type code,length,scale``. The vendor can change that schema without notice,
and numbers read with the wrong schema still look plausible, so any difference stops the pipeline.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType

from pledgebook.errors import SchemaMismatchError
from pledgebook.functions.expressions import typed_literal, first_matching_label
from pledgebook.functions.text import matches
from pledgebook.sources.inputs import LINEAGE_TYPES

FINGERPRINT_FIELDS = (
    "table_name",
    "position",
    "column_name",
    "type_code",
    "length",
    "scale",
)

# The source system's supported type codes. An unknown code never falls back to a similar type.
TYPE_BY_CODE = {
    "7": "bigint",
    "8": "bigint",
    "12": "date",
    "27": "double",
    "35": "timestamp",
    "37": "string",
}
# This code is an integer at scale 0 and a decimal at a negative scale.
SCALED_INTEGER_CODE = "16"

# Type code and length in bytes recorded for each Spark type. Text has no fixed length.
CODE_BY_SPARK_TYPE = {
    "short": (7, 2),
    "integer": (8, 4),
    "date": (12, 4),
    "long": (16, 8),
    "decimal": (16, 8),
    "double": (27, 8),
    "timestamp": (35, 8),
    "timestamp_ntz": (35, 8),
    "string": (37, 0),
    "binary": (37, 0),
}


def measure(schemas: Mapping[str, StructType]) -> list[str]:
    """Build fingerprint lines from source schemas keyed by table name."""
    lines = []
    for table, schema in schemas.items():
        for position, field in enumerate(schema, 1):
            dtype = field.dataType
            if dtype.typeName() not in CODE_BY_SPARK_TYPE:
                raise SchemaMismatchError(
                    f"{table}.{field.name} has the unknown type {dtype.typeName()}"
                )
            code, length = CODE_BY_SPARK_TYPE[dtype.typeName()]
            scale = -dtype.scale if isinstance(dtype, DecimalType) else 0
            lines.append(
                f"{table},{position},{field.name.upper()},{code},{length},{scale}"
            )
    return lines


def describe_mismatch(subject: str, expected: set[str], actual: set[str]) -> str | None:
    """Describe how two sets of column definitions differ, or return None if they are equal."""
    if expected == actual:
        return None
    return (
        f"{subject}: only expected {sorted(expected - actual)}, "
        f"only found {sorted(actual - expected)}"
    )


def _parse_fingerprint_lines(lines: DataFrame) -> DataFrame:
    """Split fingerprint lines into fields. A line without exactly six is kept with null fields."""
    parts = F.split("line_text", ",")
    fields = F.when(F.size(parts) == len(FINGERPRINT_FIELDS), parts)
    return lines.select("line_id", "source_blob", fields.alias("cells")).select(
        "line_id",
        "source_blob",
        *[F.col("cells")[i].alias(name) for i, name in enumerate(FINGERPRINT_FIELDS)],
    )


def _get_column_definitions(lines: DataFrame, output_col: str) -> DataFrame:
    """Return the last definition for each file, table and column."""
    definition = F.concat_ws(",", "position", "type_code", "length", "scale")
    last_definition = F.max_by(
        F.when(F.col("table_name").isNotNull(), definition), "line_id"
    )
    return (
        _parse_fingerprint_lines(lines)
        .groupBy("source_blob", "table_name", "column_name")
        .agg(last_definition.alias(output_col))
    )


def compare_probes(stored_lines: DataFrame, probe_lines: DataFrame) -> DataFrame:
    """Return every column in which a probe differs from the stored fingerprint.

    A matching probe yields one row with ``difference`` set to ``none``. The collected sets contain
    only stored columns, so their size is bounded by the source schema regardless of the probe.
    """
    join_keys = ["table_name", "column_name"]
    stored_defs = (
        _get_column_definitions(stored_lines, "expected")
        .dropna(subset="expected")
        .drop("source_blob")
    )
    joined = _get_column_definitions(probe_lines, "measured").join(
        stored_defs, join_keys, "left"
    )
    is_mismatch = ~F.col("measured").eqNullSafe(F.col("expected"))
    is_stored = F.col("expected").isNotNull()
    added_or_changed = joined.filter(is_mismatch).withColumn(
        "difference", F.when(is_stored, "changed").otherwise("added")
    )

    stored_column = F.struct(*join_keys, "expected")
    probes = joined.groupBy("source_blob").agg(
        F.collect_set(F.when(is_stored, stored_column)).alias("kept"),
        F.bool_or(is_mismatch).alias("is_altered"),
    )
    removed_columns = F.array_except(
        stored_defs.agg(F.collect_set(stored_column)).scalar(), "kept"
    )
    removed_or_unchanged = (
        probes.withColumn("lost", removed_columns)
        .select("source_blob", "is_altered", F.inline_outer("lost"))
        .filter(is_stored | ~F.col("is_altered"))
        .withColumn("difference", F.when(is_stored, "removed").otherwise("none"))
    )
    return added_or_changed.unionByName(
        removed_or_unchanged, allowMissingColumns=True
    ).select("source_blob", *join_keys, "difference", "expected", "measured")


def declared_type(type_code: Column, scale: Column) -> Column:
    """Return the raw-layer type for a source type code, or null if the code is unknown."""
    scaled_type = first_matching_label(
        {"bigint": matches(scale, "-?0+"), "decimal": matches(scale, "-[0-9]+")}
    )
    return F.when(type_code == SCALED_INTEGER_CODE, scaled_type).otherwise(
        typed_literal(TYPE_BY_CODE, "map<string, string>")[type_code]
    )


def _type_family(dtype: DataType) -> str:
    """Return the type name without decimal precision and scale or the ``_ntz`` suffix."""
    return dtype.simpleString().partition("(")[0].removesuffix("_ntz")


def compare_with_live(
    fingerprint_lines: DataFrame, live_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return the mismatched columns and a ``verdict`` for each fingerprint and live table.

    Column order, nullability and decimal precision are ignored. The size of each array is bounded
    by the table's column count.
    """
    live_columns = {
        table: [f"{field.name} {_type_family(field.dataType)}" for field in schema]
        for table, schema in live_schemas.items()
    }
    parsed = _parse_fingerprint_lines(fingerprint_lines).withColumnRenamed(
        "source_blob", "fingerprint"
    )
    name = F.lower("column_name")
    dtype = declared_type(F.col("type_code"), F.col("scale"))
    unknown_type = F.when(dtype.isNull(), F.struct(name.alias("name"), "type_code"))
    declared_df = parsed.select(
        "fingerprint",
        F.concat(F.lit("raw_"), F.lower("table_name")).alias("target_table"),
        F.concat(name, F.lit(" "), dtype).alias("expected"),
        unknown_type.alias("unknown"),
    ).filter(F.col("target_table").isin(*live_schemas))

    # Every table is expected to have the lineage columns, even if it is missing from a fingerprint.
    lineage_rows = [
        {"target_table": table, "expected": f"{column} {column_type}"}
        for table in live_schemas
        for column, column_type in LINEAGE_TYPES.items()
    ]
    lineage_df = (
        parsed.select("fingerprint")
        .distinct()
        .select(
            "fingerprint",
            F.inline(
                typed_literal(
                    lineage_rows, "array<struct<target_table string, expected string>>"
                )
            ),
        )
    )
    expected_schemas = (
        declared_df.unionByName(lineage_df, allowMissingColumns=True)
        .groupBy("fingerprint", "target_table")
        .agg(
            F.collect_set("expected").alias("expected"),
            F.collect_set("unknown").alias("unknown"),
        )
    )

    actual_columns = typed_literal(live_columns, "map<string, array<string>>")[
        F.col("target_table")
    ]
    schema_diff = expected_schemas.select(
        "fingerprint",
        "target_table",
        F.sort_array("unknown").alias("unknown"),
        F.sort_array(F.array_except("expected", actual_columns)).alias("only_expected"),
        F.sort_array(F.array_except(actual_columns, "expected")).alias("only_live"),
    )
    verdict_conditions = {
        "unknown_type": F.size("unknown") > 0,
        "mismatch": F.size("only_expected") + F.size("only_live") > 0,
    }
    return schema_diff.withColumn(
        "verdict", first_matching_label(verdict_conditions, "ok")
    )
