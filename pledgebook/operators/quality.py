"""Data quality checks on the inputs to the status model and the vehicle columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.config import Policy
from pledgebook.functions.expressions import (
    all_matching_labels,
    create_literal_df,
    first_matching_label,
)
from pledgebook.functions.money import safe_divide
from pledgebook.functions.status import is_open
from pledgebook.functions.text import encoding_finding, is_filled
from pledgebook.operators.chains import with_predecessor
from pledgebook.operators.groups import last_per_group
from pledgebook.operators.loans import with_renewal
from pledgebook.sources.inputs import LINEAGE_TYPES
from pledgebook.sources.scratch import materialize

ANOMALIES = (
    "empty_due",
    "empty_issue",
    "nonpositive_term",
    "past_due",
    "negative_cycle_day",
    "renewal_no_predecessor",
)

# Substrings of a custom field's name that mark it as a candidate source for each topic.
TOPIC_FRAGMENTS = {
    "make": ("MARK", "BRAND"),
    "model": ("MODEL",),
    "year": ("YEAR", "GOD"),
    "plate": ("NUM", "GOSNOM", "REG", "PLATE"),
    "vin": ("VIN", "AUTO"),
    "sale_price": ("SALE", "PRICE", "REALIZ", "SOLD"),
}
_FIELD_NAME_TEMPLATE = r"(?s)\A&\$DIR_CUSTOM_FIELDS\.(.*)#&\z"


def find_contract_anomalies(
    contracts_df: DataFrame, operations_df: DataFrame, as_of_date: date, policy: Policy
) -> DataFrame:
    """Return one row for each status model assumption that a contract violates."""
    detail_cols = ["contract_date", "plan_close_date", "id_prev_contract"]
    base_df = materialize(
        contracts_df.select("contract_id", "contract_state", *detail_cols)
    )
    issue_date = F.col("contract_date")
    due_date = F.col("plan_close_date")
    date_anomaly_conditions = {
        "empty_due": due_date.isNull(),
        "empty_issue": issue_date.isNull(),
        "nonpositive_term": due_date <= issue_date,
        "past_due": due_date < F.lit(as_of_date),
        "negative_cycle_day": issue_date > F.lit(as_of_date),
    }
    date_anomalies_df = base_df.filter(is_open()).select(
        "contract_id",
        F.explode(all_matching_labels(date_anomaly_conditions)).alias("anomaly"),
        *detail_cols,
    )
    orphans_df = with_predecessor(base_df, base_df.select("contract_id")).filter(
        F.col("prev_contract_id").isNull()
    )
    link_anomalies_df = (
        with_renewal(orphans_df, operations_df, policy)
        .filter(~F.col("by_payment"))
        .select(
            "contract_id",
            F.lit("renewal_no_predecessor").alias("anomaly"),
            *detail_cols,
        )
    )
    return date_anomalies_df.unionByName(link_anomalies_df)


def fill_for_text(values: DataFrame) -> DataFrame:
    """Replace each attribute's ``field_value`` with an ``is_filled`` flag."""
    return values.withColumn("is_filled", is_filled("field_value")).drop("field_value")


def check_field_integrity(values: DataFrame, subjects_df: DataFrame) -> DataFrame:
    """Count populated rows, duplicates, orphans and subjects missing a value per custom field.

    Args:
        values: The current attribute values, with ``is_filled``.
    """
    per_object_df = values.groupBy("id_field", "id_obj").agg(
        F.count("*").alias("entries"), F.count_if("is_filled").alias("filled")
    )
    subject_ids_df = subjects_df.selectExpr("id AS id_obj", "true AS is_known")
    filled_count = F.col("filled")
    is_known = F.col("is_known").isNotNull()
    per_field_df = (
        per_object_df.join(subject_ids_df, "id_obj", "left")
        .groupBy("id_field")
        .agg(
            F.sum("entries").alias("value_rows"),
            F.sum(filled_count).alias("filled_rows"),
            F.count(F.when(filled_count > 0, F.col("id_obj"))).alias("filled_objects"),
            F.count(F.when(filled_count > 1, F.col("id_obj"))).alias(
                "repeated_objects"
            ),
            F.sum(F.when(is_known, 0).otherwise(filled_count)).alias("orphan_rows"),
            F.count_if(is_known & (filled_count > 0)).alias("subjects_with"),
        )
    )
    total_subjects = F.col("subjects")
    missing_count = total_subjects - F.col("subjects_with")
    return (
        per_field_df.withColumn("subjects", subjects_df.agg(F.count("*")).scalar())
        .withColumns(
            {
                "subjects_without": missing_count,
                "missing_share": safe_divide(missing_count, total_subjects),
            }
        )
        .drop("subjects", "subjects_with")
    )


def evaluate_candidate_fields(
    fields_df: DataFrame, object_tables_df: DataFrame, values: DataFrame
) -> DataFrame:
    """Match custom fields to topics by name and report whether each candidate is populated.

    Args:
        fields_df: Raw rows of the custom field lookup table, with ``line_id``.
        object_tables_df: Raw rows of the lookup table of object types a field can describe.
        values: The current attribute values, with ``is_filled``.
    """

    def get_latest_records(df: DataFrame, *columns: str) -> DataFrame:
        records_df = df.dropna(subset="id").select("id", "line_id", *columns)
        return last_per_group(records_df, ["id"], ["line_id"])

    matching_topics = all_matching_labels(
        {
            topic: F.col("name").rlike("|".join(fragments))
            for topic, fragments in TOPIC_FRAGMENTS.items()
        }
    )
    candidates_df = get_latest_records(fields_df, "name", "id_obj_table").select(
        F.explode(matching_topics).alias("topic"),
        F.col("id").alias("id_field"),
        F.regexp_replace("name", _FIELD_NAME_TEMPLATE, "$1").alias("field_name"),
        "id_obj_table",
    )
    table_names_df = get_latest_records(object_tables_df, "dbtable").selectExpr(
        "id AS id_obj_table", "dbtable AS object_table"
    )
    fill_counts_df = values.groupBy("id_field").agg(
        F.count("*").alias("value_rows"), F.count_if("is_filled").alias("filled_rows")
    )
    candidate_stats_df = (
        candidates_df.join(table_names_df, "id_obj_table", "left")
        .join(fill_counts_df, "id_field", "left")
        .fillna(0, ["value_rows", "filled_rows"])
    )
    all_topics_df = create_literal_df(
        fields_df.sparkSession,
        [{"topic": topic} for topic in TOPIC_FRAGMENTS],
        "topic string",
    )
    verdict_conditions = {
        "source": F.col("filled_rows") > 0,
        "rejected": F.col("filled_rows") == 0,
    }
    return all_topics_df.join(candidate_stats_df, "topic", "left").select(
        "topic",
        "id_field",
        "field_name",
        "object_table",
        "value_rows",
        "filled_rows",
        first_matching_label(verdict_conditions, "not_found").alias("verdict"),
    )


def build_completeness_report(vehicles_df: DataFrame) -> DataFrame:
    """Compute each derived column's completeness for all and open contracts in a single pass.

    Args:
        vehicles_df: Contracts with vehicle columns and ``status_raw``.
    """
    scopes = {"all": F.lit(True), "open": is_open()}
    is_unparsed = F.col("parse_class") == "unparsed"
    always_false = F.lit(False)
    # Two conditions per column: it is populated, and its source text exists but failed to parse.
    column_conditions = {
        "vehicle_id": (F.col("vehicle_id").isNotNull(), always_false),
        "vehicle_make": (F.col("vehicle_make").isNotNull(), is_unparsed),
        "vehicle_model": (F.col("vehicle_model").isNotNull(), is_unparsed),
        "vehicle_year": (always_false, always_false),
        "status_raw": (F.col("status_raw").isNotNull(), always_false),
    }

    def build_report_row(scope: str, column: str) -> Column:
        filled_count, unparsed_count = (
            F.count_if(scopes[scope] & condition)
            for condition in column_conditions[column]
        )
        contract_count = F.count_if(scopes[scope])
        return F.struct(
            F.lit(scope).alias("scope"),
            F.lit(column).alias("column_name"),
            filled_count.alias("filled"),
            unparsed_count.alias("unparsed"),
            (contract_count - filled_count - unparsed_count).alias("missing"),
            safe_divide(filled_count, contract_count).alias("filled_share"),
        )

    report_rows = F.array(
        *[
            build_report_row(scope, column)
            for scope in scopes
            for column in column_conditions
        ]
    )
    return vehicles_df.agg(report_rows.alias("lines")).select(F.inline("lines"))


def _get_text_columns(raw: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in raw.dtypes
        if dtype == "string" and name not in LINEAGE_TYPES
    ]


def findings_for_texts(raw: DataFrame) -> DataFrame:
    """Replace each text value in a raw table with the result of its encoding check."""
    return raw.withColumns(
        {name: encoding_finding(F.col(name)) for name in _get_text_columns(raw)}
    )


def count_findings(findings_df: DataFrame) -> DataFrame:
    """Count :func:`findings_for_texts` results by column and finding, with a sample row ID."""
    id_col = findings_df.columns[0]
    return (
        findings_df.unpivot(
            id_col, _get_text_columns(findings_df), "column_name", "finding"
        )
        .dropna(subset="finding")
        .groupBy("column_name", "finding")
        .agg(F.count("*").alias("texts"), F.min(id_col).alias("first_row_id"))
    )


def check_foreign_key(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return a single row with counts of null and orphaned foreign key values.

    Child rows are aggregated by key before the join, so a skewed key contributes only one row.
    The first column of ``parent_df`` must be its primary key.
    """
    key_counts_df = child_df.groupBy(F.col(foreign_key).alias("id")).count()
    parent_ids_df = parent_df.select(
        F.col(parent_df.columns[0]).alias("id"), F.lit(True).alias("is_known")
    )
    is_null = F.col("id").isNull()
    row_count = F.col("count")
    is_orphan = ~is_null & F.col("is_known").isNull()
    counts_df = key_counts_df.join(parent_ids_df, "id", "left").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(is_null, row_count)).alias("null_rows"),
        F.sum(F.when(is_orphan, row_count)).alias("broken_rows"),
        F.count_if(is_orphan).alias("missing_ids"),
    )
    return counts_df.fillna(0)
