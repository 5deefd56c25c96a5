"""The liquidity catalog: vehicle models accepted as collateral and their lending limits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.expressions import first_matching_label
from pledgebook.functions.money import FRACTION_TYPE, to_money
from pledgebook.functions.text import to_catalog_key, normalize_name
from pledgebook.operators.frames import union_all
from pledgebook.operators.groups import last_per_group, with_row_number
from pledgebook.operators.joins import lookup_join
from pledgebook.operators.similarity import find_nearest_names
from pledgebook.operators.vehicles import MODEL_FIELD

MODEL_KEY = ["make_key", "model_key"]
LENDING_TERMS = ["liquidity_class", "ltv_max", "buyout_price"]


def is_synthetic() -> Column:
    """Return whether a catalog row's price is still a synthetic seed value."""
    return F.col("price_source").eqNullSafe("synthetic")


def has_synthetic_prices(catalog: DataFrame) -> Column:
    """Return a scalar subquery that is true if any catalog price is still synthetic."""
    return catalog.agg(F.count_if(is_synthetic()) > 0).scalar()


def max_loan_amount() -> Column:
    """Return the maximum loan amount for a catalog row, before any inspection discount."""
    return to_money(F.col("ltv_max") * F.col("buyout_price"))


def with_model_key(df: DataFrame) -> DataFrame:
    """Add the catalog join key, derived from the user-entered ``make`` and ``model``."""
    return df.withColumns(
        {"make_key": to_catalog_key("make"), "model_key": to_catalog_key("model")}
    )


def _with_catalog_entry(
    df: DataFrame, catalog: DataFrame, join_keys: list[str], id_column: str
) -> DataFrame:
    entries = last_per_group(
        catalog.select(*join_keys, "entry_no", *LENDING_TERMS), join_keys, ["entry_no"]
    )
    joined = lookup_join(df, entries, join_keys, id_column)
    return joined.withColumn("in_catalog", F.col("entry_no").isNotNull())


def with_entry_for_inspection(inspections: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the latest catalog entry for the ``make`` and ``model`` entered by the assessor."""
    keyed_inspections = with_model_key(inspections)
    keyed_catalog = with_model_key(catalog)
    return _with_catalog_entry(
        keyed_inspections, keyed_catalog, MODEL_KEY, "assessment_id"
    )


def with_entry_for_vehicle(vehicles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the latest catalog entry for a make and model parsed from free text."""
    key_columns = {
        "vehicle_make": normalize_name("make"),
        "vehicle_model": normalize_name("model"),
    }
    return _with_catalog_entry(
        vehicles, catalog.withColumns(key_columns), list(key_columns), "contract_id"
    )


def with_reporting_types(entries: DataFrame) -> DataFrame:
    """Cast the numeric catalog columns to the wider types used by all reports."""
    return entries.withColumns(
        {
            "ltv_max": F.col("ltv_max").cast(FRACTION_TYPE),
            "buyout_price": to_money(F.col("buyout_price")),
        }
    )


def listing(catalog: DataFrame) -> DataFrame:
    """Return the catalog with display positions, maximum loan amounts and a synthetic price flag."""
    numbered = with_row_number(
        catalog, [], ["make", "model", "entry_no"], "list_position"
    )
    return with_reporting_types(numbered).select(
        "entry_no",
        "list_position",
        "make",
        "model",
        *LENDING_TERMS,
        "price_source",
        max_loan_amount().alias("max_loan_by_catalog"),
        has_synthetic_prices(catalog).alias("synthetic_marker"),
    )


def compute_distribution(catalog: DataFrame) -> DataFrame:
    """Count all rows and synthetic rows by liquidity class, by price source and in total."""
    counts = [
        F.count("*").alias("row_count"),
        F.count_if(is_synthetic()).alias("synthetic_rows"),
    ]
    breakdowns = {
        "liquidity_class": catalog.groupBy(F.col("liquidity_class").alias("label")).agg(
            *counts
        ),
        "price_source": catalog.groupBy(F.col("price_source").alias("label")).agg(
            *counts
        ),
        "total": catalog.agg(F.lit(None).cast("string").alias("label"), *counts),
    }
    return union_all(
        df.select(F.lit(name).alias("dimension"), "*")
        for name, df in breakdowns.items()
    )


def _get_latest_entry(df: DataFrame, order_by: str, alias: str) -> DataFrame:
    """Return the latest row per model key as a struct column named ``alias``."""
    entry = F.max_by(F.struct(*df.columns), order_by)
    return with_model_key(df).groupBy(*MODEL_KEY).agg(entry.alias(alias))


def merge_sheets(
    catalog: DataFrame, accepted_rows: DataFrame, now: datetime
) -> DataFrame:
    """Upsert accepted sheet rows into the catalog, returning the latest row per model.

    Updated models keep their entry number, and new models are numbered after all existing entries.
    ``is_news`` flags rows where a sheet adds a model or changes its catalog values.
    """
    content_columns = ["make", "model", *LENDING_TERMS, "remark", "price_source"]
    value_columns = [*content_columns, "updated_at"]
    updates = accepted_rows.withColumns(
        {"price_source": F.lit("client"), "updated_at": F.lit(now)}
    )
    existing = _get_latest_entry(with_reporting_types(catalog), "entry_no", "old")
    incoming = _get_latest_entry(
        updates.select("line_id", *value_columns), "line_id", "new"
    )

    is_catalog_only = F.col("new").isNull()
    is_unchanged = F.expr(
        " AND ".join(f"old.{name} <=> new.{name}" for name in content_columns)
    )
    actions = {"kept": is_catalog_only, "inserted": F.col("old").isNull()}
    merged = existing.join(incoming, MODEL_KEY, "full").select(
        *MODEL_KEY,
        *[
            F.when(is_catalog_only, F.col("old")[name])
            .otherwise(F.col("new")[name])
            .alias(name)
            for name in value_columns
        ],
        first_matching_label(actions, "replaced").alias("action"),
        (~is_catalog_only & ~is_unchanged).alias("is_news"),
        "old.entry_no",
        "new.line_id",
    )
    max_entry_no = catalog.agg(F.coalesce(F.max("entry_no"), F.lit(0))).scalar()
    return (
        with_row_number(merged, ["action"], ["line_id", "entry_no"], "arrival")
        .withColumn("entry_no", F.coalesce("entry_no", max_entry_no + F.col("arrival")))
        .drop("line_id", "arrival")
    )


def compare_defaults(catalog: DataFrame, accepted_rows: DataFrame) -> DataFrame:
    """Compare each model's seeded liquidity class and LTV limit with the values in the sheets."""
    columns = ["make", "model", "liquidity_class", "ltv_max"]
    seeded = with_reporting_types(catalog.filter(is_synthetic())).select(
        "entry_no", *columns
    )
    joined = _get_latest_entry(seeded, "entry_no", "seed").join(
        _get_latest_entry(
            accepted_rows.select("line_id", *columns), "line_id", "sheet"
        ),
        MODEL_KEY,
        "full",
    )
    verdicts = {
        "default_only": F.col("sheet").isNull(),
        "sheet_only": F.col("seed").isNull(),
        "same": F.expr(
            "seed.liquidity_class <=> sheet.liquidity_class AND seed.ltv_max <=> sheet.ltv_max"
        ),
    }
    return joined.select(
        *MODEL_KEY,
        F.col("seed.liquidity_class").alias("default_class"),
        F.col("seed.ltv_max").alias("default_ltv"),
        F.col("sheet.liquidity_class").alias("sheet_class"),
        F.col("sheet.ltv_max").alias("sheet_ltv"),
        first_matching_label(verdicts, "different").alias("verdict"),
    )


def suggest_spellings(
    attribute_values: DataFrame, catalog: DataFrame, max_edits: int
) -> DataFrame:
    """Return model names missing from the catalog, with their counts and closest catalog match.

    Args:
        attribute_values: Current, non-blank attribute values.
    """
    model_counts = (
        attribute_values.filter(F.col("id_field") == MODEL_FIELD)
        .groupBy(normalize_name("field_value").alias("text"))
        .agg(F.count("*").alias("value_rows"))
    )
    catalog_names = catalog.select(
        normalize_name(F.concat_ws(" ", "make", "model")).alias("name")
    )
    unmatched = model_counts.join(catalog_names, F.col("text") == F.col("name"), "anti")
    return find_nearest_names(unmatched, catalog_names, max_edits).selectExpr(
        "text AS model_text", "value_rows", "name AS suggestion", "distance"
    )
