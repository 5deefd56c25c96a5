"""Queries for inspection forms, stored assessments and discount factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.config import Settings
from pledgebook.functions.money import FRACTION_TYPE, to_money
from pledgebook.operators import assessments
from pledgebook.plans import audits, models, requests, views
from pledgebook.queries.defaults import DRY_RUN_SETTINGS, WEIGHTED_DRY_RUN_SETTINGS
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import APP_REQUESTS, ASSESSMENTS


def assessment_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Classify each submitted inspection form as invalid, blocked or accepted."""
    book = Book(spark, data_dir, settings)
    evaluated_forms = requests.judge_forms(book, book.read(APP_REQUESTS))
    return evaluated_forms.select(
        "request_id", "verdict", "in_catalog", "liquidity_class"
    )


def assessment_submit(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Store new inspection forms as assessments with discounts and a maximum loan amount."""
    return requests.submit_assessments(Book(spark, data_dir, settings)).select(
        "request_id",
        "contract_id",
        "vehicle_id",
        F.size("applied_factors").alias("factor_count"),
        "total_discount",
        "base_price",
        "max_loan",
        (~F.col("in_catalog")).alias("policy_deviation"),
    )


def factor_catalog_scoring(
    spark: SparkSession, data_dir: str, settings: Settings = WEIGHTED_DRY_RUN_SETTINGS
) -> DataFrame:
    """Score inspection forms using the factor file and policy weights, or report a stop factor."""
    return requests.score_by_factor_file(Book(spark, data_dir, settings)).select(
        "request_id",
        "stop_factor",
        F.col("applied_factors.factor_id").alias("factor_ids"),
        "total_discount",
        "max_loan",
    )


def latest_inspections(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Return each inspected contract's latest assessment, used for its card and loan limit."""
    stored_assessments = Book(spark, data_dir, settings).read(ASSESSMENTS)
    latest = assessments.get_latest_assessments(
        stored_assessments,
        "assessor",
        "vehicle_year",
        "total_discount",
        "base_price",
        "max_loan",
    )
    return latest.withColumns(
        {
            "total_discount": F.col("total_discount").cast(FRACTION_TYPE),
            "base_price": to_money(F.col("base_price")),
            "max_loan": to_money(F.col("max_loan")),
        }
    )


def inspected_vehicles(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Enrich pledges with the inspected vehicle's year and VIN, if recorded, and flag conflicts."""
    book = Book(spark, data_dir, settings)
    vehicles = views.with_vehicle(book, views.contracts(book))
    return assessments.compare_with_pledges(vehicles, book.read(ASSESSMENTS))


def assessment_discount_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Check each assessment's stored total discount against its applied factors."""
    return assessments.audit_discounts(
        Book(spark, data_dir, settings).read(ASSESSMENTS)
    )


def factor_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Rank inspection factors by how often they reduce the price, and report the discount size."""
    return assessments.summarize_factor_impact(
        Book(spark, data_dir, settings).read(ASSESSMENTS)
    )


def factor_weight_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Estimate the weight of each inspection discount factor from actual sale prices."""
    return models.propose_factor_weights(Book(spark, data_dir, settings))


def valuation_as_of(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Return each open loan's valuation as of the start of pre-marketing, or a fallback."""
    book = Book(spark, data_dir, settings)
    loans_with_due_date = views.open_contracts(book).dropna(subset="plan_close_date")
    return views.with_valuation(book, loans_with_due_date).select(
        "contract_id",
        "threshold_date",
        "basis",
        "assessment_id",
        "assessed_on",
        "base_price",
    )


def backfill_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """List overdue loans that need a vehicle inspection before they can be priced."""
    return audits.list_missing_inspections(Book(spark, data_dir, settings))
