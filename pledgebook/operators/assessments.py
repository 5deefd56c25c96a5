"""Vehicle inspections: form validation, assessments, and the reports derived from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.config import Policy
from pledgebook.functions.clock import utc_date
from pledgebook.functions.expressions import first_matching_label
from pledgebook.functions.factors import get_latest_factor_value, summed_discount
from pledgebook.functions.money import (
    FRACTION_TYPE,
    MONEY_TOTAL_TYPE,
    principal,
    safe_divide,
    to_money,
)
from pledgebook.functions.status import offset_days
from pledgebook.functions.text import (
    clean_identifier,
    is_filled,
    normalize_name,
    parse_unsigned_int,
    vehicle_id,
)
from pledgebook.operators.catalog import with_entry_for_inspection
from pledgebook.operators.factor_bands import apply_bands
from pledgebook.operators.groups import first_per_group, last_per_group, with_row_number

# Sort key for the assessments of a contract.
ORDER = ["created_at", "assessment_id"]
NOT_RUNNING = "not_running"


def evaluate_forms(
    requests: DataFrame, catalog: DataFrame, bands: DataFrame, policy: Policy
) -> DataFrame:
    """Deduplicate inspection forms and add their catalog entry, applied factors and ``verdict``.

    A complete form is rejected only for a red liquidity class or a ``stop_factor``. A non-running
    vehicle is rejected regardless of the bands. A model missing from the catalog is accepted and
    reported to the owner afterwards.
    """
    submitted = requests.filter(F.col("kind") == "assess")
    forms = first_per_group(submitted, ["request_id"], ["received_at"]).select(
        "*",
        "form.make",
        "form.model",
        assessment_id_for_request().alias("assessment_id"),
    )
    photos = F.col("form.photo_types")
    unknown_photo_types = F.array_except(photos, F.lit(list(policy.photo_types)))
    has_surrogate_id = (
        is_filled("form.no_vin_reason") & clean_identifier("form.plate").isNotNull()
    )
    has_make_and_model = is_filled("form.make") & is_filled("form.model")
    is_not_running = get_latest_factor_value(F.col("form.factors"), NOT_RUNNING) == "1"
    verdicts = {
        "forbidden": ~F.col("actor_role").eqNullSafe("assessor"),
        "incomplete": F.col("contract_id").isNull() | ~has_make_and_model,
        "no_identity": clean_identifier("form.vin").isNull() & ~has_surrogate_id,
        "bad_photos": photos.isNull()
        | ~F.size(photos).between(policy.min_photos, policy.max_photos)
        | (F.size(unknown_photo_types) > 0),
        "red_class": F.col("liquidity_class") == "red",
        NOT_RUNNING: is_not_running,
        "stop_factor": F.col("banded_stop").isNotNull(),
    }
    scored = forms.join(apply_bands(forms, bands, policy.weights), "request_id", "left")
    return with_entry_for_inspection(scored, catalog).withColumns(
        {
            "applied_factors": F.coalesce("applied_factors", F.array()),
            "stop_factor": F.when(is_not_running, NOT_RUNNING).otherwise(
                F.col("banded_stop")
            ),
            "verdict": first_matching_label(verdicts, "accepted"),
        }
    )


def assessment_id_for_request() -> Column:
    """Derive the assessment ID from the request ID, so it is stable across replays."""
    return F.format_string("R%019d", "request_id")


def assess(forms: DataFrame) -> DataFrame:
    """Add the columns of a stored assessment to the result of :func:`evaluate_forms`."""
    factors = F.col("form.factors")
    vin = clean_identifier("form.vin")
    inspected_on = utc_date("received_at")
    price_multiplier = F.greatest(1 + F.col("total_discount"), F.lit(0)).cast(
        FRACTION_TYPE
    )
    max_loan = F.col("buyout_price") * price_multiplier * F.col("ltv_max")
    return (
        forms.withColumn("total_discount", summed_discount(F.col("applied_factors")))
        .withColumn(
            "vehicle_id", vehicle_id(vin, clean_identifier("form.plate"), inspected_on)
        )
        .withColumns(
            {
                "vin": vin,
                "vehicle_year": F.col("form.vehicle_year"),
                "mileage": parse_unsigned_int(
                    get_latest_factor_value(factors, "mileage")
                ),
                "base_price": to_money(F.col("buyout_price")),
                "max_loan": to_money(max_loan),
                "photos_path": F.format_string(
                    "photos/%s/%s/",
                    "vehicle_id",
                    F.date_format(inspected_on, "yyyyMMdd"),
                ),
                "assessor": F.col("actor"),
                "created_at": F.col("received_at"),
            }
        )
    )


def get_latest_assessments(assessments: DataFrame, *columns: str) -> DataFrame:
    """Return the latest assessment per contract, with its ID, timestamp and the given columns."""
    return last_per_group(
        assessments.select("contract_id", *ORDER, *columns), ["contract_id"], ORDER
    )


def compare_with_pledges(vehicles: DataFrame, assessments: DataFrame) -> DataFrame:
    """Reconcile each inspected contract's pledged vehicle with its latest assessment."""
    latest_assessments = get_latest_assessments(
        assessments, "vehicle_year", "vin", "make"
    ).select(
        "contract_id",
        "assessment_id",
        "vehicle_year",
        clean_identifier("vin").alias("inspected_vin"),
        normalize_name("make").alias("inspected_make"),
    )
    verdicts = {
        "other_vin": F.col("vin") != F.col("inspected_vin"),
        "other_make": F.col("vehicle_make") != F.col("inspected_make"),
        "vin_found": F.col("vin").isNull() & F.col("inspected_vin").isNotNull(),
    }
    joined = latest_assessments.join(
        vehicles.select("contract_id", "vin", "vehicle_make"), "contract_id"
    )
    return joined.withColumn("verdict", first_matching_label(verdicts, "no_conflict"))


def with_valuation(
    loans: DataFrame, assessments: DataFrame, today: date, policy: Policy
) -> DataFrame:
    """Add the base valuation used to calculate each loan's selling prices.

    Use the latest priced inspection on or before the start of pre-marketing, falling back to the
    first one after it. Inspections are pre-aggregated to one row per contract and day, so the
    as-of join is bounded by the number of days even for a contract with many inspections.
    """
    candidate = F.struct(*ORDER, "assessed_on", "base_price")
    daily_valuations = (
        assessments.dropna(subset="base_price")
        .withColumn("assessed_on", utc_date("created_at"))
        .filter(F.col("assessed_on") <= F.lit(today))
        .groupBy("contract_id", "assessed_on")
        .agg(F.min(candidate).alias("first"), F.max(candidate).alias("last"))
    )
    histories = daily_valuations.groupBy("contract_id").agg(
        F.min("first").alias("earliest"), F.collect_list("last").alias("daily")
    )
    cutoff_date = F.date_add("plan_close_date", policy.premarketing_from)
    as_of_valuation = F.array_max(
        F.filter("daily", lambda entry: entry["assessed_on"] <= cutoff_date)
    )
    valuation = F.coalesce("in_force", "earliest")
    basis_conditions = {
        "in_force": F.col("in_force").isNotNull(),
        "backfill": valuation.isNotNull(),
    }
    return (
        loans.join(histories, "contract_id", "left")
        .withColumn("in_force", as_of_valuation)
        .withColumns(
            {
                "threshold_date": cutoff_date,
                "basis": first_matching_label(basis_conditions, "none"),
                "assessment_id": valuation["assessment_id"],
                "assessed_on": valuation["assessed_on"],
                "base_price": to_money(valuation["base_price"]),
            }
        )
        .drop("earliest", "daily", "in_force")
    )


def build_inspection_worklist(
    open_contracts: DataFrame, assessments: DataFrame, today: date, policy: Policy
) -> DataFrame:
    """Return overdue loans that have no priced inspection."""
    inspection_stats = assessments.groupBy("contract_id").agg(
        F.count_distinct("assessment_id").alias("inspections"),
        F.max("base_price").alias("any_price"),
    )
    offset = offset_days(today)
    return (
        open_contracts.filter(offset >= policy.inspection_due_from)
        .join(inspection_stats, "contract_id", "left")
        .filter(F.col("any_price").isNull())
        .select(
            "contract_id",
            offset.alias("offset_days"),
            (offset >= policy.realization_from).alias("in_realization"),
            principal().alias("loan_amount"),
            F.coalesce("inspections", F.lit(0)).alias("unpriced_assessments"),
        )
    )


def deviations(assessed_loans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the contract-assessment pairs that violate lending policy, with a ``reason``."""
    excess = F.when(F.col("in_catalog"), to_money(principal() - F.col("max_loan")))
    reasons = {"outside_catalog": ~F.col("in_catalog"), "over_max_loan": excess > 0}
    return (
        with_entry_for_inspection(assessed_loans, catalog)
        .withColumns(
            {
                "reason": first_matching_label(reasons),
                "loan_amount": principal(),
                "max_loan": to_money(F.col("max_loan")),
                "excess": excess,
            }
        )
        .dropna(subset="reason")
    )


def audit_discounts(assessments: DataFrame) -> DataFrame:
    """Reconcile each assessment's stored total discount with the sum of its factor discounts."""
    factors = F.col("applied_factors")
    stored_total = F.col("total_discount")
    computed_total = F.col("summed_discount")
    deepest_discount = F.array_min(factors["discount"])
    position = F.array_position(factors["discount"], deepest_discount).cast("int")
    verdicts = {
        "no_total": stored_total.isNull(),
        "ok": stored_total == computed_total,
        "sign_flipped": stored_total == -computed_total,
    }
    return (
        assessments.withColumn("summed_discount", summed_discount(factors))
        .select(
            "assessment_id",
            F.coalesce(F.array_size(factors), F.lit(0)).alias("factor_count"),
            computed_total,
            (stored_total - computed_total).cast(FRACTION_TYPE).alias("gap"),
            first_matching_label(verdicts, "mismatch").alias("verdict"),
            F.when(
                deepest_discount < 0, F.get(factors, position - 1)["factor_id"]
            ).alias("deepest_factor"),
        )
        .distinct()
    )


def summarize_factor_impact(assessments: DataFrame) -> DataFrame:
    """Summarize how often each factor was applied, how often it reduced the price, and by how much."""
    discount = F.col("factor.discount")
    exploded = assessments.dropDuplicates(["assessment_id"]).select(
        "base_price", F.explode("applied_factors").alias("factor")
    )
    factor_stats = exploded.groupBy(F.col("factor.factor_id").alias("factor_id")).agg(
        F.count("*").alias("applied"),
        F.count_if(discount < 0).alias("cuts"),
        safe_divide(F.sum(discount), F.count(discount)).alias("mean_discount"),
        (-F.sum(discount * F.col("base_price")))
        .cast(MONEY_TOTAL_TYPE)
        .alias("value_cut"),
    )
    numbered = with_row_number(factor_stats, [], [F.desc("cuts"), "factor_id"], "place")
    ranks = numbered.groupBy("cuts").agg(F.min("place").cast("int").alias("cut_rank"))
    return numbered.join(ranks, "cuts").select(*factor_stats.columns, "cut_rank")
