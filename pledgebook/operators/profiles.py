"""Source data profiling: value distributions and frequency counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.config import Policy
from pledgebook.functions.expressions import typed_literal
from pledgebook.functions.money import from_cents, principal, safe_divide, total
from pledgebook.functions.status import is_open, offset_range_labels
from pledgebook.operators.frames import unpivot_metrics, union_all, fill_missing_labels
from pledgebook.operators.loans import is_renewal, is_reopened
from pledgebook.operators.vehicles import VIN_FIELD
from pledgebook.sources.scratch import materialize

INCREASE_CODE = 4
# Custom fields in which clerks have entered a VIN.
VIN_FIELDS = (VIN_FIELD, 22)

# Settings that affect accrual, each profiled by one column or a pair of columns.
TERMS_PROFILES = {
    "is_pay_perc_on_future": ["is_pay_perc_on_future"],
    "start_moment": ["start_moment"],
    "id_op": ["id_op"],
    "acc_pay_scheme": ["acc_pay_scheme"],
    "is_privilege_in_exceed_days": ["is_privilege_in_exceed_days"],
    "exceed": ["exceed_days", "exceed_months"],
    "exchange_flags": ["use_exchange", "use_exchange_if_increase"],
}
CONTRACT_PROFILES = {"exchange_rate": ["exchange_rate"]}


def term_days() -> Column:
    """Return the loan term in days from issue date to due date. Renewals by payment extend it."""
    return F.datediff("plan_close_date", "contract_date")


def compute_state_distribution(
    contracts_df: DataFrame, states_df: DataFrame
) -> DataFrame:
    """Aggregate contract count and principal by state, including unused and unknown states."""
    state_totals_df = contracts_df.groupBy(
        F.col("contract_state").alias("state_id")
    ).agg(F.count("*").alias("contracts"), total(principal()).alias("principal"))
    state_lookup_df = states_df.select("state_id", "code", "sort_order")
    return (
        state_lookup_df.join(state_totals_df, "state_id", "full")
        .fillna({"contracts": 0})
        .orderBy(F.asc_nulls_last("sort_order"), "state_id")
    )


def count_operations(operations_df: DataFrame) -> DataFrame:
    """Return operation and contract counts, the most active contract and totals per operation code."""
    per_contract_df = operations_df.groupBy("op_vid", "deposit_id").agg(
        F.count("*").alias("entries"),
        F.sum(from_cents(F.col("op_sum"))).alias("moved"),
        F.sum(from_cents(F.col("op_perc_sum_main"))).alias("interest"),
    )
    has_contract = F.col("deposit_id").isNotNull()
    activity_sort_key = F.when(has_contract, F.struct(-F.col("entries"), "deposit_id"))
    return per_contract_df.groupBy("op_vid").agg(
        F.sum("entries").alias("operations"),
        F.count("deposit_id").alias("contracts"),
        F.min_by("deposit_id", activity_sort_key).alias("busiest_contract"),
        F.max(F.when(has_contract, F.col("entries"))).alias("busiest_operations"),
        total("moved").alias("principal_moved"),
        total("interest").alias("interest_paid"),
    )


def value_counts(df: DataFrame, profiles: dict[str, list[str]]) -> DataFrame:
    """Count occurrences of each value or value pair for all profiles in a single pass."""
    stack_args = []
    for name, columns in profiles.items():
        first_col, second_col = [*columns, "NULL"][:2]
        stack_args.append(f"'{name}', string({first_col}), string({second_col})")
    stacked_df = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (profile, value_1, value_2)"
    )
    return stacked_df.groupBy(*stacked_df.columns).agg(F.count("*").alias("row_count"))


def summarize_storage_types(loans_df: DataFrame) -> DataFrame:
    """Count loans with storage or insurance fees by storage type. Requires loan terms columns."""
    return loans_df.groupBy("has_terms", "storage_type").agg(
        F.count("*").alias("contracts"),
        F.count_if(F.col("storage_val") != 0).alias("with_storage_rate"),
        F.count_if(F.col("insure_val") != 0).alias("with_insurance"),
        total(principal()).alias("principal"),
    )


def compute_term_histogram(contracts_df: DataFrame) -> DataFrame:
    """Count contracts by term length, splitting open ones by the input's ``renewed`` column."""
    histogram_df = materialize(
        contracts_df.groupBy(term_days().alias("term_days"))
        .agg(
            F.count("*").alias("contracts"),
            F.count_if(is_open() & F.col("renewed")).alias("open_renewed"),
            F.count_if(is_open() & ~F.col("renewed")).alias("open_not_renewed"),
        )
        .dropna(subset="term_days")
    )
    total_contracts = histogram_df.agg(F.sum("contracts")).scalar()
    return histogram_df.withColumn(
        "history_share", safe_divide(F.col("contracts"), total_contracts)
    )


def validate_statuses(loans_df: DataFrame, policy: Policy) -> DataFrame:
    """Count open loans, renewed loans and loans with invalid dates per offset range and overall."""
    labels = offset_range_labels(policy)
    bucket_label = typed_literal(labels, "map<string, string>")[F.col("status")]
    renewed_count = F.count_if("renewed")
    counts_df = (
        loans_df.withColumn("bucket", F.coalesce(bucket_label, F.lit("no_due_date")))
        .rollup("bucket")
        .agg(
            F.count("*").alias("contracts"),
            renewed_count.alias("renewed"),
            safe_divide(renewed_count, F.count("*")).alias("renewal_share"),
            F.count_if(F.col("contract_date").isNull()).alias("no_issue_date"),
            F.count_if(term_days() <= 0).alias("nonpositive_term"),
        )
        .fillna({"bucket": "all"})
    )
    count_cols = ["contracts", "renewed", "no_issue_date", "nonpositive_term"]
    return fill_missing_labels(
        counts_df, "bucket", [*labels.values(), "no_due_date", "all"], count_cols
    )


def count_renewals(
    contracts_df: DataFrame, operations_df: DataFrame, policy: Policy
) -> DataFrame:
    """Return usage counts for each loan renewal method as ``(metric, amount)`` rows."""
    operation_counts_df = (
        operations_df.filter(is_renewal(policy) | (F.col("op_vid") == INCREASE_CODE))
        .groupBy(F.col("deposit_id").alias("contract_id"))
        .agg(
            F.count_if(is_renewal(policy)).alias("renewals"),
            F.count_if(F.col("op_vid") == INCREASE_CODE).alias("increases"),
        )
    )
    predecessors_df = contracts_df.selectExpr(
        "id_prev_contract AS contract_id", "true AS has_successor"
    )
    # Use a full outer join to keep operations that have no matching contract.
    joined_df = (
        contracts_df.withColumn("is_known", F.lit(True))
        .join(predecessors_df.distinct(), "contract_id", "left")
        .join(operation_counts_df, "contract_id", "full")
    )
    has_renewal_payment = F.col("renewals") > 0
    counts_df = joined_df.agg(
        F.count("is_known").alias("contracts_total"),
        F.count_if(is_open()).alias("open_total"),
        F.count_if(is_open() & is_reopened()).alias("open_reopened"),
        F.count_if(is_open() & has_renewal_payment).alias("open_repaid"),
        F.count_if(is_open() & (is_reopened() | has_renewal_payment)).alias(
            "open_renewed"
        ),
        F.count_if(is_reopened() | F.col("has_successor")).alias("contracts_in_chains"),
        F.sum("renewals").alias("renewal_operations"),
        F.count(F.when(has_renewal_payment, F.col("contract_id"))).alias(
            "renewal_contracts"
        ),
        F.sum("increases").alias("increase_operations"),
    )
    return unpivot_metrics(counts_df.fillna(0))


def build_renewal_report(
    contracts_df: DataFrame,
    operations_df: DataFrame,
    subjects_df: DataFrame,
    fill_flags_df: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Combine :func:`count_renewals` with a count of pledges lacking a VIN for renewal tracking."""
    with_vin_df = (
        fill_flags_df.filter(F.col("id_field").isin(*VIN_FIELDS) & F.col("is_filled"))
        .selectExpr("id_obj AS id", "true AS has_vin")
        .distinct()
    )
    subject_counts_df = subjects_df.join(with_vin_df, "id", "left").agg(
        F.count("*").alias("subjects_total"),
        F.count_if(F.col("has_vin").isNull()).alias("subjects_without_vin"),
    )
    return union_all(
        [
            count_renewals(contracts_df, operations_df, policy),
            unpivot_metrics(subject_counts_df),
        ]
    )
