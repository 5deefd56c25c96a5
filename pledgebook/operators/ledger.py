"""Replay the ledger to build a statement for each loan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.money import from_cents, principal, to_money
from pledgebook.functions.status import is_open
from pledgebook.operators.groups import last_per_group, with_running_totals
from pledgebook.operators.joins import lookup_join
from pledgebook.sources.scratch import materialize

# Operation codes that increase the principal, and those that repay it.
INCREASE_CODES = (4,)
REPAYMENT_CODES = (0, 1, 2)
CHARGES = (
    "op_perc_sum_main",
    "op_perc_sum_add",
    "op_storage_sum",
    "op_penalty_sum",
    "op_insure_sum",
)


def statements(contracts: DataFrame, operations: DataFrame) -> DataFrame:
    """Return the operations of known contracts with running principal and cumulative charges paid.

    Operations are ordered by operation date, nulls last, regardless of when they were loaded.
    ``rest_gap`` is the recomputed principal minus the balance recorded by the source system.
    """
    op_code = F.col("op_vid")
    amount = from_cents(F.coalesce("op_sum", F.lit(0)))
    principal_change = F.when(op_code.isin(*INCREASE_CODES), amount).when(
        op_code.isin(*REPAYMENT_CODES), -amount
    )
    entries = operations.dropna(subset="deposit_id").select(
        "op_id",
        F.col("deposit_id").alias("contract_id"),
        "op_date",
        "op_vid",
        to_money(principal_change.otherwise(0)).alias("principal_change"),
        sum(from_cents(F.coalesce(name, F.lit(0))) for name in CHARGES).alias(
            "charges"
        ),
        from_cents(F.col("op_rest_base")).alias("booked_rest"),
    )
    sum_exprs = {
        "seq": F.lit(1),
        "moved": F.col("principal_change"),
        "charges_paid": F.col("charges"),
    }
    order_cols = [F.asc_nulls_last("op_date"), "op_id"]
    running_totals = materialize(
        with_running_totals(entries, "contract_id", order_cols, sum_exprs)
    )
    loan_amounts = materialize(
        contracts.selectExpr("contract_id", "deposit_sum", "true AS is_known")
    )
    principal_after = principal() + F.col("moved")
    return (
        lookup_join(running_totals, loan_amounts, ["contract_id"], "op_id")
        .filter("is_known")
        .withColumns(
            {
                "principal_after": principal_after,
                "rest_gap": principal_after - F.col("booked_rest"),
            }
        )
    )


def moved_principals(contracts: DataFrame, statement_rows: DataFrame) -> DataFrame:
    """Return the open contracts whose final statement principal differs from the stored one."""
    latest_entries = last_per_group(statement_rows, ["contract_id"], ["seq"])
    open_contracts = contracts.filter(is_open()).withColumn(
        "stored_principal", principal()
    )
    return open_contracts.join(latest_entries, "contract_id").filter(
        "principal_after <> stored_principal"
    )
