"""Build canonical loan records and detect both types of renewal.

A loan is *reopened* when a new contract references it as its predecessor, and *renewed by payment*
when the ledger has an operation with a renewal code. The two are recorded independently.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.config import Policy
from pledgebook.functions.money import safe_divide
from pledgebook.functions.status import offset_days, status_for_offset
from pledgebook.operators.joins import lookup_join

WINDOW_MONTHS = 12


def is_reopened() -> Column:
    """Return whether a contract references a predecessor, even one missing from the data."""
    return F.col("id_prev_contract").isNotNull()


def is_renewal(policy: Policy) -> Column:
    """Return whether an operation renews its contract."""
    return F.col("op_vid").isin(*policy.renewal_codes)


def with_renewal(
    contracts: DataFrame, operations: DataFrame, policy: Policy
) -> DataFrame:
    """Add renewal flags, renewal dates and the renewal payment count to each contract.

    The ledger is aggregated to one row per contract first, so contracts with many operations do
    not skew the join.
    """
    payments = (
        operations.filter(is_renewal(policy))
        .groupBy(F.col("deposit_id").alias("contract_id"))
        .agg(
            F.count_distinct("op_id").alias("payments"),
            F.max("op_date").alias("payment_date"),
        )
        .withColumn("by_payment", F.lit(True))
    )
    has_renewal_payment = F.col("by_payment").isNotNull()
    reopen_date = F.when(is_reopened(), F.col("contract_date"))
    return contracts.join(payments, "contract_id", "left").withColumns(
        {
            "by_reopen": is_reopened(),
            "reopen_date": reopen_date,
            "by_payment": has_renewal_payment,
            "payments": F.coalesce("payments", F.lit(0)),
            "renewed": is_reopened() | has_renewal_payment,
            "renewed_date": F.greatest(reopen_date, "payment_date"),
        }
    )


def with_status(open_contracts: DataFrame, today: date, policy: Policy) -> DataFrame:
    """Add ``offset_days`` and ``status``; both are null without a due date."""
    offset = offset_days(today)
    return open_contracts.withColumns(
        {"offset_days": offset, "status": status_for_offset(offset, policy)}
    )


def with_state_code(contracts: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``status_raw``, the source system's code for a contract's state."""
    state_codes = states.selectExpr("state_id AS contract_state", "code AS status_raw")
    return lookup_join(contracts, state_codes, ["contract_state"], "contract_id")


def to_canonical_schema(loans: DataFrame) -> DataFrame:
    """Map loans with status, state code and renewal columns to the canonical schema.

    The client's name is personal data and is always null. The vehicle columns are null
    placeholders that the vehicle job populates.
    """
    return loans.selectExpr(
        "contract_id",
        "contract_date AS issue_date",
        "plan_close_date AS due_date",
        "offset_days",
        "status_raw",
        "renewed",
        "renewed_date",
        "status",
        "string(NULL) AS client_name",
        "string(NULL) AS vehicle_id",
        "string(NULL) AS vehicle_make",
        "string(NULL) AS vehicle_model",
        "bigint(NULL) AS vehicle_year",
    )


def audit_due_dates(loans: DataFrame) -> DataFrame:
    """Compute the days from each loan's last renewal payment to its due date and flag stale dates.

    Status depends only on the due date. If a renewal did not extend it, a paying client appears
    overdue.
    """
    days_granted = F.datediff("plan_close_date", "payment_date")
    return loans.dropna(subset="payment_date").select(
        "contract_id",
        F.col("plan_close_date").alias("due_date"),
        "payment_date",
        days_granted.alias("days_granted"),
        "status",
        (~(days_granted > 0).eqNullSafe(True)).alias("is_suspect"),
    )


def compute_rolling_renewal_rate(
    contracts: DataFrame,
    operations: DataFrame,
    start_date: date,
    today: date,
    policy: Policy,
) -> DataFrame:
    """Compute the renewal rate of the contracts issued in each rolling 12-month window.

    Windows end on today's day of each month, starting in the month of ``start_date``. Dates are
    converted to whole-month offsets before today to avoid a range join. Contracts with the same
    offsets and reopened flag are pre-aggregated before being exploded into their twelve windows.
    """
    num_windows = (
        (today.year - start_date.year) * 12 + today.month - start_date.month + 1
    )

    def window_end(months: Column) -> Column:
        return F.add_months(F.lit(today), -months.cast("int"))

    def to_month_offset(date_col: str) -> Column:
        months = (today.year - F.year(date_col)) * 12 + today.month - F.month(date_col)
        return months - (F.col(date_col) > window_end(months)).cast("int")

    payment_months = (
        operations.filter(is_renewal(policy))
        .select(
            F.col("deposit_id").alias("contract_id"),
            to_month_offset("op_date").alias("month"),
        )
        .filter(F.col("month").between(0, num_windows + WINDOW_MONTHS))
        .groupBy("contract_id")
        .agg(F.collect_set("month").alias("paid_months"))
    )
    issue_offset = F.col("issued")
    window_offset = F.col("window")
    # A window containing the issue month contains a payment if and only if it contains the
    # nearest payment on either side of that month.
    next_payment = F.array_max(
        F.filter("paid_months", lambda month: month <= issue_offset)
    )
    prev_payment = F.array_min(
        F.filter("paid_months", lambda month: month > issue_offset)
    )
    cohorts = (
        contracts.withColumn("issued", to_month_offset("contract_date"))
        .join(payment_months, "contract_id", "left")
        .groupBy(
            issue_offset,
            is_reopened().alias("reopened"),
            next_payment.alias("later"),
            prev_payment.alias("earlier"),
        )
        .count()
    )
    has_payment_in_window = (F.col("later") >= window_offset) | (
        F.col("earlier") < window_offset + WINDOW_MONTHS
    )
    window_counts = (
        cohorts.withColumn(
            "window",
            F.explode(F.sequence(issue_offset - WINDOW_MONTHS + 1, issue_offset)),
        )
        .groupBy("window")
        .agg(
            F.sum("count").alias("contracts"),
            F.sum(
                F.when(F.col("reopened") | has_payment_in_window, F.col("count"))
            ).alias("renewed"),
        )
    )
    all_windows = contracts.sparkSession.range(num_windows, numPartitions=1).toDF(
        "window"
    )
    return (
        all_windows.join(window_counts, "window", "left")
        .fillna(0)
        .select(
            window_end(window_offset).alias("window_end"),
            "contracts",
            "renewed",
            safe_divide(F.col("renewed"), F.col("contracts")).alias("renewal_rate"),
        )
    )
