"""Delinquency status of open loans.

Status is computed on demand and depends only on the number of days since the due date.
A renewal moves the due date, so the status is correct even if the renewal goes undetected. A loan
without a due date has no status and is never assumed to be overdue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pledgebook.config import Policy
from pledgebook.functions.expressions import typed_literal, first_matching_label

# Contract state codes in the source system.
OPEN, CLOSED, SOLD, ON_SALE = 0, 1, 2, 3

# Roles responsible for monitoring loans in each status.
ROLES_BY_STATUS = {
    "active": [],
    "attention": ["manager"],
    "overdue": ["manager", "owner"],
    "premarketing": ["assessor", "owner"],
    "realization": ["assessor", "owner"],
}
STATUSES = list(ROLES_BY_STATUS)
UNKNOWN_STATUS = "unknown"

# Next staff action for each status and for the three realization milestones.
ACTION_BY_STATUS = {
    "active": "none",
    "attention": "call_client",
    "overdue": "chase_overdue",
    "premarketing": "premarketing_checklist",
    "realization": "realization_protocol",
    UNKNOWN_STATUS: "fix_due_date",
}
MILESTONE_ADVICE = ("check_price", "cut_price", "review_offers")


def is_open() -> Column:
    """Check whether a contract row is an open loan. A null state returns false."""
    return F.col("contract_state").eqNullSafe(OPEN)


def offset_days(as_of_date: date | Column) -> Column:
    """Return the days from a contract's due date to ``as_of_date``, negative before it is due."""
    return F.datediff(F.lit(as_of_date), "plan_close_date")


def status_for_offset(
    offset: Column, policy: Policy, default: str | None = None
) -> Column:
    """Return the loan status for an offset, or ``default`` if the offset is null."""
    conditions = {name: offset >= start for name, start in reversed(policy.stages)}
    return first_matching_label({**conditions, "active": offset.isNotNull()}, default)


def offset_range_labels(policy: Policy) -> dict[str, str]:
    """Map each status to a sortable label for its offset range, such as ``2_-6..+1``."""
    starts = [start for _, start in policy.stages]
    bounded_ranges = [
        f"{start:+d}..{stop - 1:+d}" for start, stop in zip(starts, starts[1:])
    ]
    ranges = [f"le_{starts[0] - 1:+d}", *bounded_ranges, f"ge_{starts[-1]:+d}"]
    return {
        name: f"{rank}_{label}"
        for rank, (name, label) in enumerate(zip(STATUSES, ranges), 1)
    }


def roles_for_offset(offset: Column, policy: Policy) -> Column:
    """Return the roles that monitor a loan at an offset, or only the owner on milestone days."""
    roles_map = typed_literal(ROLES_BY_STATUS, "map<string, array<string>>")
    return F.when(
        offset.isin(policy.milestone_offsets), F.array(F.lit("owner"))
    ).otherwise(roles_map[status_for_offset(offset, policy)])


def milestone_advice(offset: Column, policy: Policy) -> Column:
    """Return the recommended action on a realization milestone day, or null on other days."""
    milestones = zip(MILESTONE_ADVICE, policy.milestone_offsets)
    return first_matching_label({advice: offset == day for advice, day in milestones})


def next_action(offset: Column, policy: Policy) -> Column:
    """Return the next action for an open loan. The result is never null."""
    action_map = typed_literal(ACTION_BY_STATUS, "map<string, string>")
    default_action = action_map[status_for_offset(offset, policy, UNKNOWN_STATUS)]
    return F.coalesce(milestone_advice(offset, policy), default_action)


def register_sql_functions(spark: SparkSession, policy: Policy) -> None:
    """Register ``loan_offset_days(due_date, on_date)`` and ``loan_status(offset_days)`` in SQL."""
    when_clauses = " ".join(
        f"WHEN offset_days >= {start:d} THEN '{name}'"
        for name, start in reversed(policy.stages)
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION loan_offset_days(due_date DATE, on_date DATE) "
        "RETURNS INT RETURN datediff(on_date, due_date)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION loan_status(offset_days INT) RETURNS STRING "
        f"RETURN CASE {when_clauses} WHEN offset_days IS NOT NULL THEN 'active' END"
    )
