"""Build, summarize and search the register of open loans, which staff use as a work queue."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.config import Policy
from pledgebook.functions.expressions import all_matching_labels
from pledgebook.functions.money import principal, total
from pledgebook.functions.status import STATUSES, UNKNOWN_STATUS, next_action
from pledgebook.operators.frames import fill_missing_labels
from pledgebook.operators.groups import with_row_number


@dataclass(frozen=True)
class SearchCriteria:
    """Register filters, combined with AND. Filters left at their default are ignored.

    Attributes:
        term: Literal substring to match in the contract number or VIN, case-insensitively.
    """

    name: str
    statuses: Sequence[str] = ()
    make: str | None = None
    renewed: bool | None = None
    min_amount: Decimal | int | None = None
    max_amount: Decimal | int | None = None
    term: str | None = None

    def condition(self) -> Column:
        predicate = F.lit(True)
        if self.statuses:
            predicate &= F.col("status").isin(*self.statuses)
        if self.make is not None:
            predicate &= F.col("vehicle_make") == " ".join(self.make.lower().split())
        if self.renewed is not None:
            predicate &= F.col("renewed") == self.renewed
        if self.min_amount is not None:
            predicate &= F.col("loan_amount") >= self.min_amount
        if self.max_amount is not None:
            predicate &= F.col("loan_amount") <= self.max_amount
        if self.term is not None:
            matches_contract_num = F.lower("contract_num").contains(self.term.lower())
            predicate &= matches_contract_num | F.col("vin").contains(
                self.term.upper().replace("-", "")
            )
        return predicate


def cycle_day(as_of_date: date | Column) -> Column:
    """Return days since the last renewal, or issue if none. Display only; does not affect status."""
    return F.datediff(F.lit(as_of_date), F.coalesce("renewed_date", "contract_date"))


def build_register(loans_df: DataFrame, as_of_date: date, policy: Policy) -> DataFrame:
    """Build the register from open loans with status, renewal and vehicle columns."""
    return loans_df.select(
        "contract_id",
        "contract_num",
        "vehicle_make",
        "vehicle_model",
        "vin",
        principal().alias("loan_amount"),
        F.col("contract_date").alias("issue_date"),
        F.col("plan_close_date").alias("due_date"),
        cycle_day(as_of_date).alias("cycle_day"),
        "offset_days",
        "status",
        "renewed",
        next_action(F.col("offset_days"), policy).alias("next_action"),
    )


def search(register_df: DataFrame, searches: Sequence[SearchCriteria]) -> DataFrame:
    """Run multiple searches in a single pass, ranking each one's matches most overdue first."""
    search_names = all_matching_labels(
        {criteria.name: criteria.condition() for criteria in searches}
    )
    detail_cols = ["contract_num", "vin", "status", "loan_amount"]
    matches_df = register_df.select(
        F.explode(search_names).alias("search_name"),
        "contract_id",
        "offset_days",
        *detail_cols,
    )
    order_by = [F.desc_nulls_last("offset_days"), "contract_id"]
    return with_row_number(
        matches_df, ["search_name"], order_by, "list_position"
    ).select("search_name", "contract_id", "list_position", *detail_cols)


def summarize_by_status(loans_df: DataFrame) -> DataFrame:
    """Aggregate counts and amounts of open loans by their ``status`` column, with a grand total."""
    count_cols = ["loans", "in_realization", "without_amount"]
    summary_df = (
        loans_df.withColumn("label", F.coalesce("status", F.lit(UNKNOWN_STATUS)))
        .rollup("label")
        .agg(
            F.count("*").alias("loans"),
            F.count_if(F.col("status") == "realization").alias("in_realization"),
            total(principal()).alias("loan_amount"),
            F.count_if(F.col("deposit_sum").isNull()).alias("without_amount"),
        )
        .withColumnRenamed("label", "status")
        .fillna({"status": "total"})
    )
    return fill_missing_labels(
        summary_df, "status", [*STATUSES, UNKNOWN_STATUS, "total"], count_cols
    )
