"""Approximate aggregates from fixed-size sketches that can be merged without rescanning rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.operators.profiles import term_days

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
PERCENTILES = [10, 50, 90, 99]


def build_monthly_contract_sketches(raw_operations_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of contract IDs per operation code and month.

    Duplicates do not affect a sketch, so the raw ledger does not need to be deduplicated first.
    """
    return (
        raw_operations_df.dropna(subset=["op_vid", "op_date", "deposit_id"])
        .groupBy("op_vid", F.trunc("op_date", "month").alias("month"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_agg("deposit_id", HLL_PRECISION).alias("sketch"),
        )
    )


def _sketch_union_aggregates() -> list[Column]:
    return [
        F.sum("raw_rows").alias("raw_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_contracts"),
    ]


def estimate_contracts_per_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct contracts per operation code for each month, each year and all time."""
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    by_period_df = sketches_df.withColumn("period", F.explode(periods))
    return by_period_df.groupBy("op_vid", "period").agg(*_sketch_union_aggregates())


def estimate_contracts_between(
    sketches_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct contracts per operation code over an inclusive range of whole months."""
    in_range = F.col("month").between(
        F.lit(first_month.replace(day=1)), F.lit(last_month)
    )
    return (
        sketches_df.filter(in_range).groupBy("op_vid").agg(*_sketch_union_aggregates())
    )


def estimate_portfolio_quantiles(contracts_df: DataFrame) -> DataFrame:
    """Estimate principal and term percentiles per branch and for the whole portfolio."""
    branch = F.coalesce(F.col("filial_id").cast("string"), F.lit("none"))
    measures_df = (
        contracts_df.select(
            F.explode(F.array(branch, F.lit("all"))).alias("branch"),
            F.col("deposit_sum").alias("principal_cents"),
            term_days().cast("bigint").alias("term_days"),
        )
        .unpivot("branch", ["principal_cents", "term_days"], "measure", "value")
        .dropna(subset="value")
    )
    probabilities = [pct / 100 for pct in PERCENTILES]
    quantiles_df = measures_df.groupBy("branch", "measure").agg(
        F.count("*").alias("value_count"),
        F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    percentile_estimates = F.explode(
        F.map_from_arrays(F.lit(PERCENTILES), "estimates")
    ).alias("pct", "estimate")
    return quantiles_df.select("*", percentile_estimates).select(
        "branch", "measure", "pct", "value_count", "estimate"
    )
