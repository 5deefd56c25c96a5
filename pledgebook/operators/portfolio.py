"""Portfolio metrics by vehicle make and model, computed from loan history.

Missing data is always null, never zero, so a model with no sales does not appear to sell
immediately. Medians are exact. They are computed over whole days, and Spark's ``median`` keeps one
counter per distinct value, so aggregation state is bounded by the date range, not the group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.config import Policy
from pledgebook.functions.expressions import first_matching_label
from pledgebook.functions.money import from_cents, principal, safe_divide, total
from pledgebook.functions.status import CLOSED, ON_SALE, SOLD, is_open

MODEL = ["vehicle_make", "vehicle_model"]

# Codes in the state lookup table for unredeemed loans and for all finished loans.
UNREDEEMED_CODES = ("SALED", "ONSALE")
FINISHED_CODES = ("CLOSED", *UNREDEEMED_CODES)


def _redemption_aggregates(policy: Policy) -> list[Column]:
    state = F.col("contract_state")
    finished_count = F.count_if(state.isin(CLOSED, SOLD, ON_SALE))
    unredeemed_count = F.count_if(state.isin(SOLD, ON_SALE))
    days_to_sell = (
        F.datediff("contract_close", "plan_close_date") - policy.realization_from
    )
    return [
        finished_count.alias("finished"),
        unredeemed_count.alias("unredeemed"),
        safe_divide(unredeemed_count, finished_count).alias("unredeemed_share"),
        F.median(F.when(state == SOLD, days_to_sell)).alias("median_days_to_sell"),
    ]


def mart(
    vehicles_df: DataFrame, sale_prices_df: DataFrame, policy: Policy
) -> DataFrame:
    """Aggregate loan count, volume, non-redemption and sale metrics by make and model."""
    is_priced_sale = (
        (F.col("contract_state") == SOLD)
        & F.col("sale_price").isNotNull()
        & (F.col("deposit_sum") > 0)
    )
    sale_proceeds, sold_principal = (
        F.sum(F.when(is_priced_sale, x)) for x in (F.col("sale_price"), principal())
    )
    return (
        vehicles_df.join(sale_prices_df, "contract_id", "left")
        .groupBy(*MODEL)
        .agg(
            F.count("*").alias("loans"),
            total(principal()).alias("volume"),
            *_redemption_aggregates(policy),
            F.count_if(is_priced_sale).alias("priced_sales"),
            safe_divide(sale_proceeds, sold_principal).alias("sale_to_principal"),
        )
    )


def summarize_cohorts(
    contracts_df: DataFrame, operations_df: DataFrame, policy: Policy
) -> DataFrame:
    """Aggregate loan volume, outcomes and interest paid by issue month."""
    interest_df = operations_df.groupBy(F.col("deposit_id").alias("contract_id")).agg(
        F.sum(from_cents(F.col("op_perc_sum_main"))).alias("interest")
    )
    return (
        contracts_df.join(interest_df, "contract_id", "left")
        .groupBy(F.trunc("contract_date", "month").alias("issue_month"))
        .agg(
            F.count("*").alias("loans"),
            total(principal()).alias("volume"),
            F.count_if(is_open()).alias("still_open"),
            *_redemption_aggregates(policy),
            total("interest").alias("interest_paid"),
        )
        .withColumn(
            "interest_to_volume", safe_divide(F.col("interest_paid"), F.col("volume"))
        )
    )


def makes_without_history(mart_df: DataFrame) -> DataFrame:
    """Return makes that cannot be assessed because they have no finished loans yet."""
    return (
        mart_df.dropna(subset="vehicle_make")
        .groupBy("vehicle_make")
        .agg(
            F.sum("loans").alias("loans"),
            total("volume").alias("volume"),
            F.sum("finished").alias("finished"),
        )
        .filter(F.col("finished") == 0)
        .drop("finished")
    )


def compute_liquidity_classes(matched_df: DataFrame, policy: Policy) -> DataFrame:
    """Compute each model's liquidity class from loan history, alongside its catalog class."""
    unredeemed_share = F.col("unredeemed_share")
    median_days = F.col("median_days_to_sell")
    class_conditions = {
        "red": (unredeemed_share >= policy.red_share)
        | (median_days >= policy.red_days),
        "yellow": (unredeemed_share >= policy.yellow_share)
        | (median_days >= policy.yellow_days),
        "green": F.col("finished") > 0,
    }
    return (
        matched_df.dropna(subset=MODEL)
        .groupBy(*MODEL, F.col("liquidity_class").alias("catalog_class"))
        .agg(*_redemption_aggregates(policy))
        .select(
            *MODEL,
            "finished",
            unredeemed_share,
            median_days,
            "catalog_class",
            F.lit(float(policy.yellow_share)).alias("yellow_share"),
            F.lit(float(policy.red_share)).alias("red_share"),
            F.lit(policy.yellow_days).alias("yellow_days"),
            F.lit(policy.red_days).alias("red_days"),
            first_matching_label(class_conditions).alias("computed_class"),
        )
    )


def reconcile_nonredemption(
    mart_df: DataFrame, coded_contracts_df: DataFrame
) -> DataFrame:
    """Reconcile the mart's unredeemed share with one computed from state codes alone."""
    state_code = F.col("status_raw")
    combined_df = mart_df.selectExpr(
        "finished AS mart_finished", "unredeemed AS mart_unredeemed"
    ).unionByName(
        coded_contracts_df.agg(
            F.count_if(state_code.isin(*FINISHED_CODES)).alias("direct_finished"),
            F.count_if(state_code.isin(*UNREDEEMED_CODES)).alias("direct_unredeemed"),
        ),
        allowMissingColumns=True,
    )
    counts_df = combined_df.agg(
        *[F.sum(name).alias(name) for name in combined_df.columns]
    ).fillna(0)

    def build_metric_columns(prefix: str) -> list[Column]:
        finished = F.col(f"{prefix}_finished")
        unredeemed = F.col(f"{prefix}_unredeemed")
        return [
            finished,
            unredeemed,
            safe_divide(unredeemed, finished).alias(f"{prefix}_share"),
        ]

    counts_match = F.expr(
        "mart_finished = direct_finished AND mart_unredeemed = direct_unredeemed"
    )
    return counts_df.select(
        *build_metric_columns("mart"),
        *build_metric_columns("direct"),
        counts_match.alias("agrees"),
    )


def compute_first_offer_gap(funnel_df: DataFrame, policy: Policy) -> DataFrame:
    """Compare first offers with sale prices by make and flag mean ratios below the threshold."""
    threshold = F.lit(float(policy.first_offer_threshold))
    return (
        funnel_df.dropna(subset="vehicle_make")
        .groupBy("vehicle_make")
        .agg(
            F.count("*").alias("loans_with_offers"),
            F.median("days_to_first_offer").alias("median_days_to_first_offer"),
            F.count("first_to_final").alias("sold"),
            F.avg("first_to_final").alias("mean_first_to_final"),
        )
        .withColumns(
            {
                "threshold": threshold,
                "needs_review": F.col("mean_first_to_final") < threshold,
            }
        )
    )


def illiquid_share(matched_df: DataFrame, policy: Policy) -> DataFrame:
    """Compare the red-class loan share with the target by issue month, for open loans and overall.

    Unclassified vehicles count as neither liquid nor illiquid.
    """
    issue_month = F.coalesce(
        F.substring(F.col("contract_date").cast("string"), 1, 7), F.lit("undated")
    )
    scopes = F.array_compact(
        F.array(issue_month, F.when(is_open(), "open"), F.lit("all"))
    )
    required_scopes_df = matched_df.sparkSession.sql(
        "VALUES ('open'), ('all') AS always (scope)"
    )
    scoped_df = matched_df.withColumn("scope", F.explode(scopes)).unionByName(
        required_scopes_df, allowMissingColumns=True
    )
    is_red = F.col("liquidity_class") == "red"
    counts_df = scoped_df.groupBy("scope").agg(
        F.count("contract_id").alias("loans"),
        F.count_if(~F.col("in_catalog")).alias("outside_catalog"),
        F.count_if(F.col("liquidity_class").isin("green", "yellow", "red")).alias(
            "classified"
        ),
        F.count_if(is_red).alias("illiquid"),
        total(F.when(is_red, principal())).alias("illiquid_amount"),
    )
    illiquid = F.col("illiquid")
    classified = F.col("classified")
    return counts_df.withColumns(
        {
            "illiquid_share": safe_divide(illiquid, classified),
            "over_target": F.when(
                classified > 0, illiquid > classified * policy.illiquid_target
            ),
        }
    )
