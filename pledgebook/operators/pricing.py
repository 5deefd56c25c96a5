"""Collateral sale prices for loans in realization, depreciated daily down to a floor price."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.config import Policy
from pledgebook.functions import prices
from pledgebook.functions.money import FRACTION_TYPE, principal, to_money
from pledgebook.functions.status import is_open, milestone_advice, offset_days
from pledgebook.operators.frames import get_shuffle_partitions


def in_realization(as_of_date: date | Column, policy: Policy) -> Column:
    """Return whether a contract is an open loan whose collateral is up for sale."""
    return is_open() & (offset_days(as_of_date) >= policy.realization_from)


def with_floor_price(matched_df: DataFrame, policy: Policy) -> DataFrame:
    """Add ``floor_price`` to contracts joined with the catalog, regardless of contract state."""
    floor_price = prices.floor_price(principal(), F.col("liquidity_class"), policy)
    return matched_df.withColumn("floor_price", floor_price)


def with_prices(
    valued_df: DataFrame, as_of_date: date | Column, policy: Policy
) -> DataFrame:
    """Add prices and advice for ``as_of_date`` to contracts with catalog and valuation columns.

    The added columns are null for contracts that are not in realization.
    """
    is_for_sale = in_realization(as_of_date, policy)
    offset = offset_days(as_of_date)
    floor_price = F.col("floor_price")
    price = F.col("realization_price")
    depreciation = prices.depreciation(F.col("days_since_default"), policy)
    discounted_price = prices.realization_price(
        price, F.lit(policy.advised_cut), floor_price
    )
    return (
        with_floor_price(valued_df, policy)
        .withColumns(
            {
                "days_since_default": F.when(
                    is_for_sale, offset - policy.realization_from
                ),
                "advice": F.when(is_for_sale, milestone_advice(offset, policy)),
                "floor_price": F.when(is_for_sale, floor_price),
            }
        )
        .withColumn(
            "realization_price",
            F.when(
                is_for_sale,
                prices.realization_price(
                    F.col("base_price"), depreciation, floor_price
                ),
            ),
        )
        .withColumn(
            "advised_price", F.when(F.col("advice") == "cut_price", discounted_price)
        )
    )


def build_price_snapshot(
    priced_df: DataFrame, as_of_date: date, policy: Policy
) -> DataFrame:
    """Build price table rows from loans with price and balance columns."""
    balance = F.col("principal") + F.col("interest") + F.col("penalty_a")
    depreciation = prices.depreciation(F.col("days_since_default"), policy)
    return priced_df.select(
        "contract_id",
        F.lit(as_of_date).alias("calc_date"),
        "days_since_default",
        depreciation.cast(FRACTION_TYPE).alias("depreciation_coeff"),
        prices.floor_share(F.col("liquidity_class"), policy).alias("floor_pct"),
        "floor_price",
        "realization_price",
        to_money(balance).alias("balance_amount"),
        F.col("confirmed").alias("balance_confirmed"),
    )


def compute_price_history(priced_df: DataFrame, policy: Policy) -> DataFrame:
    """Compute each loan's prices for every day it has been in realization.

    A loan's valuation is immutable once set, so the current valuation applies to every day since
    the assessment date and no per-day join is needed.
    """
    days_since_default = F.col("days_since_default")
    base_price = F.when(F.col("assessed_on") <= F.col("calc_date"), F.col("base_price"))
    price = prices.realization_price(
        base_price,
        prices.depreciation(days_since_default, policy),
        F.col("floor_price"),
    )
    # Repartition before the explode, since each loan expands to hundreds of rows.
    return (
        priced_df.repartition(get_shuffle_partitions(priced_df), "contract_id")
        .withColumn(
            "days_since_default", F.explode(F.sequence(F.lit(0), days_since_default))
        )
        .withColumn(
            "calc_date",
            F.date_add("plan_close_date", days_since_default + policy.realization_from),
        )
        .select(
            "contract_id",
            "calc_date",
            days_since_default,
            base_price.alias("base_price"),
            "floor_price",
            price.alias("realization_price"),
        )
    )
