"""Sale price and floor price calculations for pledged vehicles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgebook.config import Policy
from pledgebook.functions.expressions import typed_literal, first_matching_label
from pledgebook.functions.money import FRACTION_TYPE, safe_divide, to_money


def floor_share(liquidity_class: Column, policy: Policy) -> Column:
    """Look up the floor as a fraction of the principal. Return null if the class has no floor."""
    return typed_literal(dict(policy.floor_shares), f"map<string, {FRACTION_TYPE}>")[
        liquidity_class
    ]


def floor_price(principal: Column, liquidity_class: Column, policy: Policy) -> Column:
    """Return the minimum price allowed without owner approval, or null (not zero) if undefined."""
    return to_money(principal * floor_share(liquidity_class, policy))


def depreciation(days_in_realization: Column, policy: Policy) -> Column:
    """Return the fraction of a vehicle's valuation lost to daily straight-line depreciation."""
    return days_in_realization * F.lit(Decimal(policy.depreciation_per_10_days) / 10)


def realization_price(base_price: Column, discount: Column, floor: Column) -> Column:
    """Apply a fractional discount, bounded below by zero and the floor. A null price stays null."""
    discounted_price = to_money(base_price * (1 - discount))
    return F.when(
        base_price.isNotNull(), F.greatest(discounted_price, floor, to_money(F.lit(0)))
    )


def gap_to_floor(amount: Column, floor: Column) -> dict[str, Column]:
    """Return an offer's margin over the floor, as an amount and as a percentage of the floor."""
    gap = amount - floor
    return {"vs_floor": to_money(gap), "vs_floor_pct": safe_divide(gap * 100, floor)}


def offer_route(amount: Column, floor: Column) -> Column:
    """Return an offer's approval route. Only offers below the floor need owner approval."""
    routes = {
        "no_floor": floor.isNull(),
        "owner_decision": amount < floor,
        "informational": amount >= floor,
    }
    return first_matching_label(routes)
