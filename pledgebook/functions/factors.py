"""Column expressions for the factor arrays in inspection forms and stored assessments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgebook.functions.money import FRACTION_TYPE


def get_latest_factor_value(factors: Column, factor_id: Column | str) -> Column:
    """Return the last value entered for a factor on a form, or null if the factor is absent."""
    entries = F.filter(factors, lambda factor: factor["factor_id"] == factor_id)
    return F.try_element_at(entries, F.lit(-1))["entered"]


def summed_discount(factors: Column, factor_id: str | None = None) -> Column:
    """Sum the applied factors' discounts, optionally for one factor. Return 0 if there are none."""
    if factor_id is not None:
        factors = F.filter(factors, lambda factor: factor["factor_id"] == factor_id)
    zero = F.lit(0).cast(FRACTION_TYPE)
    total_discount = F.aggregate(
        F.array_compact(factors["discount"]),
        zero,
        lambda acc, discount: (acc + discount).cast(FRACTION_TYPE),
    )
    return F.coalesce(total_discount, zero)
