"""Join assessor-entered factor values to bands to find the applicable discounts and stops."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.config import Policy
from pledgebook.functions.expressions import typed_literal, create_literal_df
from pledgebook.functions.text import parse_unsigned_int
from pledgebook.operators.joins import can_broadcast
from pledgebook.sources.outputs import FACTOR_SEED

_DECIMAL_TYPE = "decimal(6,4)"
# A band table too large to broadcast is replicated once per salt bucket, so that each factor's
# entries can be distributed across this many buckets.
_NUM_SALT_BUCKETS = 64


def build_policy_bands(spark: SparkSession, policy: Policy) -> DataFrame:
    """Return the policy's scales and stop factors in the schema of an imported factor file."""
    scale_bands = [
        {
            "factor_id": b.factor_id,
            "band_low": b.low,
            "band_high": b.high,
            "discount": b.discount,
        }
        for b in policy.factor_bands
    ]
    stop_bands = [
        {"factor_id": name, "band_low": 1, "band_high": 1}
        for name in policy.stop_factors
    ]
    rows = [
        {"source_row": row_number, "is_stop": row_number < 0, **band}
        for row_number, band in enumerate([*stop_bands, *scale_bands], -len(stop_bands))
    ]
    return create_literal_df(spark, rows, FACTOR_SEED.ddl)


def apply_bands(
    forms: DataFrame, bands: DataFrame, weights: Mapping[str, Decimal]
) -> DataFrame:
    """Return ``applied_factors`` and ``banded_stop`` for each ``request_id`` that matches a band.

    Only a form's last entry for each factor is used, and the last band containing its value
    applies. Weight and discount are copied into the result, so a stored assessment is unaffected
    by later changes to the scales. ``banded_stop`` is the factor of the first matching stop band.
    """
    factors = F.col("form.factors")
    reversed_ids = F.reverse(factors["factor_id"])
    last_entries = F.filter(
        factors,
        lambda entry, i: F.array_position(reversed_ids, entry["factor_id"])
        == F.size(factors) - i,
    )
    entries = forms.select("request_id", F.inline(last_entries)).withColumn(
        "value", parse_unsigned_int(F.col("entered"))
    )
    if can_broadcast(bands):
        joined = entries.join(F.broadcast(bands), "factor_id")
    else:
        salted_entries = entries.withColumn(
            "salt", F.pmod(F.hash("request_id"), _NUM_SALT_BUCKETS)
        )
        replicated_bands = bands.withColumn(
            "salt", F.explode(F.lit(list(range(_NUM_SALT_BUCKETS))))
        )
        joined = salted_entries.join(replicated_bands, ["factor_id", "salt"])
    matched = joined.filter(
        "value BETWEEN nvl(band_low, value) AND nvl(band_high, value)"
    )

    weight_map = typed_literal(dict(weights), f"map<string, {_DECIMAL_TYPE}>")
    weight = F.coalesce(weight_map[F.col("factor_id")], F.lit(1))
    applied_factor = F.struct(
        "factor_id",
        "entered",
        weight.cast(_DECIMAL_TYPE).alias("weight"),
        (F.col("discount") * weight).cast(_DECIMAL_TYPE).alias("discount"),
    )
    per_factor = matched.groupBy("request_id", "factor_id").agg(
        F.max_by(applied_factor, "source_row").alias("applied"),
        F.min(F.when(F.col("is_stop"), F.col("source_row"))).alias("stop_row"),
    )
    return per_factor.groupBy("request_id").agg(
        F.sort_array(F.collect_list("applied")).alias("applied_factors"),
        F.min_by("factor_id", "stop_row").alias("banded_stop"),
    )
