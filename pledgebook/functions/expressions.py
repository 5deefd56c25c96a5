"""Expression helpers for business rules: literal lookup tables and conditional labels."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a literal of the given array, map or struct type."""
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals so that the optimizer can estimate its size."""
    values = typed_literal(rows, f"array<struct<{schema}>>")
    df = spark.range(1, numPartitions=1).select(F.inline(values))
    return df if rows else df.limit(0)


def first_matching_label(
    cases: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    labels = [F.when(condition, label) for label, condition in cases.items()]
    return F.coalesce(*labels, F.lit(default).cast("string"))


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in input order."""
    labels = [F.when(condition, label) for label, condition in cases.items()]
    return F.array_compact(F.array(*labels))


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression in every conditional branch and lambda that uses it.
    """
    return F.transform(F.array(value), func)[0]
