"""Small helpers for combining, reshaping and sizing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.expressions import create_literal_df

# Below this many bytes per core, an input has too few splits to keep all cores busy.
_EVEN_SCAN_BYTES_PER_CORE = 32 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def fill_missing_labels(
    counts_df: DataFrame,
    label_col: str,
    labels: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Return one row per label, filling ``count_cols`` with zero for missing labels."""
    label_rows = [{label_col: label} for label in labels]
    labels_df = create_literal_df(
        counts_df.sparkSession, label_rows, f"{label_col} string"
    )
    return labels_df.join(counts_df, label_col, "left").fillna(
        0, subset=list(count_cols)
    )


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    The optimizer inlines a regular column's expression into every downstream filter that
    references it. Wrapping the expressions in a generator prevents this.
    """
    values = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def unpivot_metrics(metrics_df: DataFrame) -> DataFrame:
    """Unpivot a single row of counts into one ``(metric, amount)`` row per column."""
    return metrics_df.unpivot([], metrics_df.columns, "metric", "amount")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Text compresses so well that one small split can take minutes to parse. A large input already
    has enough splits to balance the load and is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(rows) < _EVEN_SCAN_BYTES_PER_CORE * num_cores
    return rows.repartition(num_cores) if is_small else rows
