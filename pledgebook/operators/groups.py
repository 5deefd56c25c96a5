"""Skew-resistant group operations that stay balanced when one group holds a third of all rows.

A dealer's revolving credit line can account for most of the ledger and journal. A standard window
over such a hot key sends the whole group to one task. These functions return the same results
without that bottleneck.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgebook.operators.joins import lookup_join
from pledgebook.sources.scratch import materialize


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, with nulls sorted first. Supports streaming input."""
    return _select_one_per_group(df, keys, order_by, last=False)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, with nulls sorted first. Supports streaming input."""
    return _select_one_per_group(df, keys, order_by, last=True)


def _select_one_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], last: bool
) -> DataFrame:
    """Select one row per group. Each task shuffles only its top-ranked row for each group.

    Spark plans ``row_number() = 1`` as a group limit on both sides of the shuffle. Unlike an
    aggregate over the whole row, this allows column pruning in the scan. Streaming DataFrames do
    not support ranking windows, so they use the aggregate.
    """
    if df.isStreaming:
        payload = F.struct(*[name for name in df.columns if name not in keys])
        selected_row = (F.max_by if last else F.min_by)(payload, F.struct(*order_by))
        return (
            df.groupBy(*keys)
            .agg(selected_row.alias("picked"))
            .select(*keys, "picked.*")
        )
    order_sql = ", ".join(f"{name} {'DESC' if last else 'ASC'}" for name in order_by)
    rank_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_sql})"
    )
    return (
        df.selectExpr("*", f"{rank_sql} AS pick_rank")
        .filter("pick_rank = 1")
        .drop("pick_rank")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``row_number()`` per group, distributing large groups across multiple tasks.

    Rows are range-partitioned and sorted, so a large group spans several partitions. The window
    runs over just one count per group and partition to compute each partition's offset. Range
    boundaries come from sampling, so the partitioned rows are materialized before being read
    twice. ``order_by`` must not produce ties.
    """
    sort_keys = [*keys, *order_by]
    partitioned = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "range_no": F.spark_partition_id(),
                "slot": F.monotonically_increasing_id(),
            }
        )
    )
    # Wrap the keys in a struct to make the join null-safe.
    keyed = partitioned.withColumn("group_key", F.struct(*keys) if keys else F.lit(0))
    range_keys = ["group_key", "range_no"]
    range_stats = keyed.groupBy(*range_keys).agg(
        F.min("slot").alias("first"), F.count("*").alias("size")
    )
    running_count = F.sum("size").over(
        Window.partitionBy("group_key").orderBy("range_no")
    )
    offsets = range_stats.select(
        *range_keys, (running_count - F.col("size") + 1 - F.col("first")).alias("shift")
    )
    row_number = F.col("slot") + F.col("shift")
    return keyed.join(offsets, range_keys).select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total of each amount, distributing large groups across tasks.

    As in :func:`with_row_number`, rows are range-partitioned. Each window covers one range of a
    group and is offset by the totals of the preceding ranges. The key and amounts must be
    non-null, and ``order_by`` must not produce ties.
    """
    partitioned = materialize(
        df.withColumns(dict(amounts))
        .repartitionByRange(key, *order_by)
        .withColumn("range_no", F.spark_partition_id())
    )
    range_keys = [key, "range_no"]
    range_totals = partitioned.groupBy(*range_keys).agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    offset_window = Window.partitionBy(key).orderBy("range_no")
    offsets = F.struct(
        *[
            (F.sum(name).over(offset_window) - F.col(name)).alias(name)
            for name in amounts
        ]
    )
    local_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col("before")[name] + F.sum(name).over(local_window) for name in amounts
    }
    joined = partitioned.join(
        range_totals.select(*range_keys, offsets.alias("before")), range_keys
    )
    return joined.withColumns(running_totals).select(*df.columns, *amounts)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_size: int, salt_by: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those in groups of at most ``max_size`` rows and those in larger groups.

    The first result is safe for a standard window or ``collect_list``. Only the second needs
    extra shuffles. Computing the group sizes reads only the key columns.
    """
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("large_size"))
    size = F.col("large_size")
    joined = lookup_join(
        df, materialize(group_sizes.filter(size > max_size)), keys, salt_by
    )
    small_groups = joined.filter(size.isNull())
    large_groups = joined.filter(size.isNotNull())
    return small_groups.select(*df.columns), large_groups.select(*df.columns)
