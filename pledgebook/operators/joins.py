"""Joins on skewed keys, such as a state, a vehicle make or a dealer's contract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.operators.frames import estimate_size_bytes, get_shuffle_partitions

# Maximum on-disk size of a table that can be broadcast.
BROADCAST_LIMIT_BYTES = 8 * 2**20


def can_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size is within the broadcast limit. A join result never is."""
    return estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join a possibly skewed DataFrame to a lookup table with one row per key.

    Uses a broadcast join if the lookup table is small enough, and a salted join otherwise.
    """
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return salted_lookup_join(df, lookup_df, keys, salt_by)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Perform a salted :func:`lookup_join` against a lookup table of any size.

    Rows are salted by the hash of ``salt_by``, a column of distinct values, so a hot key is
    distributed across all partitions. Each lookup row is replicated only for the salts that occur
    with its key, which avoids needless copies for rare keys. ``df`` is evaluated twice.
    """
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), get_shuffle_partitions(df))
    )
    replicated_lookup = (
        salted_df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_lookup, [*keys, "salt"], "left").drop("salt")


def prefilter_by_batch_keys(
    history: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Filter ``history`` to the keys in ``batch`` when this can be done without a shuffle.

    The typical case, a small batch against a large history, uses a broadcast semi-join on the
    batch keys. In any other case, ``history`` is returned unfiltered.
    """
    batch_keys = batch.select(key)
    if can_broadcast(batch_keys) and not can_broadcast(history):
        return history.join(F.broadcast(batch_keys), key, "semi")
    return history


def anti_join(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is not in ``existing_df``, reading only that table's key column."""
    return df.join(
        prefilter_by_batch_keys(existing_df.select(key), df, key).distinct(),
        key,
        "anti",
    )
