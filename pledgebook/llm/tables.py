"""DataFrame helpers shared by several operators. None of them runs Python on executors."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pledgebook.operators.joins import lookup_join
from pledgebook.sources.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the evaluation holdout, about one third of all ids."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus ``labels`` table, excluding the evaluation holdout."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from bounded data, such as a model or plan, as a query plan literal."""
    struct = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct)))
    )


def collect_salted_groups(
    df: DataFrame, key: str, value: str, group_size: int
) -> DataFrame:
    """Collect each key's values into ``members`` arrays of up to roughly ``group_size`` entries.

    Larger groups are salted by the hash of the value and split across as many rows as needed, so
    a single task does not have to hold all of a hot key. ``df`` is evaluated more than once.
    """
    salt_counts = df.groupBy(key).agg(F.ceil(F.count("*") / group_size).alias("slices"))
    with_salt_counts = lookup_join(
        df, materialize(salt_counts.filter("slices > 1")), [key], value
    )
    salt = F.pmod(F.hash(value), F.coalesce("slices", F.lit(1))).alias("slice")
    return (
        with_salt_counts.groupBy(key, salt)
        .agg(F.collect_list(value).alias("members"))
        .drop("slice")
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``sample_size`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``. Rows without an id or a label of 0 or 1 are dropped,
    as are documents with conflicting labels. If an id has several texts, the minimum is used.
    Sampling is based on a hash of the id, so it does not depend on how the tables are partitioned.
    """
    consistent_labels = (
        labels.select("doc_id", F.col("quality").cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    sampled_labels = (
        consistent_labels.join(documents.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
