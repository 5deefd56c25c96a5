"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus table directory. All stages but the last preserve the input columns. See
the operators' docstrings for how nulls, duplicate rows and other edge cases are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.llm import (
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substrings,
)
from pledgebook.llm.tables import read_table, read_training_labels
from pledgebook.sources.scratch import scratch_path, scratch_scope


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the attention model scores below 0.5. Keep all if there are no labels."""
    model = quality_classifier.fit(docs, read_training_labels(spark, sf_dir))
    return quality_classifier.filter_by_quality(docs, model)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text, and those that fail a learned rule.

    The rules are fitted on the unfiltered corpus, since few negative examples reach this stage.
    """
    corpus = read_table(spark, sf_dir, "documents")
    rules = quality_rules.fit(corpus, read_training_labels(spark, sf_dir))
    return quality_rules.filter_by_rules(docs, rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest ID per near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, drop emptied documents and update ``n_chars``."""
    deduped_df = substrings.deduplicate_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its tokens, their checksum and sequence position."""
    return packing.pack_documents(docs).select(
        *("doc_id", "start", "length"),
        F.crc32("token_bytes").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "token_bytes"),
    )


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to the shared checkpoint directory and read back, so losing an
    executor reruns only its tasks. A stage's scratch tables are deleted once its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
