"""Queries that run each operator with its production parameters, given ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.llm import (
    bpe,
    licenses,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    style_tree,
    substrings,
    warc,
)
from pledgebook.llm.tables import is_held_out, read_table, read_training_labels
from pledgebook.sources.scratch import scratch_path


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate group's smallest id."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours among all embeddings for each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families declared in each document, with the matching paragraphs."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = quality_classifier.fit(documents, read_training_labels(spark, data_dir))
    return quality_classifier.score(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality_classifier.THRESHOLD).cast("int").alias("predicted"),
        *("n_passages", "key_passage", "key_weight"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = packing.tokenize_and_split(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("token_bytes").alias("ids_crc32")
    return packing.assign_to_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return substrings.remove_repeated_passages(read_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base checks and learnt rules."""
    documents = read_table(spark, data_dir, "documents")
    rules = quality_rules.fit(documents, read_training_labels(spark, data_dir))
    return quality_rules.evaluate_rules(documents, rules).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rejected_by"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, read them back, and return each payload's size and digest."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, dt.datetime.now(dt.UTC)
    )
    return warc.build_payload_index(warc.read_archives(spark, archive_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return style_tree.extract_main_text(read_table(spark, data_dir, "pages"))
