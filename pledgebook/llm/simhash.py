"""Near-duplicate detection using SimHash and an exact Hamming distance search.

Grouping reads the texts once and never shuffles them. Fingerprints are deduplicated before the
search, large buckets are salted, and each task emits a spanning forest instead of all its edges.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pledgebook.llm import pigeonhole
from pledgebook.llm.pigeonhole import (
    BITS,
    SEGMENT_BITS,
    ProbePlan,
    to_bit_matrix,
    bits_to_int,
)
from pledgebook.llm.tables import collect_salted_groups
from pledgebook.llm.tasks import Batches, map_batches, ship_library, to_utf8_bytes
from pledgebook.operators.graph import connected_components
from pledgebook.operators.joins import can_broadcast, salted_lookup_join
from pledgebook.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Per-task batch sizes for shingle hashes, query codes, codes in a bucket, and edges.
_HASH_BATCH_SIZE = 2**15
_CODE_BATCH_SIZE = 2048
BUCKET_SLICE = 256
_EDGE_BATCH_SIZE = 2**17


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash by bitwise majority vote over its word shingles' XXH64 hashes.

    Only ASCII letters are lower-cased. A text shorter than a shingle is treated as one shingle, and
    a text with no words has fingerprint 0. The result is signed to match Spark's long type.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes, total = np.zeros(BITS, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), np.uint64)):
        votes += to_bit_matrix(batch).sum(axis=0, dtype=np.uint16)
        total += len(batch)
    return int.from_bytes(
        np.packbits(2 * votes > total, bitorder="little"), "little", signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Groups are the connected components of fingerprints within ``max_distance`` bits of each other.
    Texts are not truncated. Null and empty texts have fingerprint 0 and are grouped like any other.
    Duplicate rows are preserved. Rows with null ids are grouped too, but ``component_id`` is null
    only if every id in the group is null. Other columns are dropped.
    """
    groups = _assign_components(documents, shingle_words, max_distance)
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by a hash of
    the text.
    """
    groups = _assign_components(documents, shingle_words, max_distance)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    is_ambiguous = (F.count("*") > 1) | F.col("doc_id").isNull()
    id_flags = groups.groupBy("doc_id").agg(
        is_ambiguous.alias("shared"), F.every(is_canonical).alias("stays")
    )
    flagged_ids = materialize(id_flags.filter("shared OR NOT stays"))
    ambiguous_ids = flagged_ids.filter("shared")

    def join_on_doc_id(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
        ids = ids.select(F.col("doc_id").alias("listed"))
        ids = F.broadcast(ids) if can_broadcast(ids) else ids
        return df.join(ids, F.col("doc_id").eqNullSafe(F.col("listed")), how)

    rows = documents.select("doc_id", F.struct("*").alias("row"))
    canonical_rows = join_on_doc_id(rows, flagged_ids, "anti").select("row.*")
    if ambiguous_ids.isEmpty():
        return canonical_rows

    # Duplicate or null ids do not identify a row, so recompute the fingerprints for the join key.
    code = _fingerprint_column(documents.sparkSession, shingle_words)
    ambiguous = join_on_doc_id(rows, ambiguous_ids, "semi").select("*", "row.text")
    ambiguous = ambiguous.select(
        F.struct("doc_id", code.alias("fingerprint")).alias("key"), "row"
    )
    canonical_keys = join_on_doc_id(
        groups.filter(is_canonical), ambiguous_ids, "semi"
    ).select(F.struct("doc_id", "fingerprint").alias("key"), "component")
    resolved_rows = (
        materialize(ambiguous)
        .join(canonical_keys.distinct(), "key")
        .groupBy("component")
        .agg(F.min_by("row", F.xxhash64("row.text")).alias("row"))
    )
    return canonical_rows.union(resolved_rows.select("row.*"))


def find_similarity_edges(codes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct fingerprints within ``max_distance`` bits.

    Each fingerprint is indexed in one bucket per bit partition, then compared with the candidates
    in all buckets within its thresholds. The edges have the same connected components as the full
    set of matching pairs, but each task emits no more edges than the fingerprints it processes.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    plan = plan_probes(codes, max_distance)

    def assign_buckets(batches: Batches) -> Batches:
        for batch in batches:
            for buckets in plan.buckets(batch[0].to_numpy()):
                yield pa.record_batch({"bucket": buckets, "code": batch[0]})

    def generate_probes(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _CODE_BATCH_SIZE):
                chunk = batch[0][start : start + _CODE_BATCH_SIZE].to_numpy()
                for buckets, query_codes in plan.probes(chunk):
                    yield pa.record_batch({"bucket": buckets, "code": query_codes})

    schema = "bucket long, code long"
    index = collect_salted_groups(
        map_batches(codes, assign_buckets, schema), "bucket", "code", BUCKET_SLICE
    )
    matches_sql = f"filter(members, other -> other < code AND bit_count(other ^ code) <= {max_distance})"
    # Force a sort-merge join: Spark estimates the probes' size from the codes and would broadcast.
    candidates = (
        map_batches(codes, generate_probes, schema).hint("merge").join(index, "bucket")
    )
    verified = candidates.selectExpr("code", f"{matches_sql} AS close").filter(
        "size(close) > 0"
    )
    # A retried task may produce a different forest, so materialize each task's edges as a whole.
    return materialize(map_batches(verified, _emit_spanning_edges, "a long, b long"))


def plan_probes(codes: DataFrame, max_distance: int) -> ProbePlan:
    """Partition the bits and count segment values, in two passes over all fingerprints."""

    def count_bit_pairs(bits: np.ndarray) -> np.ndarray:
        return np.append(bits.T.astype(float) @ bits.astype(float), len(bits))

    counts = _sum_bit_counts(codes, count_bit_pairs, BITS * BITS + 1)
    pair_counts = counts[:-1].reshape(BITS, BITS)
    num_codes = int(counts[-1])
    num_partitions = pigeonhole.partition_count(num_codes, max_distance)
    partitions = pigeonhole.group_correlated_bits(
        pair_counts, num_codes, num_partitions
    )
    segments = pigeonhole.split_into_segments(partitions)
    num_bins = 2**SEGMENT_BITS

    def count_segment_values(bits: np.ndarray) -> np.ndarray:
        bin_counts = [
            np.bincount(bits_to_int(bits, part), minlength=num_bins)
            for _, part in segments
        ]
        return np.concatenate(bin_counts)

    histograms = _sum_bit_counts(
        codes, count_segment_values, len(segments) * num_bins
    ).reshape(-1, num_bins)
    distributions = [
        pigeonhole.compute_distance_distribution(histogram, max_distance)
        for histogram in histograms
    ]
    return ProbePlan(max_distance, num_codes, partitions, distributions)


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign rows to near-duplicate groups, each with a unique, non-null ``component`` key."""
    code = _fingerprint_column(documents.sparkSession, shingle_words)
    fingerprints = materialize(documents.select("doc_id", code.alias("fingerprint")))
    codes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_similarity_edges(codes.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "component")
    grouped = materialize(
        codes.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    min_ids = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = salted_lookup_join(grouped, min_ids, ["component"], "fingerprint").drop(
        "first_id"
    )
    return salted_lookup_join(
        fingerprints, materialize(lookup), ["fingerprint"], "doc_id"
    )


def _fingerprint_column(spark: SparkSession, shingle_words: int) -> Column:
    ship_library(spark)

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash_udf(to_utf8_bytes("text"))


def _sum_bit_counts(
    codes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch's bit matrix and sum the vectors of ``size`` counts."""

    def sum_partition(batches: Batches) -> Batches:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += count_fn(to_bit_matrix(batch[0].to_numpy())).astype(np.int64)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = np.zeros(size, np.int64)
    for cell, n in (
        map_batches(codes, sum_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .collect()
    ):
        totals[cell] = n
    return totals


def _emit_spanning_edges(batches: Batches) -> Batches:
    """Reduce rows of codes and their matches to spanning forests with at most one edge per code."""
    forest = np.empty((2, 0), np.int64)
    for batch in batches:
        matches = batch["close"]
        query_codes = np.repeat(
            batch["code"].to_numpy(), matches.value_lengths().to_numpy()
        )
        forest = _to_star_edges(
            np.hstack([forest, [query_codes, matches.flatten().to_numpy()]])
        )
        if forest.shape[1] > _EDGE_BATCH_SIZE:
            yield pa.record_batch({"a": forest[0], "b": forest[1]})
            forest = forest[:, :0]
    yield pa.record_batch({"a": forest[0], "b": forest[1]})


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return a direct edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return np.stack([nodes[non_roots], nodes[root[non_roots]]])
