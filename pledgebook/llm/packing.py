"""Pack documents into fixed-length training sequences with little padding.

A document is split only if it exceeds the sequence length. Packing is solved as a cutting-stock
problem over the histogram of piece lengths, whose size is bounded by the sequence length. Spark
then ranks the pieces of each length, and a piece's rank determines its slot in the packing plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgebook.llm.bpe import ENCODING_CHUNK_BYTES, broadcast_codec
from pledgebook.llm.cutting_stock import Pattern, plan_patterns
from pledgebook.llm.tables import create_literal_df
from pledgebook.llm.tasks import (
    Batches,
    to_binary_array,
    sizes_to_bounds,
    select_id_and_text,
    rebatch_by_size,
    map_batches,
    spread,
)
from pledgebook.operators.joins import lookup_join
from pledgebook.sources.scratch import materialize

SEQUENCE_LENGTH = 2048
# Each size is ranked in hash buckets (lanes) of about LANE_PIECES pieces, up to MAX_LANES buckets.
LANE_PIECES = 64
MAX_LANES = 4096

_PIECE_COLUMNS = ["doc_id", "start", "length"]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 1,
) -> DataFrame:
    """Split documents with :func:`tokenize_and_split`, then apply :func:`assign_to_sequences`."""
    pieces = tokenize_and_split(documents, tokenizer_path, sequence_length, eos_id)
    return assign_to_sequences(pieces, sequence_length)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split every ``sequence_length`` tokens.

    Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``token_bytes``, which
    stores its token ids as little-endian 32-bit integers. A null or empty text yields one piece
    containing only ``eos_id``. Every row is treated as a document, including duplicates and rows
    with null ids. Other columns are dropped.
    """
    codec = broadcast_codec(documents.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", ENCODING_CHUNK_BYTES):
            token_ids, bounds = codec.value.encode(batch["text"])
            token_counts = np.diff(bounds) + 1
            doc_index, piece_index = spread(-(-token_counts // sequence_length))
            starts = piece_index * sequence_length
            lengths = np.minimum(token_counts[doc_index] - starts, sequence_length)
            ids_with_eos = np.insert(token_ids, bounds[1:], eos_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_index],
                    "token_bytes": to_binary_array(
                        ids_with_eos, sizes_to_bounds(lengths)
                    ),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, token_bytes binary"
    return map_batches(select_id_and_text(documents), tokenize_batches, schema)


def assign_to_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, size_classes: int = 512
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Pieces need ``doc_id``, ``start`` and a ``length`` from 1 to ``sequence_length``. Other columns
    are preserved and shuffled only once. Pieces are contiguous within a sequence. For planning,
    lengths are rounded up to ``size_classes`` sizes: more classes mean less padding but a larger
    optimization problem.
    """
    capacity = min(size_classes, sequence_length)
    pieces_with_id = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("piece_id"),
            F.struct("*").alias("piece"),
        )
    )
    piece_sizes = pieces_with_id.select(
        "piece_id", *(f"piece.{name}" for name in _PIECE_COLUMNS)
    ).withColumn("size", F.ceil(F.col("length") * capacity / sequence_length))
    histogram = dict(piece_sizes.groupBy("size").count().collect())
    rank_ranges = create_literal_df(
        pieces.sparkSession,
        _places(plan_patterns(histogram, capacity)),
        "size long, first_rank long, end_rank long, first_sequence long, per_sequence long",
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    assignments = (
        _rank_within_size(piece_sizes, histogram)
        .join(F.broadcast(rank_ranges), "size")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
    )
    return pieces_with_id.join(assignments, "piece_id").select(
        "piece.*", "sequence_id", "offset"
    )


def build_padded_sequences(
    assigned_pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return ``token_bytes`` padded to full length and ``piece_lengths`` per ``sequence_id``.

    A trainer can use the lengths to find attention boundaries and the start of the padding.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_bytes"))
    )
    concatenated = F.aggregate(
        "pieces.token_bytes", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded = F.rpad(
        concatenated, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        padded.alias("token_bytes"),
        F.col("pieces.length").alias("piece_lengths"),
    )


def _places(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, first sequence id and pieces per sequence for each pattern and size."""
    next_rank, next_sequence = Counter(), 0
    for size_counts, num_bins in patterns:
        for size, count in size_counts.items():
            yield size, next_rank[size], next_rank[
                size
            ] + count * num_bins, next_sequence, count
            next_rank[size] += count * num_bins
        next_sequence += num_bins


def _rank_within_size(piece_sizes: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Assign zero-based ranks within each size, salting the window partition key to avoid skew."""
    lane_counts = create_literal_df(
        piece_sizes.sparkSession,
        (
            (size, min(count // LANE_PIECES + 1, MAX_LANES))
            for size, count in histogram.items()
        ),
        "size long, lanes long",
    )
    salted = piece_sizes.join(F.broadcast(lane_counts), "size").withColumn(
        "lane",
        F.pmod(F.xxhash64(F.coalesce("doc_id", "piece_id"), "start"), F.col("lanes")),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("size").orderBy("lane")
    ) - F.col("count")
    lane_offsets = (
        salted.groupBy("size", "lane")
        .count()
        .select("size", "lane", preceding_count.alias("earlier"))
    )
    lane_window = Window.partitionBy("size", "lane").orderBy(
        *_PIECE_COLUMNS, "piece_id"
    )
    return lookup_join(
        salted, materialize(lane_offsets), ["size", "lane"], "piece_id"
    ).withColumn("rank", F.col("earlier") + F.row_number().over(lane_window) - 1)
