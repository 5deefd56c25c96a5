"""Find the boundaries of exact matches between texts by scanning all of their short k-mers.

A *fork* is a branching k-mer: one that occurs with different neighbouring words. Every maximal
exact match between two texts starts and ends with a fork, so the k-mers in between need no rows. To
identify the forks, all k-mers are shuffled once, in compressed blocks keyed by hash bucket.

A *loop* is a tandem repeat of a few words. An alignment with it can be shifted to one of its ends,
so only its first and last periods are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.tasks import (
    Batches,
    select_id_and_text,
    rebatch_by_size,
    map_batches,
    map_to_rows,
    spread,
)
from pledgebook.llm.words import TokenizedTexts, hash_ngrams, mix64

# Approximate amount of input text per hash bucket.
BUCKET_BYTES = 2**22
# A k-mer above this count in one batch is treated as a fork and need not be shuffled to one bucket.
FREQUENT_KMER_THRESHOLD = 64
# Buffer this many k-mers before compressing, so that blocks stay large when there are many buckets.
_KMER_BATCH_SIZE = 2**19

_KMER_BLOCK_SCHEMA = "cell long, count int, packed binary"
_FORK_SCHEMA = "seed long, doc_id long, place int, holders long, is_repeat boolean, goes_on boolean"
# ``after`` is a hash of the next word, and ``sides`` is a hash of both neighbours.
_KMER_DTYPE = np.dtype(
    [
        ("sides", "<u4"),
        ("key", "<u4"),
        ("doc_id", "<i8"),
        ("place", "<i4"),
        ("after", "<u2"),
    ]
)
# ``sides`` hashes are below this value. Occurrences of a frequent k-mer are numbered up from it.
_FREQUENT_FLAG = 2**24


def find_forks(docs_df: DataFrame, size: int) -> DataFrame:
    """Return ``seed``, ``doc_id`` and ``place`` for every occurrence of a fork of ``size`` words.

    ``is_repeat`` means the k-mer may occur under a smaller id, and ``goes_on`` that it may occur
    there with the same next word. ``holders`` is the occurrence count, or null for frequent k-mers.
    """
    text_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(text_bytes // BUCKET_BYTES, 256)
    blocks_df = map_to_rows(
        select_id_and_text(docs_df),
        partial(_emit_kmer_blocks, size, buckets),
        _KMER_BLOCK_SCHEMA,
    )
    partitioned_df = blocks_df.repartition("cell").sortWithinPartitions("cell")
    return map_batches(partitioned_df, partial(_emit_forks, buckets), _FORK_SCHEMA)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end of the last run."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))


def is_mid_loop(kmer_hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Flag k-mers that recur one period earlier and later within a text delimited by ``bounds``."""
    mask = np.zeros(len(kmer_hashes), bool)
    for period in range(1, size + 1):
        recurs = kmer_hashes[period:] == kmer_hashes[:-period]
        offsets = np.flatnonzero(recurs[period:] & recurs[:-period]) + period
        mask[
            offsets[
                offsets + period + size
                <= bounds[bounds.searchsorted(offsets - period, "right")]
            ]
        ] = True
    return mask


def _emit_kmer_blocks(size: int, buckets: int, batches: Batches) -> Iterator[tuple]:
    buffer: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in rebatch_by_size(batches, "text"):
        words = TokenizedTexts.of(batch["text"])
        ids = batch["doc_id"].to_numpy()
        text_idx, positions = spread(np.maximum(words.counts - size + 1, 0))
        if not len(text_idx):
            continue
        hashes = words.hashes()
        offsets = words.word_bounds[text_idx] + positions
        kmer_hashes = hash_ngrams(hashes, size)
        is_indexed = ~is_mid_loop(kmer_hashes, words.word_bounds, size)[offsets]
        text_idx = text_idx[is_indexed]
        positions = positions[is_indexed]
        offsets = offsets[is_indexed]
        # Pad each text with its own sentinel word so that even exact duplicates fork at their ends.
        prev_words = np.roll(hashes, 1)
        next_words = np.roll(hashes, -1)
        is_nonempty = words.counts > 0
        sentinels = mix64(ids[is_nonempty].view(np.uint64))
        prev_words[words.word_bounds[:-1][is_nonempty]] = sentinels
        next_words[words.word_bounds[1:][is_nonempty] - 1] = sentinels
        kmer_hashes = mix64(kmer_hashes[offsets])
        next_words = next_words[offsets + size - 1]
        kmers = np.empty(len(offsets), _KMER_DTYPE)
        kmers["sides"], kmers["after"] = (prev_words[offsets] + 2 * next_words) & (
            _FREQUENT_FLAG - 1
        ), next_words >> 48
        kmers["key"], kmers["doc_id"], kmers["place"] = (
            kmer_hashes,
            ids[text_idx],
            positions,
        )
        cells = (kmer_hashes >> 32).astype(np.uint32) % buckets
        raw = kmers.view(np.uint8).reshape(len(offsets), -1)

        ordered = np.sort(kmer_hashes)
        frequent = np.unique(
            ordered[FREQUENT_KMER_THRESHOLD:][
                ordered[FREQUENT_KMER_THRESHOLD:] == ordered[:-FREQUENT_KMER_THRESHOLD]
            ]
        )
        if len(frequent):
            frequent_idx = np.flatnonzero(
                np.isin(kmer_hashes >> 48, frequent >> 48, kind="table")
            )
            frequent_idx = frequent_idx[np.isin(kmer_hashes[frequent_idx], frequent)]
            frequent_idx = frequent_idx[
                np.argsort(kmer_hashes[frequent_idx], kind="stable")
            ]
            _, rank = spread(np.diff(group_bounds(kmer_hashes[frequent_idx])))
            # Two occurrences are enough to mark a fork in its bucket. Salt the rest by batch.
            kmers["sides"][frequent_idx] = _FREQUENT_FLAG + rank
            salted_idx = frequent_idx[rank > 1]
            yield from _compress_kmer_blocks(
                cells[salted_idx],
                raw[salted_idx],
                buckets * (1 + int(sentinels[0] >> 32)),
            )
            cells, raw = np.delete(cells, salted_idx), np.delete(
                raw, salted_idx, axis=0
            )

        buffer.append((cells, raw))
        if sum(len(cells) for cells, _ in buffer) >= _KMER_BATCH_SIZE:
            blocks, buffer = (
                _compress_kmer_blocks(*map(np.concatenate, zip(*buffer))),
                [],
            )
            yield from blocks
    if buffer:
        yield from _compress_kmer_blocks(*map(np.concatenate, zip(*buffer)))


def _compress_kmer_blocks(
    cells: np.ndarray, raw: np.ndarray, cell_offset: int = 0
) -> Iterator[tuple]:
    cells, order = _sort_with_indices(cells)
    codec = pa.Codec("zstd", 1)
    for start, end in pairwise(group_bounds(cells).tolist()):
        compressed = codec.compress(
            raw.take(order[start:end], axis=0).T.tobytes(), asbytes=True
        )
        yield cell_offset + int(cells[start]), end - start, compressed


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted 32-bit keys and their original indices. Much faster than a stable argsort."""
    packed = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    return packed >> 32, (packed & 2**32 - 1).view(np.int64)


def _emit_forks(buckets: int, batches: Batches) -> Batches:
    rows = (
        row for batch in rebatch_by_size(batches, "packed") for row in batch.to_pylist()
    )
    for cell, blocks in groupby(rows, itemgetter("cell")):
        raw = np.concatenate(
            [
                _decompress_kmer_block(block["packed"], block["count"])
                for block in blocks
            ]
        )
        kmers = raw.view(_KMER_DTYPE).ravel()
        keys, order = _sort_with_indices(kmers["key"])
        counts = np.diff(group_bounds(keys))
        kmers = kmers.take(order[np.repeat(counts > 1, counts)])
        counts = counts[counts > 1]
        starts = np.cumsum(counts) - counts
        contexts = kmers["after"].astype(np.int64) << 32 | kmers["sides"]
        is_fork = np.logical_or.reduceat(
            contexts != np.repeat(contexts[starts], counts), starts
        )
        if not is_fork.any():
            continue
        is_frequent = np.logical_or.reduceat(kmers["sides"] >= _FREQUENT_FLAG, starts)[
            is_fork
        ]
        forks = kmers.compress(np.repeat(is_fork, counts))
        counts = counts[is_fork]
        extended_keys = forks["key"].astype(np.int64) << 16 | forks["after"]
        order = np.argsort(extended_keys)
        forks = forks.take(order)
        is_frequent = np.repeat(is_frequent, counts)
        yield pa.record_batch(
            {
                "seed": forks["key"].astype(np.int64) + (cell % buckets << 32),
                "doc_id": forks["doc_id"].copy(),
                "place": forks["place"].copy(),
                "holders": pa.array(np.repeat(counts, counts), mask=is_frequent),
                "is_repeat": is_frequent
                | _has_smaller_id_in_group(forks["doc_id"], forks["key"]),
                "goes_on": is_frequent
                | _has_smaller_id_in_group(forks["doc_id"], extended_keys[order]),
            }
        )


def _has_smaller_id_in_group(ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return, for each id, whether its run of equal keys contains a smaller id."""
    bounds = group_bounds(keys)
    return ids > np.repeat(np.minimum.reduceat(ids, bounds[:-1]), np.diff(bounds))


def _decompress_kmer_block(compressed: bytes, count: int) -> np.ndarray:
    raw = pa.decompress(compressed, count * _KMER_DTYPE.itemsize, "zstd", asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(-1, count).T.copy()
