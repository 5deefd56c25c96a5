"""Dense search for the near-duplicate passages that minimizers miss.

Seeds are the forks among k-mers short enough that every passage meeting ``min_identity`` contains
one. The few seeds that any repeat of a kept word must include are *probes*. A probe is compared with
the earlier occurrences (*postings*) of its seed in order, until one removes every word in its target
range. If their contexts could align and remove another word, the two texts are compared in full.

Among near-duplicates, a seed's context cannot rule out any posting. So a probe with more than a few
candidates emits no pairs: it and its postings join a family; see :mod:`pledgebook.llm.families`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.chaining import (
    Alignment,
    MatchConfig,
    align_chain,
    find_collinear_chains,
)
from pledgebook.llm.forks import find_forks, group_bounds
from pledgebook.llm.tasks import (
    Batches,
    sizes_to_bounds,
    map_batches,
    get_binary_buffers,
    spread,
    rebatch_by_key,
)
from pledgebook.llm.words import hash_ngrams
from pledgebook.operators.joins import lookup_join
from pledgebook.sources.scratch import materialize, scratch_path, scratch_scope

# The postings of a frequent seed are partitioned into slices of about this size.
POSTINGS_PER_SLICE = 1024
# Up to this many postings of a seed are cheaper to compare directly than to prefilter.
SMALL_POSTING_LIST_SIZE = 16
# A probe with more candidates than this in one slice joins a family instead of emitting pairs.
MAX_CANDIDATES_PER_PROBE = 4
_PAIR_BATCH_SIZE = 2**13
_PROBE_BATCH_SIZE = 512
# Sentinel extent for an alignment that may continue beyond its seed's context.
_UNBOUNDED = 2**32

_CANDIDATE_COLUMNS = ("doc_id", "source_id", "family", "start", "end")
_CANDIDATE_SCHEMA = ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS)


def collect_forks_by_document(docs_df: DataFrame, matching: MatchConfig) -> DataFrame:
    """Collect :func:`find_forks` rows into ``forks`` per ``doc_id``, filling in missing counts."""
    spark = docs_df.sparkSession
    path = scratch_path(spark, "forks")
    with scratch_scope(spark):
        forks_df = materialize(find_forks(docs_df, matching.intact_words))
        frequent_counts_df = materialize(
            forks_df.filter("holders IS NULL").groupBy("seed").count()
        )
        posting_count = F.coalesce("holders", "count").alias("holders")
        fork = F.struct("place", "seed", posting_count, "is_repeat", "goes_on")
        counted_df = lookup_join(forks_df, frequent_counts_df, ["seed"], "doc_id")
        result_df = counted_df.groupBy("doc_id").agg(
            F.collect_list(fork).alias("forks")
        )
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def sketch(hashes: np.ndarray, matching: MatchConfig) -> bytes:
    """Encode a text as one nonzero byte per word, with zero padding at both ends."""
    padding = bytes(_context_length(matching))
    return padding + (hashes % 255 + 1).astype(np.uint8).tobytes() + padding


def find_leads(searched: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the source word range (``start``, ``end``) to compare per ``doc_id`` and ``source_id``.

    Rows with a ``family`` have only one of the ids, and represent all of its query-source pairs.
    ``searched`` must have the columns ``doc_id``, ``sketch``, ``forks`` and ``probes``.
    """
    context_len = _context_length(matching)
    size = matching.intact_words
    probes_df = searched.select("doc_id", "sketch", F.inline("probes"))
    probes_df = probes_df.withColumn(
        "slices", F.ceil(F.col("holders") / POSTINGS_PER_SLICE)
    )
    probed_seeds_df = probes_df.groupBy("seed").agg(
        F.max("doc_id").alias("last_id"), F.max("slices").alias("slices")
    )
    # Joining against a materialized table lets adaptive query execution split skewed seeds.
    forks_df = searched.select("doc_id", F.inline("forks")).hint("merge")
    probed_forks_df = forks_df.join(materialize(probed_seeds_df), "seed").filter(
        "doc_id < last_id"
    )
    fork = F.struct(
        "place", "seed", F.pmod(F.xxhash64("doc_id"), "slices").alias("slice")
    )
    doc_forks_df = probed_forks_df.groupBy("doc_id").agg(
        F.collect_list(fork).alias("asked")
    )
    postings_df = (
        searched.select("doc_id", "sketch").hint("merge").join(doc_forks_df, "doc_id")
    )
    postings_df = postings_df.select("doc_id", "sketch", F.inline("asked"))

    probes_df = probes_df.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    contexts_df = postings_df.unionByName(probes_df, allowMissingColumns=True).select(
        F.xxhash64("seed", "slice").alias("cell"),
        *("doc_id", "place"),
        (F.length("sketch") - 2 * context_len).alias("n_words"),
        F.col("ahead").isNotNull().alias("probes"),
        *(F.coalesce(side, F.lit(0)).alias(side) for side in ("behind", "ahead")),
        F.substring("sketch", F.col("place") + 1, 2 * context_len + size).alias(
            "around"
        ),
    )
    # A fork past the end of a text comes from another row with the same id.
    contexts_df = contexts_df.filter(F.col("place") + size <= F.col("n_words"))
    partitioned_df = contexts_df.repartition("cell").sortWithinPartitions(
        "cell", "doc_id", "place"
    )
    candidates_df = map_batches(
        partitioned_df, partial(_emit_candidates, matching), _CANDIDATE_SCHEMA
    )
    by_candidate = candidates_df.groupBy("doc_id", "source_id", "family")
    return by_candidate.agg(F.min("start").alias("start"), F.max("end").alias("end"))


def dense_alignments(
    words: np.ndarray, source: np.ndarray, is_kept: np.ndarray, matching: MatchConfig
) -> Iterator[Alignment]:
    """Yield the alignments along every chain of shared k-mers that spans a kept word."""
    size = matching.intact_words
    radius = matching.unseeded_words + matching.min_words
    kmers, source_kmers = (
        hash_ngrams(text.astype(np.uint64), size) for text in (words, source)
    )
    order = np.argsort(source_kmers, kind="stable")
    low, high = (
        source_kmers[order].searchsorted(kmers, side) for side in ("left", "right")
    )
    positions = np.arange(len(kmers))
    query_pos, step = spread(
        (high - low) * any_in_ranges(is_kept, positions - radius, positions + radius)
    )
    source_pos = order[low[query_pos] + step]
    # An exact match needs anchors only at its ends, plus enough in between to keep its chain linked.
    is_anchor = (query_pos % matching.seed_window == 0) | (source_pos == 0)
    is_anchor |= (query_pos == len(kmers) - 1) | (source_pos == len(source_kmers) - 1)
    for side in (-1, size):
        neighbours = words.take(query_pos + side, mode="clip")
        is_anchor |= neighbours != source.take(source_pos + side, mode="clip")
    anchors = list(zip(query_pos[is_anchor].tolist(), source_pos[is_anchor].tolist()))
    texts = words.tolist(), source.tolist()
    for chain in find_collinear_chains(anchors, matching.chain_gap):
        # An alignment starts and ends with an exact k-mer match, so it is no longer than its chain.
        start, end = chain[0][0], chain[-1][0] + size
        if end - start >= matching.min_words and is_kept[start:end].any():
            yield from align_chain(*texts, chain, matching)


def _flank_length(matching: MatchConfig) -> int:
    """Return the number of words in a window excluding its seed, capped to fit a 64-bit mask."""
    return min(matching.min_words - matching.intact_words, 63)


def _max_window_edits(matching: MatchConfig) -> int:
    """Return the maximum number of edits in one window that an extension or a bridge can cross."""
    allowed_edits = (_flank_length(matching) + matching.intact_words) * (
        1 - matching.min_identity
    )
    return max(round(allowed_edits) + matching.patience + 1, matching.bridge)


def _context_length(matching: MatchConfig) -> int:
    """Return the number of context words on each side of a seed that are shuffled with it."""
    return max(_flank_length(matching) + _max_window_edits(matching), 64)


def any_in_ranges(mask: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return whether each range of ``mask`` has a true value. Out-of-bounds ranges are clipped."""
    prefix_sum = sizes_to_bounds(mask)
    return prefix_sum.take(ends, mode="clip") > prefix_sum.take(starts, mode="clip")


def _emit_candidates(matching: MatchConfig, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "cell"):
        ids, positions, lengths = (
            batch[name].to_numpy().astype(np.int64)
            for name in ("doc_id", "place", "n_words")
        )
        cell_idx, _ = spread(np.diff(group_bounds(batch["cell"].to_numpy())))
        probe, source, queries, members = _find_candidate_pairs(batch, matching)
        # Cover as much of the source as the entire later text could align with.
        max_drift = np.ceil(lengths / matching.edit_cost).astype(np.int64)
        left_extent = positions + max_drift
        right_extent = lengths - positions + max_drift
        yield _build_candidate_batch(
            doc_id=ids[probe],
            source_id=ids[source],
            start=np.maximum(positions[source] - left_extent[probe], 0),
            end=positions[source] + right_extent[probe],
        )

        # Key each family by its first member's id, so most seeds of the same duplicates share one.
        family_ids, max_left, max_right = np.zeros((3, cell_idx[-1] + 1), np.int64)
        family_cells, first_idx = np.unique(cell_idx[members], return_index=True)
        family_ids[family_cells] = ids[members[first_idx]]
        np.maximum.at(max_left, cell_idx[queries], left_extent[queries])
        np.maximum.at(max_right, cell_idx[queries], right_extent[queries])
        yield _build_candidate_batch(
            doc_id=ids[queries], family=family_ids[cell_idx[queries]]
        )
        yield _build_candidate_batch(
            source_id=ids[members],
            family=family_ids[cell_idx[members]],
            start=np.maximum(positions - max_left[cell_idx], 0)[members],
            end=np.minimum(positions + max_right[cell_idx], lengths)[members],
        )


def _build_candidate_batch(**columns: np.ndarray) -> pa.RecordBatch:
    nulls = pa.nulls(len(next(iter(columns.values()))), pa.int64())
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in _CANDIDATE_COLUMNS}
    )


def _find_candidate_pairs(
    batch: pa.RecordBatch, matching: MatchConfig
) -> tuple[np.ndarray, ...]:
    """Pair each probe with the postings that could remove a word not covered by earlier ones.

    Returns row indices as ``(probes, sources, queries, members)``. Probes with too many candidates
    are left out of the pairs and returned as family queries, with their postings as members.
    """
    cells, ids, _, _, is_probe, *wanted = (
        column.to_numpy(zero_copy_only=False)
        for column in batch.drop_columns("around").columns
    )
    around = get_binary_buffers(batch["around"])[0].reshape(len(batch), -1)
    size = matching.intact_words
    cell_bounds = group_bounds(cells)
    cell_idx, _ = spread(np.diff(cell_bounds))
    postings = np.flatnonzero(~is_probe)
    # Deduplicate each cell's postings by context, keeping the first.
    context_keys = (
        cell_idx * len(batch) + batch["around"].dictionary_encode().indices.to_numpy()
    )
    postings = np.sort(
        postings[np.unique(context_keys[postings], return_index=True)[1]]
    )

    text_idx, rank_in_text = spread(np.diff(np.union1d(group_bounds(ids), cell_bounds)))
    first = postings.searchsorted(cell_bounds[cell_idx])
    after = postings.searchsorted(np.arange(len(batch)) - rank_in_text)
    # Left and right extents per seed: its target range, and the range already known to be removed.
    wanted = np.int64(wanted)
    settled = np.full_like(wanted, -_UNBOUNDED)
    # Of a text's probes with the same fully kept context, the first and last find every candidate.
    interior = np.flatnonzero(
        is_probe & (wanted > _context_length(matching)).all(axis=0)
    )
    context_keys = text_idx[interior] * len(batch) + context_keys[interior] % len(batch)
    order = np.argsort(context_keys, kind="stable")
    is_probe[
        interior[order[1:-1][context_keys[order[:-2]] == context_keys[order[2:]]]]
    ] = False

    n_leads = np.zeros(len(batch), np.int64)
    pairs = [np.empty((2, 0), np.int64)]
    match_probes = partial(
        _match_probes_to_sources, around, wanted, settled, n_leads, matching
    )
    probes = np.flatnonzero(is_probe)
    tail_start = np.minimum(first + SMALL_POSTING_LIST_SIZE, after)
    pairs += match_probes(probes, postings, first[probes], tail_start[probes])
    probes = np.flatnonzero(
        is_probe & (tail_start < after) & (settled < wanted).any(axis=0)
    )
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        chunk = probes[start : start + _PROBE_BATCH_SIZE]
        sources = _filter_by_distant_trigrams(
            around, cell_idx, chunk, postings, tail_start[chunk], after[chunk], matching
        )
        pairs += match_probes(chunk, *sources)

    probe, source = np.concatenate(pairs, axis=1)
    is_pair = n_leads[probe] <= MAX_CANDIDATES_PER_PROBE
    queries = np.flatnonzero(n_leads > MAX_CANDIDATES_PER_PROBE)
    members = _filter_alignable_postings(around, cell_idx, queries, postings, matching)
    return probe[is_pair], source[is_pair], queries, members


def _filter_alignable_postings(
    around: np.ndarray,
    cell_idx: np.ndarray,
    probes: np.ndarray,
    postings: np.ndarray,
    matching: MatchConfig,
) -> np.ndarray:
    """Return the postings that could align with a later probe, skipping each once it has matched."""
    is_similar = np.zeros(len(cell_idx), bool)
    # Start with each cell's last probe: it has the most earlier postings and leaves few to check.
    rank = cell_idx[probes].searchsorted(cell_idx[probes], "right") - np.arange(
        len(probes)
    )
    rounds = np.ceil(np.log2(rank) / 3)
    for round_id in np.unique(rounds):
        round_probes = probes[rounds == round_id]
        for start in range(0, len(round_probes), _PROBE_BATCH_SIZE):
            chunk, postings = (
                round_probes[start : start + _PROBE_BATCH_SIZE],
                postings[~is_similar[postings]],
            )
            first, after = cell_idx[postings].searchsorted(
                cell_idx[chunk]
            ), postings.searchsorted(chunk)
            chunk, first, after = (
                column[first < after] for column in (chunk, first, after)
            )
            candidates, low, high = _filter_by_distant_trigrams(
                around, cell_idx, chunk, postings, first, after, matching
            )
            probe_indices, step = spread(high - low)
            sources = candidates[low[probe_indices] + step]
            for offset in range(0, len(sources), _PAIR_BATCH_SIZE):
                probe_idx, source = (
                    column[offset : offset + _PAIR_BATCH_SIZE]
                    for column in (probe_indices, sources)
                )
                is_similar[
                    source[
                        _passes_lcs_filter(
                            around[chunk], probe_idx, around[source], matching
                        )
                    ]
                ] = True
    return np.flatnonzero(is_similar)


def _match_probes_to_sources(
    around: np.ndarray,
    wanted: np.ndarray,
    settled: np.ndarray,
    n_leads: np.ndarray,
    matching: MatchConfig,
    probes: np.ndarray,
    sources: np.ndarray,
    first: np.ndarray,
    after: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each probe's candidates in ``sources[first:after]`` until ``settled`` covers ``wanted``.

    Updates ``settled`` and the candidate counts in ``n_leads`` in place. A probe with too many
    candidates is deferred to its family.
    """
    size, block_size = matching.intact_words, 2
    while (
        is_pending := (first < after)
        & (settled[:, probes] < wanted[:, probes]).any(axis=0)
    ).any():
        probes = probes[is_pending]
        first = first[is_pending]
        after = after[is_pending]
        counts = np.minimum(after - first, block_size)
        cumulative_cost = np.cumsum(
            np.maximum(counts, _PAIR_BATCH_SIZE // _PROBE_BATCH_SIZE)
        )
        for start, end in pairwise(group_bounds(cumulative_cost // _PAIR_BATCH_SIZE)):
            chunk, (probe_idx, step) = probes[start:end], spread(counts[start:end])
            source = sources[first[start + probe_idx] + step]
            is_similar = _passes_lcs_filter(
                around[chunk], probe_idx, around[source], matching
            )
            if not is_similar.any():
                continue
            probe = chunk[probe_idx[is_similar]]
            source = source[is_similar]
            chunk, probe_idx = np.unique(probe, return_inverse=True)
            extent, run_end = _estimate_alignment_extent(
                around[chunk], probe_idx, around[source], matching
            )
            coverage = np.minimum(extent, wanted[:, probe])
            is_candidate = extent.sum(axis=0) + size >= matching.min_words
            is_candidate &= (coverage > settled[:, probe]).any(axis=0)
            # A probe inside a removed range only handles alignments with no later fork in the span.
            left, right = wanted[:, probe]
            is_candidate &= (left > -size) | (extent[1] > right) & (
                run_end >= right + size
            )
            probe = probe[is_candidate]
            source = source[is_candidate]
            coverage = coverage[:, is_candidate]

            # Eagerly aligning a probe's widest candidate can prune its later ones.
            rows, first_idx, candidate_counts = np.unique(
                probe, return_index=True, return_counts=True
            )
            widest = np.lexsort((-coverage.sum(axis=0), probe))[first_idx]
            unfinished = probes[start:end][
                first[start:end] + block_size <= after[start:end]
            ]
            for pair in widest[np.isin(rows, unfinished) | (candidate_counts > 2)]:
                row = probe[pair]
                for aligned_extent in _align_around_seed(
                    around[row], around[source[pair]], matching
                ):
                    settled[:, row] = np.maximum(settled[:, row], aligned_extent)
            is_candidate = np.arange(len(probe)) <= np.repeat(widest, candidate_counts)
            is_candidate |= (coverage > settled[:, probe]).any(axis=0)
            np.add.at(n_leads, probe[is_candidate], 1)
            settled[:, rows[n_leads[rows] > MAX_CANDIDATES_PER_PROBE]] = _UNBOUNDED
            is_candidate &= n_leads[probe] <= MAX_CANDIDATES_PER_PROBE
            yield probe[is_candidate], source[is_candidate]
        first = first + block_size
        block_size = min(4 * block_size, POSTINGS_PER_SLICE)


def _filter_by_distant_trigrams(
    around: np.ndarray,
    cell_idx: np.ndarray,
    probes: np.ndarray,
    postings: np.ndarray,
    first: np.ndarray,
    after: np.ndarray,
    matching: MatchConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter each probe's ``postings[first:after]`` to those sharing a trigram far from the seed.

    A passage extends at least half a flank from the seed on one side, unlike a boilerplate line.
    Postings are looked up in a trigram index, so non-matching ones are never compared.
    """
    context_len = _context_length(matching)
    max_edits = _max_window_edits(matching)
    min_distance = _flank_length(matching) // 2
    if min(matching.intact_words, min_distance) < 3:
        return postings, first, after
    edits = np.ceil(matching.patience * matching.edit_cost / (matching.edit_cost - 2))
    # With looser settings, an alignment could leave the context without an exact trigram match.
    is_lossless = max(3 * edits, matching.bridge + 2) < context_len - min_distance
    # With only one or two probes in a cell, indexing all postings costs more than comparing them.
    eligible = np.flatnonzero(np.bincount(cell_idx[probes])[cell_idx[probes]] > 2)
    if not is_lossless or not len(eligible):
        return postings, first, after

    def build_trigram_keys(rows: np.ndarray, min_offset: int) -> np.ndarray:
        sides = np.stack(
            [around[rows, context_len - 1 :: -1], around[rows, -context_len:]], axis=1
        )
        codes = sides[:, :, min_offset:].astype(np.int64)
        trigrams = codes[:, :, :-2] << 16 | codes[:, :, 1:-1] << 8 | codes[:, :, 2:]
        trigrams |= (2 * cell_idx[rows, None, None] + np.arange(2)[:, None]) << 24
        return (trigrams << 16 | np.arange(min_offset, context_len - 2)).reshape(
            len(rows), -1
        )

    indexed_rows = postings[np.isin(cell_idx[postings], cell_idx[probes[eligible]])]
    index = build_trigram_keys(indexed_rows, 0)
    probe_keys = build_trigram_keys(probes[eligible], min_distance - 3)
    order = np.argsort(index, axis=None)
    index, indexed_rows = index.ravel()[order], indexed_rows[order // index.shape[1]]
    low = index.searchsorted(probe_keys - max_edits)
    is_word = (probe_keys >> 16 & 255) != 0
    hits = (index.searchsorted(probe_keys + 2 * max_edits, "right") - low) * is_word
    is_selective = hits.sum(axis=1) < 4 * (after - first)[eligible]
    key_idx, step = spread(hits[is_selective].ravel())
    eligible = eligible[is_selective]
    probe_idx = eligible[key_idx // probe_keys.shape[1]]
    source = indexed_rows[low[is_selective].ravel()[key_idx] + step]
    is_in_range = (source >= postings[first[probe_idx]]) & (
        source <= postings[after[probe_idx] - 1]
    )
    probe_idx, source = np.divmod(
        np.unique((probe_idx * len(cell_idx) + source)[is_in_range]), len(cell_idx)
    )
    first, after = first.copy(), after.copy()
    first[eligible] = len(postings) + probe_idx.searchsorted(eligible)
    after[eligible] = len(postings) + probe_idx.searchsorted(eligible, "right")
    return np.concatenate([postings, source]), first, after


def _align_around_seed(
    probe: np.ndarray, source: np.ndarray, matching: MatchConfig
) -> Iterator[tuple[int, int]]:
    """Yield the left and right extents, in words, of the passage through a seed, if there is one."""
    seed_pos = _context_length(matching)
    # The zero padding of the two texts must not match.
    words = [code or -1 for code in probe.tolist()]
    for alignment in align_chain(
        words, source.tolist(), [(seed_pos, seed_pos)], matching
    ):
        yield seed_pos - alignment.start, alignment.end - seed_pos - matching.intact_words


def _estimate_alignment_extent(
    probes: np.ndarray,
    probe_idx: np.ndarray,
    sources: np.ndarray,
    matching: MatchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's maximum left and right extents, and the first match run end on the right.

    An alignment ends with a shared k-mer. It can extend past the last one in the context only via a
    bridge that leaves the context, or by matching most of the remaining words.
    """
    context_len = _context_length(matching)
    size = matching.intact_words
    extents = []
    for side in (slice(context_len - 1, None, -1), slice(-context_len, None)):
        position_masks = _build_position_bitmasks(probes[:, side][:, :64])
        matches = position_masks.take(
            probe_idx * 256 + np.ascontiguousarray(sources[:, side].T)
        )
        # Start with the seed's own exact match run. Only a bridge can re-enter it in the source.
        steps = np.arange(context_len, dtype=np.uint64)[:, None]
        run_length = np.logical_and.accumulate((matches >> steps & 1) != 0).sum(
            axis=0, dtype=np.uint64
        )
        # For each source word, a bitmask of the probe positions at which a shared k-mer ends.
        kmer_matches = matches.copy()
        for lag in range(1, size):
            kmer_matches[lag:] &= matches[:-lag] << lag | (1 << lag) - 1
        past_run_mask = (steps + matching.bridge >= run_length) * ~(
            (1 << run_length) - 1
        )
        kmer_matches &= past_run_mask
        matches &= past_run_mask
        ends = np.bitwise_or.reduce(kmer_matches) | (1 << run_length) - 1
        prefix_mask = ends.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            prefix_mask |= prefix_mask >> shift
        probe_end = np.bitwise_count(prefix_mask).astype(np.int64)
        source_end = (
            np.where(kmer_matches != 0, steps + 1, run_length)
            .max(axis=0)
            .astype(np.int64)
        )

        lcs_bits = np.full(len(sources), 2**64 - 1, np.uint64)
        for hits in matches & ~prefix_mask:
            hits &= lcs_bits
            lcs_bits = (lcs_bits + hits) | (lcs_bits - hits)
        remaining = np.minimum(64 - probe_end, context_len - source_end)
        may_extend = np.bitwise_count(~lcs_bits) >= matching.min_identity * (
            remaining - matching.patience
        )
        # A bigram at the edge of the context may be the only visible part of a k-mer after a bridge.
        bigram_matches = matches[1:] & matches[:-1] << 1
        edge_allowance = np.where(
            np.bitwise_or.reduce(bigram_matches) >> 63 | bigram_matches[-1],
            size,
            min(size, 2),
        )
        extents.append(
            np.where(
                may_extend | (remaining < matching.bridge + edge_allowance),
                _UNBOUNDED,
                probe_end,
            )
        )
    # Sketch bytes can collide, so only count runs at least two words longer than a k-mer.
    run_ends = ends & ends << 1 & ends << 2 & ~(ends >> 1)
    run_end = np.bitwise_count(run_ends ^ run_ends - 1).astype(np.int64)
    return np.stack(extents), np.where(run_ends != 0, run_end, _UNBOUNDED)


def _build_position_bitmasks(codes: np.ndarray) -> np.ndarray:
    """Build a lookup table from ``256 * row + code`` to a bitmask of the code's positions in the row."""
    row_offsets = np.arange(len(codes)) * 256
    position_masks = np.zeros(256 * len(codes), np.uint64)
    for bit, column in enumerate(codes.T):
        position_masks[row_offsets + column] |= np.uint64(1 << bit)
    position_masks[row_offsets] = 0
    return position_masks


def _passes_lcs_filter(
    probes: np.ndarray,
    probe_idx: np.ndarray,
    sources: np.ndarray,
    matching: MatchConfig,
) -> np.ndarray:
    """Return whether each source matches enough words in some window containing its probe's seed.

    The longest common subsequence (LCS) is an upper bound on the words an alignment can match. It is
    computed outwards from the seed for all lengths at once, bit-parallel with one bit per probe word.
    """
    flank_len = _flank_length(matching)
    max_edits = _max_window_edits(matching)
    context_len = _context_length(matching)
    offsets, unmatched = probe_idx * 256, []
    for side in (slice(context_len - 1, None, -1), slice(-context_len, None)):
        position_masks = _build_position_bitmasks(probes[:, side][:, :flank_len])
        lcs_bits = np.full(len(sources), 2**64 - 1, np.uint64)
        for codes in np.ascontiguousarray(sources[:, side].T[: flank_len + max_edits]):
            hits = lcs_bits & position_masks.take(offsets + codes)
            lcs_bits = (lcs_bits + hits) | (lcs_bits - hits)
        unmatched.append(lcs_bits)
    is_similar = np.zeros(len(sources), bool)
    for left_len in range(flank_len + 1):
        left_misses = np.bitwise_count(unmatched[0] & np.uint64((1 << left_len) - 1))
        right_misses = np.bitwise_count(
            unmatched[1] & np.uint64((1 << flank_len - left_len) - 1)
        )
        is_similar |= left_misses + right_misses <= max_edits
    return is_similar
