"""Find near-duplicate passages with the seed-chain-align approach used by genomic read mappers."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from pledgebook.llm.words import TokenizedTexts, hash_ngrams

# Positions of a shared seed in the later document and in its source.
Anchor = tuple[int, int]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and search parameters for duplicate passages. All lengths are in words."""

    min_words: int = 50
    # Identity is matches / (matches + edits).
    min_identity: float = 0.8
    seed_words: int = 8
    # Minimizer window size in k-mers. The k-mer with the smallest hash in each window is a seed.
    seed_window: int = 16
    # Distance between two anchors at which the gap penalty cancels the second anchor's score.
    chain_gap: int = 128
    # Maximum distance an alignment may extend past the ends of its chain.
    margin: int = 64
    # X-drop threshold: an extension stops once it falls this many edits below its best score.
    patience: int = 5
    # Maximum gap across which aligned segments of a chain are merged into one passage.
    bridge: int = 16

    def __post_init__(self) -> None:
        if self.seeded_span < 1 or not 0 < self.min_identity < 1:
            raise ValueError(
                "min_words must hold two seed windows, and min_identity lie in (0, 1)"
            )

    @property
    def seeded_span(self) -> int:
        """Minimum distance between the first and last seeds of an exact match of ``min_words``."""
        return self.min_words - self.seed_words - 2 * (self.seed_window - 1)

    @property
    def edit_cost(self) -> float:
        """Penalty per edit, in matches, such that an alignment at ``min_identity`` scores zero."""
        return self.min_identity / (1 - self.min_identity)

    @cached_property
    def intact_words(self) -> int:
        """Length of the exact match guaranteed in every passage that meets ``min_identity``."""
        lengths = np.arange(
            self.min_words, 2 * self.min_words + math.ceil(self.edit_cost)
        )
        edits = np.floor(lengths * (1 - self.min_identity) + 1e-9)
        return int(np.ceil((lengths - edits) / (edits + 1)).min())

    @cached_property
    def unseeded_words(self) -> int:
        """Maximum distance an alignment can extend without another ``intact_words`` exact match."""
        runs = self.patience * self.edit_cost / (self.edit_cost - self.intact_words + 1)
        longest = max(math.ceil(runs) * self.intact_words, self.bridge, self.min_words)
        return longest + self.intact_words


class Alignment(NamedTuple):
    """An alignment of words ``[start, end)`` to source words ``[source_start, source_end)``."""

    start: int
    end: int
    source_start: int
    source_end: int
    matches: int
    edits: int

    @property
    def identity(self) -> float:
        return self.matches / (self.matches + self.edits)


class Passage(NamedTuple):
    """A duplicate word span ``[start, end)`` and the span it matches in an earlier document."""

    start: int
    end: int
    source_id: int
    source_start: int
    source_end: int
    identity: float


def find_seeds(
    words: TokenizedTexts, config: MatchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each minimizer's text index, position and hash in order, skipping too-short texts.

    Texts that share a window of k-mers select the same minimizer, regardless of its position.
    """
    window = config.seed_window
    kmers = hash_ngrams(words.hashes(), config.seed_words)
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    window_minima = sliding_window_reduce(np.minimum, kmers, window)
    is_within_text = (
        text_indices[: len(window_minima)]
        == text_indices[window + config.seed_words - 2 :]
    )
    padded = np.pad(np.where(is_within_text, window_minima, 0), window - 1)
    is_seed = kmers == sliding_window_reduce(np.maximum, padded, window)[: len(kmers)]
    positions = np.flatnonzero(is_seed)
    positions = positions[words.counts[text_indices[positions]] >= config.min_words]
    positions, seeds = _downsample_periodic_seeds(
        positions, kmers[positions], text_indices[positions], config
    )
    return (
        text_indices[positions],
        positions - words.word_bounds[text_indices[positions]],
        seeds.view(np.int64),
    )


def _downsample_periodic_seeds(
    positions: np.ndarray,
    seeds: np.ndarray,
    text_indices: np.ndarray,
    config: MatchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep about two seeds per window in periodic text, where every period ties for the minimum.

    A seed whose period continues for a full passage also gets a distinct hash. Otherwise its
    first occurrence could fall in a run too short to be the source of any passage.
    """
    gaps = np.full(len(positions) + 3, np.inf)
    gaps[2:-2] = np.where(
        (np.diff(seeds) == 0) & (np.diff(text_indices) == 0), np.diff(positions), np.inf
    )
    # A run is one seed repeated at regular intervals. A gap longer than either neighbor ends it.
    is_run_start = np.isinf(gaps[1:-1]) | (gaps[1:-1] > np.minimum(gaps[:-2], gaps[2:]))
    run_ids = np.cumsum(is_run_start[:-1]) - 1
    first = positions[is_run_start[:-1]][run_ids]
    last = positions[is_run_start[1:]][run_ids]
    period = np.diff(positions, append=0)
    is_long = last - positions >= config.min_words - config.seed_words
    seeds = seeds + (period * is_long).astype(np.uint64)
    buckets = (positions - first) // max(config.seed_window // 2, 1)
    is_last_long = is_long & np.diff(is_long, append=False)
    keep_mask = is_run_start[:-1] | (np.diff(buckets, prepend=0) != 0) | is_last_long
    return positions[keep_mask], seeds[keep_mask]


def sliding_window_reduce(
    reducer: np.ufunc, values: np.ndarray, window: int
) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``window`` values by repeated doubling."""
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def find_collinear_chains(
    anchors: Sequence[Anchor], chain_gap: int
) -> Iterator[list[Anchor]]:
    """Split sorted anchors into chains that advance in both documents, highest score first.

    Each anchor scores ``2 * chain_gap``, minus the distance from its predecessor in both documents.
    This gap penalty separates into one term per anchor, so the best predecessor is a prefix maximum
    over source positions, which a Fenwick tree finds in logarithmic time.
    """
    pos_to_node = {
        pos: node for node, pos in enumerate(sorted({s for _, s in anchors}), 1)
    }
    tree = [(0, -1)] * (len(pos_to_node) + 1)
    sentinel = (0, -1)
    scores, predecessors, num_inserted = [], [], 0
    for pos, source_pos in anchors:
        while anchors[num_inserted][0] < pos:
            entry = (scores[num_inserted] + sum(anchors[num_inserted]), num_inserted)
            node = pos_to_node[anchors[num_inserted][1]]
            while node < len(tree) and tree[node] < entry:
                tree[node] = entry
                node += node & -node
            num_inserted += 1
        best, node = sentinel, pos_to_node[source_pos] - 1
        while node:
            if tree[node] > best:
                best = tree[node]
            node &= node - 1
        prefix_score = best[0] - pos - source_pos
        scores.append(2 * chain_gap + max(prefix_score, 0))
        predecessors.append(best[1] if prefix_score > 0 else -1)

    is_unassigned = [True] * len(anchors) + [False]
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while is_unassigned[index]:
            chain.append(anchors[index])
            is_unassigned[index], index = False, predecessors[index]
        if chain:
            yield chain[::-1]


def find_candidate_chains(
    positions: list[int],
    source_ids: list[int],
    source_positions: list[int],
    config: MatchConfig,
) -> Iterator[tuple[int, list[Anchor]]]:
    """Yield ``(source_id, chain)`` alignment candidates from one document's sorted anchors.

    A chain qualifies if it spans at least ``config.seeded_span`` words, or if it starts in a
    contiguous run of shared seeds that does. The seeds in such a run may have different sources.
    """
    long_run_positions, run_start = set(), 0
    for run_end in range(1, len(positions) + 1):
        if (
            run_end == len(positions)
            or positions[run_end] - positions[run_end - 1] > config.seed_window
        ):
            if positions[run_end - 1] - positions[run_start] >= config.seeded_span:
                long_run_positions.update(positions[run_start:run_end])
            run_start = run_end
    anchors_by_source = defaultdict(list)
    for source_id, anchor in zip(source_ids, zip(positions, source_positions)):
        anchors_by_source[source_id].append(anchor)
    for source_id, anchors in anchors_by_source.items():
        for chain in find_collinear_chains(anchors, config.chain_gap):
            if (
                chain[-1][0] - chain[0][0] >= config.seeded_span
                or chain[0][0] in long_run_positions
            ):
                yield source_id, chain


def align_chain(
    words: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    config: MatchConfig,
) -> list[Alignment]:
    """Align the passages along a chain by extending each uncovered anchor in both directions.

    Anchors are only hints: every match is verified by comparing the words.
    """
    alignments: list[Alignment] = []
    for pos, source_pos in chain:
        is_covered = (
            alignments
            and pos < alignments[-1].end
            and source_pos < alignments[-1].source_end
        )
        remaining = len(words) - pos
        source_remaining = len(source) - source_pos
        if (
            is_covered
            or min(remaining, source_remaining) <= 0
            or words[pos] != source[source_pos]
        ):
            continue
        # An anchor near the previous alignment's diagonal continues it; any other starts a new one.
        gap = pos - alignments[-1].end if alignments else -1
        is_continuation = (
            gap >= 0
            and abs(source_pos - alignments[-1].source_end - gap) <= config.bridge
        )
        backward_limit = gap if is_continuation else pos
        forward = _extend_alignment(
            words, source, pos, source_pos, 1, remaining, source_remaining, config
        )
        backward = _extend_alignment(
            words,
            source,
            pos - 1,
            source_pos - 1,
            -1,
            backward_limit,
            source_pos,
            config,
        )
        segment = Alignment(
            pos - backward.words,
            pos + forward.words,
            source_pos - backward.source_words,
            source_pos + forward.source_words,
            backward.matches + forward.matches,
            backward.edits + forward.edits,
        )
        if is_continuation and (
            merged := _merge_alignments(alignments[-1], segment, config)
        ):
            alignments[-1] = merged
        else:
            alignments.append(segment)
    return [
        passage
        for passage in alignments
        if passage.end - passage.start >= config.min_words
    ]


def _merge_alignments(
    left: Alignment, right: Alignment, config: MatchConfig
) -> Alignment | None:
    gap = max(right.start - left.end, abs(right.source_start - left.source_end))
    merged = left._replace(
        end=right.end,
        source_end=right.source_end,
        matches=left.matches + right.matches,
        edits=left.edits + gap + right.edits,
    )
    return (
        merged
        if gap <= config.bridge and merged.identity >= config.min_identity
        else None
    )


class _Extension(NamedTuple):
    words: int
    source_words: int
    matches: int
    edits: int


def _extend_alignment(
    words: Sequence[int],
    source: Sequence[int],
    pos: int,
    source_pos: int,
    step: int,
    max_words: int,
    max_source_words: int,
    config: MatchConfig,
) -> _Extension:
    """Find the best extension in one direction using wavefront alignment with X-drop pruning."""
    cost = config.edit_cost
    x_drop = config.patience * config.edit_cost
    best, best_score = (0, 0, 0, 0), 0.0
    wavefront = {0: (0, 0)}
    edits = 0
    min_unmatched = 0
    # Also stop once matching all remaining words could not beat the best score.
    while (
        wavefront and max_words - min_unmatched - (penalty := cost * edits) > best_score
    ):
        next_wavefront: dict[int, tuple[int, int]] = {}
        min_unmatched = max_words
        setdefault = next_wavefront.setdefault
        for diagonal, (start_offset, matches) in wavefront.items():
            offset = start_offset
            limit = max_source_words + diagonal
            if limit > max_words:
                limit = max_words
            if offset > limit:
                continue
            source_base = source_pos - step * diagonal
            while (
                offset < limit
                and words[pos + step * offset] == source[source_base + step * offset]
            ):
                offset += 1
            matches += offset - start_offset
            score = matches - penalty
            if score > best_score:
                best = (offset, offset - diagonal, matches, edits)
                best_score = score
            if score > best_score - x_drop:
                if offset - matches < min_unmatched:
                    min_unmatched = offset - matches
                state = (offset, matches)
                advanced_state = (offset + 1, matches)
                if setdefault(diagonal - 1, state) < state:
                    next_wavefront[diagonal - 1] = state
                if setdefault(diagonal, advanced_state) < advanced_state:
                    next_wavefront[diagonal] = advanced_state
                if setdefault(diagonal + 1, advanced_state) < advanced_state:
                    next_wavefront[diagonal + 1] = advanced_state
        wavefront, edits = next_wavefront, edits + 1
    return _Extension(*best)
