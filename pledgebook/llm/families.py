"""Find a text's sources among many near-duplicates without emitting a row per pair.

A *family* groups the texts that have many candidate sources (its *queries*) with those sources (its
*members*). Both are shuffled to the family once. Each query scans the members in order, removing
matched words as it goes, so it is aligned only with members that could remove a word it still keeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.chaining import MatchConfig
from pledgebook.llm.fuzzy_repeats import any_in_ranges, dense_alignments
from pledgebook.llm.tasks import Batches, rebatch_by_size, spread
from pledgebook.llm.words import hash_ngrams, mix64

# The members of a large family are partitioned into slices of about this many words.
WORDS_PER_SLICE = 2**18
_LOOKUP_BATCH_SIZE = 2**18
# An index entry is an n-gram hash with the member's index stored in these low bits.
_MEMBER_MASK = np.uint64(2**24 - 1)

FAMILY_EXCERPT_SCHEMA = "cell long, asks boolean, doc_id long, excerpt_start long, excerpt binary, kept binary"


def assign_family_slices(candidates_df: DataFrame) -> DataFrame:
    """Return ``seats`` per ``doc_id``, assigning members to one family slice and queries to all."""
    family_df = candidates_df.filter("family IS NOT NULL")
    total_words = F.sum(F.col("end") - F.col("start"))
    slice_counts_df = family_df.groupBy("family").agg(
        F.ceil(total_words / WORDS_PER_SLICE).alias("slices")
    )
    is_query = F.col("source_id").isNull()
    member_slice = F.array(F.pmod(F.hash("source_id"), "slices"))
    slices = F.when(is_query, F.sequence(F.lit(0), F.col("slices") - 1)).otherwise(
        member_slice
    )
    sliced_df = family_df.join(slice_counts_df, "family").withColumn(
        "slice", F.explode(slices)
    )
    assignment = F.struct(
        F.xxhash64("family", "slice").alias("cell"),
        is_query.alias("asks"),
        "start",
        "end",
    )
    by_document = sliced_df.groupBy(F.coalesce("doc_id", "source_id").alias("doc_id"))
    return by_document.agg(F.collect_list(assignment).alias("seats"))


def sources_in_families(matching: MatchConfig, batches: Batches) -> Iterator[tuple]:
    """Yield the query id with the id, start and excerpt of each member that removes more words.

    Input rows must follow ``FAMILY_EXCERPT_SCHEMA`` and be sorted by its first three columns. Only
    the members are buffered in memory.
    """
    rows = (
        row
        for batch in rebatch_by_size(batches, "excerpt")
        for row in batch.to_pylist()
    )
    for _, slice_rows in groupby(rows, itemgetter("cell")):
        member_index = None
        for is_query, group in groupby(slice_rows, itemgetter("asks")):
            if not is_query:
                member_index = _MemberIndex(list(group), matching)
            elif member_index:
                for query in group:
                    yield from member_index.sources_of(query)


class _MemberIndex:
    """The ordered members of a slice, with an inverted index of their words, bigrams and k-mers."""

    def __init__(self, rows: list[dict], matching: MatchConfig) -> None:
        self.matching = matching
        self.rows = list(map(itemgetter("doc_id", "excerpt_start", "excerpt"), rows))
        self.ids = np.array([row["doc_id"] for row in rows])
        self.texts = [np.frombuffer(row["excerpt"], "<u4") for row in rows]
        member_idx = spread(np.array(list(map(len, self.texts))))[0].astype(np.uint64)
        keys = self._keys(np.concatenate(self.texts))
        self.words, self.pairs, self.kmers = (
            np.sort(hashes | member_idx[: len(hashes)]) for hashes in keys
        )
        self.kmers = np.delete(self.kmers, np.flatnonzero(np.diff(self.kmers) == 0))

    def sources_of(self, query: dict) -> Iterator[tuple]:
        words = np.frombuffer(query["excerpt"], "<u4")
        is_kept = np.frombuffer(query["kept"], bool).copy()
        keys = self._keys(words)
        member_start = 0
        member_end = int(self.ids.searchsorted(query["doc_id"]))
        while is_kept.any():
            n_kept = is_kept.sum()
            for member in self._candidates(keys, is_kept, member_start, member_end):
                source = self.texts[member]
                for alignment in dense_alignments(
                    words, source, is_kept, self.matching
                ):
                    is_kept[alignment.start : alignment.end] = False
                if is_kept.sum() < n_kept:
                    break
            else:
                return
            yield query["doc_id"], *self.rows[member]
            member_start = member + 1

    def _keys(self, words: np.ndarray) -> list[np.ndarray]:
        hashes = words.astype(np.uint64)
        sizes = (1, 2, self.matching.intact_words)
        return [mix64(hash_ngrams(hashes, size)) & ~_MEMBER_MASK for size in sizes]

    def _candidates(
        self,
        keys: list[np.ndarray],
        is_kept: np.ndarray,
        member_start: int,
        member_end: int,
    ) -> Iterator[int]:
        """Yield, in order, the members in the given range that could remove a kept word.

        Such a member shares a k-mer containing a kept word, or one on each side of a short kept span.
        """
        size = self.matching.intact_words
        max_gap = self.matching.unseeded_words
        positions = np.arange(len(keys[2]))
        radius = max_gap + self.matching.min_words
        is_probe = any_in_ranges(is_kept, positions, positions + size)
        edges = np.flatnonzero(np.diff(is_kept, prepend=False, append=False))
        for start, end in edges.reshape(-1, 2).tolist():
            if start > 0 and end < len(is_kept) and end - start <= max_gap:
                is_probe[end : start + max_gap] = True
        probe_keys = np.unique(keys[2][is_probe])
        nearby_positions = np.flatnonzero(
            any_in_ranges(is_kept, positions - radius, positions + radius)
        )
        block_size = 4
        while member_start < member_end and len(probe_keys):
            block_end = min(member_start + block_size, member_end)
            low, high = (
                self.kmers.searchsorted(probe_keys | np.uint64(end))
                for end in (member_start, block_end)
            )
            key_idx, step = spread(high - low)
            members = np.unique(self.kmers[low[key_idx] + step] & _MEMBER_MASK)
            if len(members):
                yield from self._reaching(
                    members, keys, nearby_positions, is_kept
                ).tolist()
            member_start, block_size = block_end, min(
                16 * block_size, _LOOKUP_BATCH_SIZE // len(nearby_positions) + 1
            )

    def _reaching(
        self,
        members: np.ndarray,
        keys: list[np.ndarray],
        nearby_positions: np.ndarray,
        is_kept: np.ndarray,
    ) -> np.ndarray:
        """Return members whose k-mers chain, over crossable gaps, into a passage with a kept word."""
        matching = self.matching
        size = self.matching.intact_words
        hit_member, hit_pos = np.nonzero(
            _isin_sorted(self.kmers, keys[2][nearby_positions, None] | members).T
        )
        hit_member = members[hit_member]
        hit_pos = nearby_positions[hit_pos]
        gaps = np.diff(hit_pos) - size
        is_linked = (hit_member[1:] == hit_member[:-1]) & (
            gaps <= matching.unseeded_words
        )
        wide_idx = np.flatnonzero(is_linked & (gaps > matching.bridge))
        if len(wide_idx):
            is_linked[wide_idx] = self._can_cross(
                hit_member[wide_idx], keys, hit_pos[wide_idx] + size, gaps[wide_idx]
            )
        bounds = np.flatnonzero(np.concatenate([[True], ~is_linked, [True]]))
        starts = hit_pos[bounds[:-1]]
        ends = hit_pos[bounds[1:] - 1] + size
        is_passage = (ends - starts >= matching.min_words) & any_in_ranges(
            is_kept, starts, ends
        )
        return np.unique(hit_member[bounds[:-1][is_passage]])

    def _can_cross(
        self,
        members: np.ndarray,
        keys: list[np.ndarray],
        starts: np.ndarray,
        gaps: np.ndarray,
    ) -> np.ndarray:
        """Return whether an extension could cross each gap in the query within the X-drop limit.

        A word can match only if the member contains it, and two consecutive words only if it contains
        that bigram. The best path through such matches gives a lower bound on the score drop.
        """
        cost = self.matching.edit_cost
        min_score = -self.matching.patience * cost - 1e-6
        steps = np.arange(gaps.max() + 1)[:, None]
        positions = starts + np.minimum(steps, gaps)
        is_past_gap = steps > gaps
        has_word = is_past_gap | _isin_sorted(self.words, keys[0][positions] | members)
        has_bigram = is_past_gap | _isin_sorted(
            self.pairs, keys[1][positions - 1] | members
        )
        match_score = np.zeros(len(gaps))
        edit_score = np.full(len(gaps), -np.inf)
        for word_hit, bigram_hit in zip(has_word, has_bigram):
            best_score = np.maximum(match_score, edit_score)
            after_edit = np.where(best_score > min_score, best_score - cost, -np.inf)
            before_match = np.where(
                bigram_hit, best_score, np.maximum(edit_score, after_edit)
            )
            match_score = np.where(word_hit, np.minimum(before_match + 1, 0), -np.inf)
            edit_score = after_edit
        return match_score > -np.inf


def _isin_sorted(index: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(index):
        return np.zeros(keys.shape, bool)
    return index.take(index.searchsorted(keys), mode="clip") == keys
