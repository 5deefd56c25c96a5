"""Tests that sequence packing preserves all tokens, respects the length limit and limits padding."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from pledgebook.llm import packing, queries
from pledgebook.llm.cutting_stock import (
    solve_pricing_knapsack,
    plan_patterns,
    solve_relaxation,
)
from tests.llm.corpus import documents, make_prose, table_rows
from tests.support import collect_dicts, collect_sorted_tuples


def assert_contiguous_sequences(pieces: list[dict], max_length: int) -> int:
    """Assert that sequences are contiguous and within `max_length`, and return their count."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert max(lengths.values()) <= max_length and sorted(lengths) == list(
        range(len(lengths))
    )
    return len(lengths)


def test_lp_relaxation_matches_textbook_optimum():
    sizes = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    patterns, amounts = solve_relaxation(sizes, demand, 100, tolerance=0)
    assert amounts.sum() == pytest.approx(452.25, abs=1e-3)
    assert amounts @ patterns == pytest.approx(demand, abs=1e-3)


def test_column_generation_is_optimal_on_first_fit_worst_case():
    plan = plan_patterns({51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}, 100)
    assert sum(pattern.bins for pattern in plan) == 9_000


def test_pricing_knapsack_finds_highest_value_pattern_per_size():
    sizes = np.array([9, 7, 4, 3])
    prices = np.array([0.5, 0.41, -0.1, 0.15])
    feasible = [
        np.array(counts)
        for counts in product(range(7), repeat=4)
        if sizes @ counts <= 20
    ]
    for index, pattern in enumerate(solve_pricing_knapsack(sizes, prices, 20)):
        assert pattern[index] and sizes @ pattern <= 20
        assert prices @ pattern == pytest.approx(
            max(prices @ p for p in feasible if p[index])
        )


@pytest.mark.parametrize("seed", range(12))
def test_plan_allocates_exactly_one_slot_per_item(seed):
    rng = random.Random(seed)
    sizes = rng.sample(range(1, 65), rng.randint(1, 40))
    histogram = {size: rng.randint(1, 10**seed) for size in sizes}
    slot_counts = Counter()
    for items, bins in plan_patterns(histogram, 64):
        assert sum(size * count for size, count in items.items()) <= 64
        slot_counts.update({size: count * bins for size, count in items.items()})
    assert slot_counts == histogram


def test_packing_preserves_tokens_with_edge_cases_and_skewed_lengths(
    spark, tokenizer, without_broadcasts
):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, make_prose(3_000, 3)),
        *[(4, "twice")] * 2,
    ]
    rows += [(doc_id, "the same few words") for doc_id in range(5, 400)]
    packed_df = packing.pack_documents(documents(spark, rows), sequence_length=64)
    pieces = collect_dicts(packed_df)
    padded = collect_dicts(packing.build_padded_sequences(packed_df, 64, pad_id=7))
    sequences = {row["sequence_id"]: row for row in padded}
    assert assert_contiguous_sequences(pieces, 64) == len(sequences)

    actual = []
    for piece in pieces:
        sequence = sequences[piece["sequence_id"]]
        ids = np.frombuffer(sequence["token_bytes"], "<u4")
        assert len(ids) == 64 and set(ids[sum(sequence["piece_lengths"]) :]) <= {7}
        piece_tokens = ids[piece["offset"] :][: piece["length"]].tolist()
        actual += [
            (piece["doc_id"], *token)
            for token in enumerate(piece_tokens, piece["start"])
        ]
    encoded = [(key, [*tokenizer.encode(text or "").ids, 1]) for key, text in rows]
    assert Counter(actual) == Counter(
        (key, *t) for key, ids in encoded for t in enumerate(ids)
    )


def test_empty_input_returns_no_pieces(spark):
    assert collect_sorted_tuples(packing.pack_documents(documents(spark, []))) == []


def test_packs_corpus_with_under_one_percent_padding(spark, sample, tokenizer):
    pieces = collect_dicts(queries.packed_pieces(spark, str(sample)))
    assert sum(
        piece["length"] for piece in pieces
    ) > 0.99 * 2048 * assert_contiguous_sequences(pieces, 2048)
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        pieces_by_doc[piece["doc_id"]].append(piece)
    for row in table_rows(sample, "documents"):
        ids = np.array([*tokenizer.encode(row["text"]).ids, 1], "<u4")
        start = 0
        for piece in pieces_by_doc[row["doc_id"]]:
            assert (piece["start"], piece["doc_tokens"]) == (start, len(ids))
            assert piece["ids_crc32"] == zlib.crc32(
                ids[start : start + piece["length"]]
            )
            start += piece["length"]
        assert start == len(ids)
