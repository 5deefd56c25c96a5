"""Tests for passage deduplication against known repeats, quadratic chaining and a 50-gram index."""

import random
import re
import time
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from pledgebook.llm import families, queries, substrings
from pledgebook.llm.chaining import (
    MatchConfig,
    align_chain,
    find_collinear_chains,
    find_seeds,
)
from pledgebook.llm.fuzzy_repeats import dense_alignments
from pledgebook.llm.tasks import rebatch_by_key
from pledgebook.llm.words import TokenizedTexts
from tests.llm.corpus import documents, corrupt_passage, make_prose, table_rows, words
from tests.support import collect_by_key, collect_sorted_tuples


def edited(passage: list[str]) -> list[str]:
    """Return the passage with one word substituted, one deleted and one inserted."""
    return [
        *passage[:20],
        "new",
        *passage[21:45],
        *passage[46:70],
        "more",
        *passage[70:],
    ]


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_score_matches_quadratic_reference(seed):
    rng = random.Random(seed)
    anchors = sorted({(rng.randrange(300), rng.randrange(300)) for _ in range(60)})
    best_scores = {}
    for a, b in anchors:
        candidates = [
            score - (a - x) - (b - y)
            for (x, y), score in best_scores.items()
            if x < a and y < b
        ]
        best_scores[a, b] = 80 + max([0, *candidates])
    chains = list(find_collinear_chains(anchors, chain_gap=40))
    assert 80 * len(chains[0]) - sum(chains[0][-1]) + sum(chains[0][0]) == max(
        best_scores.values()
    )
    assert sorted(sum(chains, [])) == anchors


def test_seeds_cover_every_window_and_are_independent_of_batching():
    def get_seeds(texts):
        seed_columns = find_seeds(
            TokenizedTexts.of(pa.array(texts, pa.binary())), MatchConfig()
        )
        return [
            (texts[text_index], pos, seed)
            for text_index, pos, seed in zip(*seed_columns)
        ]

    texts = [
        make_prose(300, 1),
        "",
        "too short",
        "la " * 200,
        "a b c " * 70,
        make_prose(50, 2),
    ]
    assert get_seeds(texts) == [seed for text in texts for seed in get_seeds([text])]
    for text in texts[3:]:
        positions = [
            -1,
            *(pos for _, pos, _ in get_seeds([text])),
            len(text.split()) - 7,
        ]
        assert (
            max(b - a for a, b in zip(positions, positions[1:])) <= 16
            and len(positions) < 40
        )


def test_alignment_counts_edits_and_ignores_invalid_anchors():
    passage = list(map(str, range(100)))
    target = [*"abcdefghij", *edited(passage), *"klmnopqrst"]
    [alignment] = align_chain(
        target, passage, [(2, 2), (40, 30), (999, 999)], MatchConfig()
    )
    assert alignment == (10, 110, 0, 100, 98, 3)


def test_rebatching_keeps_each_key_in_one_batch():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2, 3], [3], [4])]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(iter(batches), "key")
    ]
    assert rebatched == [[1, 1, 1, 2], [3, 3, 4]]


def test_keeps_only_first_occurrence_of_repeated_passages(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(substrings, "CHAINS_PER_SLICE", 8)
    frequent = make_prose(50, "hot")
    fuzzy = words(100, "fuzzy")
    short = make_prose(49, "short")

    def embed_passage(doc_id, middle):
        return f"{make_prose(30, doc_id)} a{doc_id} {middle}z{doc_id} {make_prose(30, -doc_id)}"

    source_text = f"{frequent} - {' '.join(fuzzy)} - {short}"
    with_repeats = {
        doc_id: embed_passage(doc_id, f"{frequent} ") for doc_id in range(10, 110)
    }
    with_repeats[2] = embed_passage(2, " ".join(edited(fuzzy)) + " ")
    unchanged = {
        1: source_text,
        3: embed_passage(3, f"{short} "),
        4: None,
        5: "",
        6: "la " * 300,
        None: source_text,
    }
    unchanged[0] = f"{make_prose(60, 'brief')} {'la ' * 30}"
    long_text = make_prose(60_000, "long")
    rows = [
        *with_repeats.items(),
        *unchanged.items(),
        (7, source_text),
        (8, f"{long_text} {frequent}\nend"),
        (9, "la " * 200),
    ]
    actual = collect_by_key(substrings.remove_repeated_passages(documents(spark, rows)))

    expected = unchanged | {
        doc_id: embed_passage(doc_id, "") for doc_id in with_repeats
    }
    expected |= {7: "", 8: f"{long_text}\nend", 9: ""}
    assert {key: row[0] for key, row in actual.items()} == expected
    assert all(actual[key][1:] == (0, []) for key in unchanged)
    [passage] = actual[2][2]
    assert tuple(passage.values()) == (31, 131, 1, 51, 151, pytest.approx(98 / 101))


def test_deduplicates_rows_with_same_id_independently_and_preserves_columns(spark):
    shared_text = make_prose(80, 1)
    unique_text = make_prose(80, 2)
    rows = [
        (1, shared_text),
        (1, shared_text),
        (1, "few"),
        (2, f"{shared_text} tail"),
        (2, unique_text),
    ]
    rows += [(2, None), (2, "")]
    docs_df = documents(spark, [*rows, (3, shared_text)])
    cleaned_df = substrings.deduplicate_passages(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected_df = documents(
        spark, [(2, "tail") if row == rows[3] else row for row in rows]
    )
    assert collect_sorted_tuples(cleaned_df) == collect_sorted_tuples(expected_df)


def test_removes_passage_when_all_seeds_first_occur_in_fragments(
    spark, without_broadcasts
):
    passage = words(70, "scattered")
    passage_text = " ".join(passage)
    fragments = [
        (i, f"{make_prose(60, i)} {' '.join(passage[i : i + 30])}") for i in (0, 20, 40)
    ]
    unchanged = [
        *fragments,
        (50, f"first {passage_text} holder"),
        (51, make_prose(72, "twin")),
        (51, "few"),
    ]
    duplicates = [(key, f"one two {passage_text} three") for key in (51, 52)]
    cleaned_df = substrings.remove_repeated_passages(
        documents(spark, unchanged + duplicates)
    )
    expected = [(*row, 0) for row in unchanged] + [
        (51, "one two three", 70),
        (52, "", 73),
    ]
    rows = cleaned_df.collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    [[removed_span]] = [
        row.passages for row in rows if row.doc_id == 51 and row.passages
    ]
    assert tuple(removed_span) == (2, 72, 50, 1, 71, 1.0)


def test_removes_edited_passage_with_only_short_exact_matches(spark):
    rows, expected = [], {}
    for key, (length, edit_interval) in enumerate(
        [(54, 5), (59, 6), (119, 8), (199, 5), (79, 20)]
    ):
        passage = words(length, f"edited {key}")
        variant = [
            word if i % edit_interval else f"edit{i}"
            for i, word in enumerate(passage, 1)
        ]
        rows += [
            (key, " ".join(passage)),
            (100 + key, f"a{key} {' '.join(variant)} z{key}"),
        ]
        expected |= {key: " ".join(passage), 100 + key: f"a{key} z{key}"}
    actual = collect_by_key(substrings.remove_repeated_passages(documents(spark, rows)))
    assert {key: row[0] for key, row in actual.items()} == expected


def test_removes_entire_edited_passage_despite_earlier_partial_matches(spark):
    unchanged, duplicates = [], []
    for length, quote_start, edit_positions in [
        (70, 0, [35]),
        (300, 60, range(15, 300, 30)),
    ]:
        passage = words(length, f"quoted {length}")
        for i in range(quote_start, length - 20, 10):
            quote = " ".join(passage[i : i + 30])
            unchanged.append((len(unchanged), f"{make_prose(60, [length, i])} {quote}"))
        unchanged.append((1_000 + length, " ".join(passage)))
        variant = [
            "new" if i in edit_positions else word for i, word in enumerate(passage)
        ]
        duplicates.append((2_000 + length, f"one {' '.join(variant)} two"))
    actual = collect_by_key(
        substrings.remove_repeated_passages(documents(spark, unchanged + duplicates))
    )
    expected = dict(unchanged) | {key: "one two" for key, _ in duplicates}
    assert {key: row[0] for key, row in actual.items()} == expected


@pytest.fixture
def search_sizes(monkeypatch):
    """Capture the number of probes and candidate pairs in the dense search."""
    original_find_leads = substrings.find_leads
    counts = {}

    def capture_counts(search_df, config):
        candidates_df = original_find_leads(search_df, config)
        counts.update(
            probes=search_df.selectExpr("explode(probes)").count(),
            pairs=candidates_df.count(),
        )
        return candidates_df

    monkeypatch.setattr(substrings, "find_leads", capture_counts)
    return counts


def test_overlap_below_min_passage_length_produces_no_candidate_pairs(
    spark, search_sizes
):
    # The repeated word is synthetic test data.
    shared = [make_prose(44, "footer"), " ".join(["la"] * 44)]
    texts = {
        key: f"{make_prose(40, key)} a{key} {shared[key % 2]} z{key}"
        for key in range(200)
    }
    actual = collect_by_key(
        substrings.remove_repeated_passages(documents(spark, list(texts.items())))
    )
    assert {key: row[0] for key, row in actual.items()} == texts
    assert search_sizes == {"probes": 0, "pairs": 0}


def test_search_skips_partial_matches_and_stops_at_complete_source(spark, search_sizes):
    passage = words(59, "popular")
    quotes = [" ".join(passage[i : i + 17]) for i in (0, 18, 36, 42)]
    unchanged = {
        key: f"{make_prose(40, key)} a{key} {quotes[key % 4]} z{key}"
        for key in range(120)
    }
    variants = {
        key: " ".join(
            word if i % 6 else f"edit{key}" for i, word in enumerate(passage, 1)
        )
        for key in range(200, 300)
    }
    rows = [*unchanged.items(), *variants.items()]
    actual = collect_by_key(substrings.remove_repeated_passages(documents(spark, rows)))
    expected = unchanged | dict.fromkeys(variants, "") | {200: variants[200]}
    assert {key: row[0] for key, row in actual.items()} == expected
    assert search_sizes["pairs"] <= 2 * len(variants)


def test_candidate_pair_count_is_linear_for_near_duplicates(spark, search_sizes):
    passage = words(138, "copied")
    texts = {key: " ".join(corrupt_passage(passage, key, 7)) for key in range(150)}
    actual = collect_by_key(
        substrings.remove_repeated_passages(documents(spark, list(texts.items())))
    )
    assert {key: row[0] for key, row in actual.items()} == dict.fromkeys(texts, "") | {
        0: texts[0]
    }
    assert search_sizes["pairs"] <= 3 * len(texts)


def test_finds_near_duplicate_with_longest_match_across_slices(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(families, "WORDS_PER_SLICE", 2_000)
    variants = {
        key: corrupt_passage(words(151, "copied"), key, 20) for key in range(100)
    }
    # These runs of consecutive matching words are too short to form a seed.
    for i in {*range(100, 119)} - {*range(100, 119, 4)}:
        variants[99][i] = variants[77][i]
    rows = [(key, " ".join(variant)) for key, variant in variants.items()]
    edge_cases = [(99, None), (99, "few"), (77, ""), (77, make_prose(200, "twin"))]
    cleaned_df = substrings.remove_repeated_passages(
        documents(spark, [*rows, rows[99], *edge_cases])
    )
    suffixes = [(key, " ".join(variants[key][100:])) for key in range(1, 99)]
    expected = [rows[0], *suffixes, (99, ""), (99, ""), *edge_cases]
    assert Counter(row[:2] for row in cleaned_df.collect()) == Counter(expected)


def find_family_sources(
    texts: list[np.ndarray], config: MatchConfig
) -> list[tuple[int, int]]:
    """Return (document ID, source ID) pairs for one family, using every member as a query."""
    rows = [
        {"cell": 0, "asks": is_query, "doc_id": key, "excerpt_start": 0}
        | {"excerpt": text.tobytes(), "kept": b"\1" * len(text)}
        for is_query in (False, True)
        for key, text in enumerate(texts)
    ]
    batches = pa.Table.from_pylist(rows).to_batches(7)
    return [row[:2] for row in families.sources_in_families(config, iter(batches))]


def compute_short_hashes(tokens: list[str]) -> np.ndarray:
    return (
        TokenizedTexts.of(pa.array([" ".join(tokens)], pa.binary()))
        .hashes()
        .astype("<u4")
    )


@pytest.mark.parametrize("vocabulary", [12, 10_000])
@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(bridge=2), MatchConfig(min_identity=0.9, patience=3)],
)
def test_family_sources_match_all_pairs_alignment(vocabulary, matching):
    rng = random.Random(vocabulary)
    passage = rng.choices(range(vocabulary), k=180)
    texts = []
    expected = []
    for key in range(50):
        variant = passage.copy()
        for _ in range(rng.randrange(14)):
            pos = rng.randrange(len(variant))
            n_deleted = rng.choice([0, 1, 1, 2, 3, 6, 20])
            n_inserted = max(n_deleted + rng.randint(-1, 1), 0)
            variant[pos : pos + n_deleted] = rng.choices(
                range(vocabulary), k=n_inserted
            )
        text = np.array(variant, "<u4")
        keep_mask = np.ones(len(variant), bool)
        for source_id, source in enumerate(texts):
            n_kept_before = keep_mask.sum()
            for alignment in dense_alignments(text, source, keep_mask, matching):
                keep_mask[alignment.start : alignment.end] = False
            if keep_mask.sum() < n_kept_before:
                expected.append((key, source_id))
        texts.append(text)
    assert expected and find_family_sources(texts, matching) == expected


def test_family_search_skips_alignment_for_unmatchable_words(monkeypatch):
    alignment_spy = Mock(wraps=dense_alignments)
    monkeypatch.setattr(families, "dense_alignments", alignment_spy)
    texts = [
        compute_short_hashes(corrupt_passage(words(151, "copied"), key, 20))
        for key in range(60)
    ]
    assert find_family_sources(texts, MatchConfig()) == [
        (key, 0) for key in range(1, 60)
    ]
    assert alignment_spy.call_count == 59


def test_match_extends_from_removed_span_into_long_repetitive_run(spark):
    # The repeated words are synthetic test data.
    source = ["do"] * 36 + ["re"] * 36 + ["mi"] * 36 + ["fa"] * 36
    rows = [(1, " ".join(source)), (2, " ".join(["re"] * 78 + ["mi"] * 200))]
    actual = collect_by_key(substrings.remove_repeated_passages(documents(spark, rows)))
    source_hashes, target_hashes = (
        TokenizedTexts.of(pa.array([text], pa.binary())).hashes() for _, text in rows
    )
    alignments = dense_alignments(
        target_hashes, source_hashes, np.ones(len(target_hashes), bool), MatchConfig()
    )
    expected = {
        i for alignment in alignments for i in range(alignment.start, alignment.end)
    }
    removed = {
        i for span in actual[2][2] for i in range(span["start_word"], span["end_word"])
    }
    assert removed >= expected >= set(range(42, 114))


def test_removes_all_repeated_ngrams_from_concatenated_excerpts(spark):
    rng = random.Random(0)
    sources = [
        words(400, "stock"),
        ["a", "b", "c"] * 60,
        ["la"] * 150,
        words(23, "loop") * 8,
    ]

    def sample_excerpt(length_limit):
        source = rng.choice(sources)
        start = rng.randrange(len(source) - 20)
        return source[start : start + rng.randrange(10, length_limit)]

    texts = [
        sum((sample_excerpt(30 + key) for _ in range(4)), []) for key in range(120)
    ]
    rows = [(key, " ".join(text)) for key, text in enumerate(texts)]
    actual = collect_by_key(substrings.remove_repeated_passages(documents(spark, rows)))
    first_doc_by_ngram = {}
    for key, text in enumerate(texts):
        removed = set()
        for passage in actual[key][2]:
            start, end, source_id, source_start, source_end, identity = passage.values()
            assert source_id < key
            assert (
                identity < 1
                or text[start:end] == texts[source_id][source_start:source_end]
            )
            removed.update(range(start, end))
        for i in range(len(text) - 49):
            if first_doc_by_ngram.setdefault(tuple(text[i : i + 50]), key) != key:
                assert removed.issuperset(range(i, i + 50))


def test_texts_are_shuffled_once(spark, sample, without_broadcasts):
    cleaned_df = queries.substring_dedup(spark, str(sample))
    cleaned_df.collect()
    plan = (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        len(re.findall(r"FileScan parquet \[doc_id#\w+,text#.*isnotnull\(doc_id", plan))
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(substrings.remove_repeated_passages(documents(spark, [])))
        == []
    )


def test_removes_repeated_50_grams_from_corpus_with_few_false_positives(spark, sample):
    actual = collect_by_key(queries.substring_dedup(spark, str(sample)))
    first_doc_by_ngram = {}
    for row in sorted(table_rows(sample, "documents"), key=lambda row: row["doc_id"]):
        key, tokens = row["doc_id"], row["text"].encode().split()
        repeated = {5: set(), 50: set()}
        for size, positions in repeated.items():
            for i in range(len(tokens) - size + 1):
                if (
                    first_doc_by_ngram.setdefault(
                        hash(tuple(tokens[i : i + size])), key
                    )
                    != key
                ):
                    positions.update(range(i, i + size))
        cleaned_text, n_removed, passages = actual[key]
        removed = {
            i for span in passages for i in range(span["start_word"], span["end_word"])
        }
        assert repeated[50] <= removed and len(removed - repeated[5]) <= 0.3 * n_removed
        assert cleaned_text.encode().split() == [
            w for i, w in enumerate(tokens) if i not in removed
        ]
