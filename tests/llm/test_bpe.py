"""Test the BPE codec against the tokenizers library, and the merge trees against a naive search."""

import hashlib
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgebook.errors import ConfigError
from pledgebook.llm import bpe, queries
from pledgebook.llm.byte_pairs import BytePairCodec
from pledgebook.llm.merge_trees import UNRANKED, merge_rows, merge_symbols
from pledgebook.llm.tasks import to_list_array
from tests.llm.corpus import documents, make_prose, table_rows
from tests.support import collect_by_key, make_df, collect_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\N{IDEOGRAPHIC SPACE}\x85\x1c7's",
    "ll",
    "re",
    "<|endoftext|>",
]
texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


@pytest.fixture(scope="module")
def codec(tokenizer_file):
    return BytePairCodec(tokenizer_file.read_text(encoding="utf-8"))


@pytest.mark.parametrize("seed", range(5))
def test_both_trees_merge_leftmost_lowest_rank_pair(seed):
    rng = random.Random(seed)
    pairs = rng.sample(list(product(range(4), repeat=2)), 9)
    ranks = dict(zip(pairs, range(9)))
    merged_ids = rng.choices(range(4), k=9)

    def naive_merge(word):
        while candidates := [
            (ranks[p], pos) for pos, p in enumerate(pairwise(word)) if p in ranks
        ]:
            rank, pos = min(candidates)
            word = [*word[:pos], merged_ids[rank], *word[pos + 2 :]]
        return word

    def get_ranks(left, right):
        return np.array([ranks.get(pair, UNRANKED) for pair in zip(left, right)])

    words = [rng.choices(range(4), k=rng.randint(0, 16)) for _ in range(200)]
    padded = np.array([word + [-1] * (16 - len(word)) for word in words])
    vectorized = [
        row[row >= 0].tolist()
        for row in merge_rows(padded, get_ranks, np.array(merged_ids))
    ]
    sequential = [merge_symbols(word, ranks, merged_ids) for word in words]
    assert vectorized == sequential == list(map(naive_merge, words))


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(texts, min_size=1, max_size=6))
def test_encode_matches_reference_and_round_trips(codec, tokenizer, text_batch):
    ids = to_list_array(*codec.encode(pa.array(text_batch, pa.binary())))
    assert ids.to_pylist() == [tokenizer.encode(text).ids for text in text_batch]
    assert codec.decode(ids).to_pylist() == text_batch


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference(codec, tokenizer, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False)]


def test_round_trips_null_empty_duplicate_and_long_documents(spark, tokenizer):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "ab" * 30_000),
    ]
    rows.append((5, make_prose(60_000, "long")))
    encoded = bpe.encode(documents(spark, rows))
    assert collect_sorted_tuples(encoded) == [
        (doc_id, tokenizer.encode(text or "").ids) for doc_id, text in rows
    ]
    assert collect_sorted_tuples(bpe.decode(encoded)) == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_handles_null_arrays_invalid_token_ids_and_empty_input(spark):
    encoded = make_df(
        spark, "doc_id long, token_ids array<int>", [(1, None), (2, [64, None, -5])]
    )
    assert collect_by_key(bpe.decode(encoded)) == {1: "", 2: "a"}
    assert collect_sorted_tuples(bpe.round_trip(documents(spark, []))) == []


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_file):
    with pytest.raises(ConfigError, match="byte-level"):
        bpe.encode(
            documents(spark, []), str(tokenizer_file.with_name("word_bpe_49k.json"))
        )


def test_corpus_digests_match_reference(spark, sample, tokenizer):
    def compute_digests(text):
        ids = tokenizer.encode(text).ids
        hash_inputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    expected = {
        row["doc_id"]: compute_digests(row["text"])
        for row in table_rows(sample, "documents")
    }
    assert collect_by_key(queries.bpe_round_trip(spark, str(sample))) == expected
