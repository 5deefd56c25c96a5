"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from pledgebook.llm import pigeonhole, queries, simhash
from pledgebook.llm.tables import collect_salted_groups
from tests.llm.corpus import documents, make_prose, table_rows
from tests.support import (
    collect_by_key,
    make_df,
    get_physical_plan,
    collect_sorted_tuples,
)


def compute_reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def compute_reference_groups(fingerprints: dict, max_distance: int = 4) -> dict:
    pairs = product(fingerprints, repeat=2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "ÉA b\x0bC",
        "a b c d",
        "a\xa0b \x1c c d e",
        "ha " * 70_000 + "and so on",
    ],
    ids=lambda text: repr(text[:12]),
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(
        text.encode()
    ) % 2**64 == compute_reference_fingerprint(text)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).random((3, 50, 6)).cumsum(axis=2)
    feasible = [t for t in product(range(-1, 5), repeat=3) if sum(t) == 4 - 3 + 1]
    for index, actual in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(actual) == min(
            feasible, key=lambda t: costs[range(3), index, np.add(t, 1)].sum()
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(2).integers(2, size=(500, 64))
    bits[:, [17, 40, 63]] = bits[:, [3]]
    partitions = pigeonhole.group_correlated_bits(bits.T @ bits, 500, 3)
    assert sorted(sum(partitions, [])) == list(range(64))
    assert any({3, 17, 40, 63} <= set(members) for members in partitions)


def test_large_corpus_uses_wider_bit_partitions():
    assert [
        pigeonhole.partition_count(count, 4) for count in (0, 10**6, 10**10)
    ] == [3, 3, 2]


@pytest.mark.parametrize("distance, partitions", [(4, 3), (4, 2), (1, 3)])
def test_similarity_graph_components_match_brute_force(
    spark, monkeypatch, distance, partitions
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: partitions)
    monkeypatch.setattr(simhash, "BUCKET_SLICE", 16)
    rng = random.Random(3)
    fingerprints = [0, -1, *(rng.getrandbits(20) for _ in range(100))]
    while len(fingerprints) < 700:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            (rng.choice(fingerprints) ^ flip_mask ^ 2**63) % 2**64 - 2**63
        )
    fingerprints = {fingerprint: fingerprint for fingerprint in fingerprints}
    edges = collect_sorted_tuples(
        simhash.find_similarity_edges(
            make_df(spark, "fingerprint long", zip(fingerprints)), distance
        )
    )
    assert find_connected_components(fingerprints, edges) == compute_reference_groups(
        fingerprints, distance
    )


def test_probes_are_not_broadcast_for_small_fingerprint_table(spark, monkeypatch):
    original_materialize = simhash.materialize
    plans = []

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    fingerprints_df = original_materialize(
        spark.range(500).selectExpr("xxhash64(id DIV 2) ^ (id % 2) AS fingerprint")
    )
    monkeypatch.setattr(simhash, "materialize", capture_plan)
    assert simhash.find_similarity_edges(fingerprints_df, 4).count() == 250
    assert re.findall(r"(\w+Join) \[bucket#.*, Inner", *plans) == ["SortMergeJoin"]


def test_salting_splits_hot_key_into_small_groups(spark):
    skewed_df = spark.range(3_000).selectExpr("if(id < 2000, -1, id) AS key", "id")
    groups = [
        members
        for _, members in collect_sorted_tuples(
            collect_salted_groups(skewed_df, "key", "id", 100)
        )
    ]
    assert sorted(sum(groups, [])) == list(range(3_000)) and max(map(len, groups)) < 150


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark, without_broadcasts):
    long_text = make_prose(5_000, 1)
    second_text = make_prose(50, 2)
    third_text = make_prose(50, 3)
    rows = [
        (1, None),
        (2, " "),
        (3, long_text),
        (4, long_text.upper().lower() + " more"),
        (None, long_text),
    ]
    rows += [
        (5, second_text),
        (5, second_text),
        (5, long_text),
        (None, third_text),
        (None, third_text),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, third_text),
        (1, None),
        (3, long_text),
        (5, second_text),
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_tuples(simhash.find_near_duplicate_groups(documents(spark, [])))
        == []
    )


def test_corpus_groups_match_brute_force(spark, sample):
    rows = table_rows(sample, "documents")
    fingerprints = {
        row["doc_id"]: compute_reference_fingerprint(row["text"]) for row in rows
    }
    expected = {
        key: (f"{fingerprints[key]:016x}", group_id)
        for key, group_id in compute_reference_groups(fingerprints).items()
    }
    assert collect_by_key(queries.simhash_groups(spark, str(sample))) == expected
