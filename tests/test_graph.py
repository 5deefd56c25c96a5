"""Tests for graph traversal, connected components and fuzzy matching against brute force."""

import random
from collections import Counter

import pytest

from pledgebook.operators import joins
from pledgebook.operators.chains import count_by_chain_length
from pledgebook.operators.graph import connected_components, walk_to_roots
from pledgebook.operators.similarity import find_nearest_names
from tests.support import collect_by_key, make_df


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)


def make_parent_graph(depth: int) -> dict[int, int | None]:
    """Build a parent map with a ``depth``-node chain, a star, a missing parent and three cycles."""
    chain = list(range(100, 100 + depth))
    random.Random(depth).shuffle(chain)
    return {
        **dict(zip(chain, [-1, *chain])),
        **dict.fromkeys(range(20, 60), 10),
        **{10: None, 11: 999_999, 1: 1, 2: 3, 3: 2, 4: 3, 5: 4},
        **{node: 60 + (node - 59) % 30 for node in range(60, 90)},
    }


def trace_lineage(node: int, parents: dict, max_length: int) -> list[int]:
    lineage = [node]
    while len(lineage) < max_length and parents[lineage[-1]] in parents:
        lineage.append(parents[lineage[-1]])
    return lineage


@pytest.mark.parametrize("depth", [1, 16, 17, 18, 300])
def test_traversal_finds_roots_and_detects_cycles(spark, depth, either_join):
    parents = make_parent_graph(depth)
    rows = [(node, parents[node], node, None if node % 7 else node) for node in parents]
    nodes_df = make_df(
        spark, "node bigint, parent bigint, root bigint, mark bigint", rows
    )
    result_df = walk_to_roots(nodes_df, ["root", "mark"])
    expected = {}
    for node in parents:
        lineage = trace_lineage(node, parents, len(parents) + 1)
        marks = [None, *(member for member in lineage if member % 7 == 0)]
        has_cycle = len(lineage) > len(parents)
        expected[node] = (
            (None, None, None) if has_cycle else (len(lineage), lineage[-1], marks[-1])
        )
    assert collect_by_key(result_df, "node", "length", "root", "mark") == expected


@pytest.mark.parametrize("cap", [1, 7, 10])
def test_capped_chain_length_counts_revisited_nodes(spark, cap):
    parents = make_parent_graph(12)
    contracts_df = make_df(
        spark,
        "contract_id bigint, id_prev_contract bigint, contract_state bigint",
        [(*edge, 0) for edge in parents.items()],
    )
    lineages = [trace_lineage(node, parents, cap) for node in parents]
    saturated_count = sum(
        len(lineage) == cap and parents[lineage[-1]] is not None for lineage in lineages
    )
    expected = {
        length: (count, saturated_count if length == cap else 0)
        for length, count in Counter(map(len, lineages)).items()
    }
    result_df = count_by_chain_length(contracts_df, cap)
    assert (
        collect_by_key(result_df, "chain_length", "contracts", "saturated") == expected
    )


def test_connected_components_on_path_star_and_random_graphs(spark, either_join):
    rng = random.Random(2)
    path = rng.sample(range(1_000, 1_150), 150)
    edges = [
        *zip(path, path[1:]),
        *[(900, leaf) for leaf in range(500, 600)],
        *[(rng.randrange(300), rng.randrange(300)) for _ in range(160)],
        (2_000, 2_000),
        (2_001, None),
    ]
    component_by_node: dict[int, set[int]] = {}
    for a, b in edges:
        if b is not None and a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    result_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert collect_by_key(result_df, "node", "component") == {
        node: min(x) for node, x in component_by_node.items()
    }


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_nearest_names_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)

    def make_random_strings(count):
        return {
            "".join(rng.choices("abя🚗 ", k=rng.randint(1, 10))) for _ in range(count)
        }

    texts = make_random_strings(500)
    names = make_random_strings(60)
    expected = {}
    for text in texts:
        nearest = min((edit_distance(text, name), name) for name in names)
        expected[text] = nearest if nearest[0] <= max_edits else (None, None)
    result_df = find_nearest_names(
        make_df(spark, "text string", zip(texts)),
        make_df(spark, "name string", zip(names)),
        max_edits,
    )
    assert collect_by_key(result_df, "text", "distance", "name") == expected
