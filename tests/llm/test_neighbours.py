"""Test nearest neighbour search against brute-force exact distances."""

import numpy as np
import pytest

from pledgebook.llm import queries
from pledgebook.llm.kdtree import KdTree, chi_square_quantile
from pledgebook.llm.neighbours import SearchConfig, find_nearest_neighbours
from tests.llm.corpus import table_rows, add_conflicting_columns
from tests.support import make_df, collect_sorted_tuples


def embeddings(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def check_and_compute_recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range
) -> float:
    """Validate result ordering and scores, and return recall@10."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        ranks, ids, scores = zip(*(row[1:] for row in results if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and sorted(zip(scores, ids)) == list(
            zip(scores, ids)
        )
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize(
    "chance, degrees, value", [(0.95, 1, 3.8415), (0.99, 12, 26.217)]
)
def test_chi_square_quantile_matches_reference_values(chance, degrees, value):
    assert chi_square_quantile(chance, degrees) == pytest.approx(value, abs=1e-3)


@pytest.mark.parametrize("count", [1, 65, 3_000])
def test_kdtree_yields_each_point_once_in_distance_order(count):
    points = np.random.default_rng(count).integers(6, size=(count, 4)).astype(float)
    indices, distances = map(
        np.concatenate, zip(*KdTree(points).nearest_first(np.full(4, 0.3)))
    )
    assert sorted(indices) == list(range(count)) and (np.diff(distances) >= 0).all()
    assert distances == pytest.approx(((points[indices] - 0.3) ** 2).sum(axis=1))


def test_recall_across_cells_shards_and_blocks_with_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2_400, 24)) + 3 * rng.integers(2, size=(2_400, 1))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    config = SearchConfig(shard_rows=200, block_queries=25, sample_rows=500)
    results = collect_sorted_tuples(
        find_nearest_neighbours(df, df.filter("vec_id % 40 = 0"), search=config)
    )
    assert check_and_compute_recall(results, vectors, range(0, 2_400, 40)) >= 0.95
    assert [row[2] for row in results if row[0] == 0] == list(range(3, 33, 3))


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
    ]
    rows = [
        *[(0, [1.0, 0.0])] * 2,
        (3, [1.0, 2.0]),
        (2, [3.0]),
        (2, [9.0]),
        (None, [1.0]),
    ]
    df = embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    results = find_nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"))
    assert collect_sorted_tuples(results) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0)]
    assert collect_sorted_tuples(find_nearest_neighbours(df.limit(0), df)) == []


def test_recall_on_sample_corpus(spark, sample):
    embeddings_by_id = {
        row["vec_id"]: row["embedding"] for row in table_rows(sample, "embeddings")
    }
    vectors = np.array(
        [embeddings_by_id[vec_id] for vec_id in range(len(embeddings_by_id))]
    )
    results = queries.nearest_embeddings(spark, str(sample))
    assert [dtype for _, dtype in results.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        check_and_compute_recall(
            collect_sorted_tuples(results), vectors, range(0, len(vectors), 100)
        )
        >= 0.9
    )
