"""Approximate nearest neighbours using Gaussian random projections (SRS: Sun et al., VLDB 2014).

A squared projected distance equals the true squared distance times a chi-square variable. Once it
exceeds a chi-square quantile times the current k-th smallest true squared distance, a closer point
is unlikely to remain and the search terminates early.

The top levels of the kd-tree are fitted on a sample and partition all rows into cells. Large cells
are split into shards, and each task builds the rest of the tree for one shard. A query first
searches one shard of its home cell, then only the cells that the termination test cannot prune.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgebook.llm.kdtree import (
    KdTree,
    Splits,
    squared_box_distances,
    chi_square_quantile,
    squared_norms,
)
from pledgebook.llm.tables import create_literal_df
from pledgebook.llm.tasks import ship_library, spread
from pledgebook.sources.scratch import materialize

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for search accuracy and task size."""

    projections: int = 12
    # Each true neighbour is found with at least this probability.
    confidence: float = 0.98
    # Sample size for fitting the cell boundaries. All rows are still indexed.
    sample_rows: int = 32_768
    shard_rows: int = 8192
    block_queries: int = 32_768
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's ``k`` nearest vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``score`` is the
    exact Euclidean distance, ties are broken by the smaller id, and a query never matches its own
    id. If there are fewer than ``k`` candidates, all are returned. Rows with a null id are
    excluded, as are vectors that are null, empty, all zero or contain a null or non-finite value.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest distance.
    """
    spark = vectors.sparkSession
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    (num_vectors, vector_dim), (num_queries, query_dim) = (
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (vectors, queries)
    )
    if not num_vectors or not num_queries:
        return _top_k_per_query(create_literal_df(spark, [], _NEIGHBOUR_SCHEMA), k)

    ship_library(spark)
    shape = max(vector_dim, query_dim), search.projections
    projection = np.random.default_rng(search.seed).standard_normal(shape)
    factor = chi_square_quantile(search.confidence, search.projections)
    splits = _fit_kdtree_splits(vectors, num_vectors, projection, search)
    cell_bounds = splits.boxes(search.projections)

    @F.arrow_udf("long")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            splits.leaves_of(_to_matrix(embeddings, projection) @ projection)
        )

    @F.arrow_udf("array<long>")
    def find_candidate_cells(embeddings: pa.Array, radii: pa.Array) -> pa.Array:
        points = _to_matrix(embeddings, projection) @ projection
        candidate_cells = (
            np.flatnonzero(
                squared_box_distances(point, *cell_bounds)
                <= _squared_search_radius(point, radius, factor)
            )
            for point, radius in zip(points, radii.to_numpy())
        )
        return pa.array(candidate_cells, pa.list_(pa.int64()))

    vectors_with_cell = materialize(
        vectors.withColumn("cell", assign_cell("embedding"))
    )
    # Safe to collect: there is one row per cell, and the sample size bounds the number of cells.
    shard_counts = vectors_with_cell.groupBy("cell").agg(
        F.ceil(F.count("*") / search.shard_rows).alias("shards")
    )
    shard_counts = F.broadcast(
        create_literal_df(spark, shard_counts.collect(), "cell long, shards long")
    )
    shard = F.pmod(F.xxhash64("vec_id"), F.coalesce("shards", F.lit(1)))
    num_blocks = -(-num_queries // search.block_queries)
    index = vectors_with_cell.join(shard_counts, "cell").select(
        *vectors_with_cell.columns,
        shard.alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("block"),
    )

    def probe_shards(probes: DataFrame) -> DataFrame:
        group_keys = ["cell", "shard", "block"]
        search_fn = partial(_search_shard, projection, factor, k)
        grouped_probes = probes.select(
            *group_keys, "vec_id", "embedding", "radius"
        ).groupBy(*group_keys)
        return (
            index.groupBy(*group_keys)
            .cogroup(grouped_probes)
            .applyInArrow(lambda a, b: search_fn(a, b), _NEIGHBOUR_SCHEMA)
        )

    initial_probes = materialize(
        queries.withColumn("cell", assign_cell("embedding"))
        .join(shard_counts, "cell", "left")
        .withColumns({"shard": shard, "block": F.pmod(F.hash("vec_id"), num_blocks)})
        .drop("shards")
    )
    initial_neighbours = materialize(
        _top_k_per_query(
            probe_shards(initial_probes.withColumn("radius", F.lit(np.inf))), k
        )
    )
    radii = initial_neighbours.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score"
    )
    remaining_probes = (
        initial_probes.withColumnsRenamed({"cell": "home_cell", "shard": "home_shard"})
        .join(radii, "vec_id", "left")
        .withColumn("radius", F.coalesce("score", F.lit(np.inf)))
        .withColumn("cell", F.explode(find_candidate_cells("embedding", "radius")))
        .join(shard_counts, "cell")
        .withColumn("shard", F.explode(F.expr("sequence(0L, shards - 1)")))
        .filter("cell <> home_cell OR shard <> home_shard")
    )
    return _top_k_per_query(
        initial_neighbours.drop("rank").unionByName(probe_shards(remaining_probes)), k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < np.inf))
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct neighbours per query. Spark first applies the limit per task."""
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _to_matrix(
    embeddings: pa.Array | pa.ChunkedArray, projection: np.ndarray
) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded to the projection's input dimension."""
    matrix = np.zeros((len(embeddings), len(projection)))
    matrix[spread(np.asarray(pc.list_value_length(embeddings)))] = pc.list_flatten(
        embeddings
    )
    return matrix


def _fit_kdtree_splits(
    vectors: DataFrame, num_vectors: int, projection: np.ndarray, search: SearchConfig
) -> Splits:
    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return pa.array(list(_to_matrix(embeddings, projection) @ projection))

    is_sampled = (
        F.pmod(F.xxhash64("vec_id", F.lit(search.seed)), F.lit(num_vectors))
        < search.sample_rows
    )
    sample = (
        vectors.filter(is_sampled)
        .select(project("embedding"))
        .take(2 * search.sample_rows)
    )
    points = np.array([row[0] for row in sample]).reshape(-1, search.projections)
    target_splits = min((num_vectors - 1) // search.shard_rows, len(points) // 16)
    return Splits.fit(points, target_splits.bit_length())


def _squared_search_radius(point: np.ndarray, radius: float, factor: float) -> float:
    """Return the squared projected distance that ends the search, plus a rounding tolerance."""
    return factor * radius**2 + 1e-20 * (point @ point)


def _search_shard(
    projection: np.ndarray, factor: float, k: int, shard: pa.Table, visitors: pa.Table
) -> pa.Table:
    """For each query in ``visitors``, return the shard's top ``k`` neighbours within its radius."""
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(shard) and len(visitors):
        # Sort so that results are deterministic across task retries.
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["embedding"], projection)
        tree = KdTree(vectors @ projection)
        queries = _to_matrix(visitors["embedding"], projection)
        probes = zip(
            visitors["vec_id"].to_numpy(), queries, visitors["radius"].to_numpy()
        )
        for query_id, query, radius in probes:
            point = query @ projection
            top_ids = np.empty(0, int)
            scores = np.empty(0)
            for rows, projected_sq_distances in tree.nearest_first(point):
                rows = rows[
                    projected_sq_distances
                    <= _squared_search_radius(point, radius, factor)
                ]
                rows = rows[ids[rows] != query_id]
                distances = np.sqrt(squared_norms(vectors[rows] - query))
                if (within_radius := distances <= radius).any():
                    top_ids = np.append(top_ids, ids[rows[within_radius]])
                    top_ids, scores = _select_top_k(
                        top_ids, np.append(scores, distances[within_radius]), k
                    )
                    radius = scores[-1] if len(top_ids) == k else radius
                if projected_sq_distances[-1] > _squared_search_radius(
                    point, radius, factor
                ):
                    break
            results.append((np.full(len(top_ids), query_id), top_ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], scores[order]
