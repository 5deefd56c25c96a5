"""Graph traversal and connected components at any depth, in a logarithmic number of iterations.

Each iteration is materialized to a scratch table, which keeps query plans short and lets a job
survive executor loss. Joins use :func:`lookup_join` to handle skew, since many nodes may point
to the same node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.operators.frames import union_all
from pledgebook.operators.joins import lookup_join, can_broadcast
from pledgebook.sources.scratch import materialize

# A pointer jump against a broadcast table needs no shuffle, so one iteration can make several.
JUMPS_PER_BROADCAST = 3


def _build_path_lookup(
    next_paths: DataFrame, inherited_cols: Sequence[str]
) -> DataFrame:
    next_path = F.struct("parent", "length", *inherited_cols)
    return next_paths.select(F.col("node").alias("parent"), next_path.alias("ahead"))


def extend_paths(
    paths: DataFrame,
    next_paths: DataFrame,
    inherited_cols: Sequence[str] = (),
    num_jumps: int = 1,
) -> DataFrame:
    """Extend each path with the path in ``next_paths`` that starts at its ``parent``.

    A path starts at ``node``, covers ``length`` nodes and ends just before ``parent``. In the
    result, ``parent`` is null if it was null or referenced a missing node, and each inherited
    column holds the last non-null value along the path. Other columns are unchanged.
    """
    update_exprs = {
        "parent": "ahead.parent",
        "length": "length + coalesce(ahead.length, 0)",
        **{name: f"coalesce(ahead.{name}, {name})" for name in inherited_cols},
    }
    select_exprs = [
        f"{update_exprs.get(name, name)} AS {name}" for name in paths.columns
    ]
    path_lookup = _build_path_lookup(next_paths, inherited_cols)
    for _ in range(num_jumps):
        paths = lookup_join(paths, path_lookup, ["parent"], "node").selectExpr(
            *select_exprs
        )
    return paths


def _run_pointer_jumping(paths: DataFrame, inherited_cols: Sequence[str]) -> DataFrame:
    """Extend single-node paths until only those that reach a cycle still have a ``parent``.

    Each iteration of pointer jumping multiplies the distance covered, and only unfinished paths
    are extended in the next one.
    """
    is_finished = F.col("parent").isNull()
    finished: list[DataFrame] = []
    current, covered_length = materialize(paths), 1
    while True:
        all_paths = union_all([*finished, current])
        num_jumps = (
            JUMPS_PER_BROADCAST
            if can_broadcast(_build_path_lookup(all_paths, inherited_cols))
            else 1
        )
        finished.append(current.filter(is_finished))
        current = materialize(
            extend_paths(
                current.filter(~is_finished), all_paths, inherited_cols, num_jumps
            )
        )
        covered_length *= num_jumps + 1

        num_unfinished, max_finished_length = current.agg(
            F.count("parent"), F.max(F.when(is_finished, F.col("length")))
        ).first()
        # An acyclic path has ancestor paths of every shorter length. If no finished path is close
        # to the covered length, no longer one exists and all unfinished paths lead into cycles.
        if num_unfinished == 0 or (max_finished_length or 1) < covered_length - 1:
            return union_all([*finished, current])


def walk_to_roots(nodes: DataFrame, inherited_cols: Sequence[str]) -> DataFrame:
    """Follow ``parent`` from every ``node`` until it is null or references a missing node.

    The result replaces ``parent`` with the path ``length``, which counts the node and its
    ancestors. Each inherited column takes the non-null value closest to the root. If a path
    reaches a cycle, its ``length`` and inherited columns are null.

    Only non-leaf nodes are traversed iteratively. One final jump then resolves every node.
    """
    unit_paths = materialize(nodes.withColumn("length", F.lit(1)))
    parents = unit_paths.select(F.col("parent").alias("node")).distinct()
    internal_nodes = unit_paths.select(
        "node", "parent", "length", *inherited_cols
    ).join(parents, "node", "semi")
    full_paths = extend_paths(
        unit_paths, _run_pointer_jumping(internal_nodes, inherited_cols), inherited_cols
    )
    is_finished = F.col("parent").isNull()
    return full_paths.withColumns(
        {name: F.when(is_finished, F.col(name)) for name in ("length", *inherited_cols)}
    ).drop("parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    Edges are ``(a, b)`` rows, and self-loops are ignored. Each iteration links every node to its
    smallest neighbour, contracts the resulting trees to their roots and continues on the graph of
    roots. Any two iterations remove at least half of the nodes. Neighbours are only aggregated, so
    the adjacency list of a high-degree node is never collected.
    """
    root_mappings = []
    active_edges = _deduplicate_edges(edges)
    while not active_edges.isEmpty():
        endpoints = active_edges.select(F.explode(F.array("a", "b")).alias("node"), "b")
        parents = endpoints.groupBy("node").agg(
            F.nullif(F.min("b"), F.col("node")).alias("parent")
        )
        trees = _run_pointer_jumping(
            parents.selectExpr("*", "1 AS length", "node AS root"), ["root"]
        )
        roots = trees.select("node", "root")
        root_mappings.append(roots)
        active_edges = active_edges.withColumn("link", F.xxhash64("a", "b"))
        active_edges = _deduplicate_edges(
            _replace_with_roots(
                _replace_with_roots(active_edges, "a", roots, "link"),
                "b",
                roots,
                "link",
            )
        )

    components = (
        root_mappings.pop() if root_mappings else active_edges.toDF("node", "root")
    )
    for roots in reversed(root_mappings):
        components = materialize(_replace_with_roots(roots, "root", components, "node"))
    return components.withColumnRenamed("root", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop duplicate edges and self-loops, with the smaller node of each edge as ``b``."""
    normalized = edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    return materialize(normalized.filter("a <> b").distinct())


def _replace_with_roots(
    df: DataFrame, node_col: str, roots: DataFrame, salt_by: str
) -> DataFrame:
    """Replace nodes in ``node_col`` using a ``(node, root)`` mapping, keeping unmatched nodes."""
    joined = lookup_join(df, roots.toDF(node_col, "found"), [node_col], salt_by)
    return joined.withColumn(node_col, F.coalesce("found", node_col)).select(
        *df.columns
    )
