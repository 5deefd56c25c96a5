"""A kd-tree with incremental nearest-neighbour search, and the SRS early termination test."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 64


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile (inverse CDF) for ``probability``, using bisection."""

    def cdf(value: float) -> float:
        shape, half = degrees_of_freedom / 2, value / 2
        terms = range(int(half + 10 * math.sqrt(half)) + 30)
        log_terms = (
            (shape + n) * math.log(half) - half - math.lgamma(shape + n + 1)
            for n in terms
        )
        return sum(map(math.exp, log_terms))

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def squared_box_distances(
    point: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the squared distance from a point to each axis-aligned bounding box."""
    return squared_norms(np.maximum(np.maximum(lows - point, point - highs), 0))


@dataclass(frozen=True)
class Splits:
    """The splitting planes of a complete kd-tree, where node i has children 2i and 2i + 1."""

    depth: int
    axes: np.ndarray
    values: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> Splits:
        """Split each node at the median of its highest-variance axis."""
        axes = np.zeros(2**depth, int)
        values = np.zeros(2**depth)
        points_by_node = {1: points}
        for node in range(1, 2**depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                values[node] = np.median(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] > values[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(depth, axes, values)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        nodes = np.ones(len(points), int)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.values[nodes])
        return nodes - 2**self.depth

    def boxes(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds of the leaves, which partition the whole space."""
        num_leaves = 2**self.depth
        highs = np.full((2 * num_leaves, dimensions), np.inf)
        lows = -highs
        for node in range(1, num_leaves):
            children = slice(2 * node, 2 * node + 2)
            axis = self.axes[node]
            lows[children], highs[children] = lows[node], highs[node]
            highs[2 * node, axis] = lows[2 * node + 1, axis] = self.values[node]
        return lows[num_leaves:], highs[num_leaves:]


class KdTree:
    """A spatial index with a minimum bounding box for each leaf."""

    def __init__(self, points: np.ndarray):
        leaves = Splits.fit(
            points, (len(points) // LEAF_POINTS).bit_length()
        ).leaves_of(points)
        order = np.argsort(leaves, kind="stable")
        starts = np.flatnonzero(np.diff(leaves[order], prepend=-1))
        self._points = points
        self._members = np.split(order, starts[1:])
        self._lows = np.minimum.reduceat(points[order], starts)
        self._highs = np.maximum.reduceat(points[order], starts)

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all points nearest first, in growing batches of indices and squared distances.

        Leaves are visited lazily in best-first order. A point is yielded once no unvisited leaf
        can contain a closer one.
        """
        lower_bounds = squared_box_distances(point, self._lows, self._highs)
        leaf_order = np.argsort(lower_bounds)
        pending, distances = np.empty(0, int), np.empty(0)
        num_visited, batch_size = 0, LEAF_POINTS
        while num_visited < len(leaf_order):
            leaves, num_visited = (
                leaf_order[num_visited : 4 * num_visited + 2],
                4 * num_visited + 2,
            )
            new_indices = np.concatenate([self._members[leaf] for leaf in leaves])
            pending = np.append(pending, new_indices)
            distances = np.append(
                distances, squared_norms(self._points[new_indices] - point)
            )
            is_ready = distances <= (
                lower_bounds[leaf_order[num_visited]]
                if num_visited < len(leaf_order)
                else np.inf
            )
            ready = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            while len(ready):
                yield pending[ready[:batch_size]], distances[ready[:batch_size]]
                ready = ready[batch_size:]
                batch_size = min(2 * batch_size, 16 * LEAF_POINTS)
            pending = pending[~is_ready]
            distances = distances[~is_ready]
