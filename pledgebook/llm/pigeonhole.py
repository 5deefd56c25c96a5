"""Hamming search over 64-bit codes using the general pigeonhole principle (Qin et al., ICDE 2018).

Split the bits into m partitions and give each a threshold of at least -1, so that the thresholds
sum to ``distance - m + 1``. Two codes within ``distance`` bits are then within the threshold in
at least one partition. This holds for any such allocation, so each code uses its cheapest one.
Inaccurate cost estimates affect only performance, never correctness.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from math import comb

import numpy as np

BITS = 64
# Maximum width of a partition segment. An exact histogram is kept for each segment.
SEGMENT_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 16


def to_bit_matrix(codes: np.ndarray) -> np.ndarray:
    """Unpack 64-bit codes into a matrix with one row per code and bit i in column i."""
    return np.unpackbits(codes.view(np.uint8), bitorder="little").reshape(-1, BITS)


def bits_to_int(bits: np.ndarray, positions: Sequence[int]) -> np.ndarray:
    """Pack the selected columns of a bit matrix into one integer per row."""
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def partition_count(num_codes: int, distance: int) -> int:
    """Choose two or three partitions to minimise the estimated probe and verification cost."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        budgets = map(len, np.array_split(range(distance + 1), num_partitions))
        num_probes = sum(
            comb(width, flips) for budget in budgets for flips in range(budget)
        )
        return num_probes * (PROBE_COST + num_codes / 2**width)

    return min((3, 2), key=estimate_cost)


def group_correlated_bits(
    pair_counts: np.ndarray, num_codes: int, num_partitions: int
) -> list[list[int]]:
    """Split the bit positions into ``num_partitions`` groups of correlated bits.

    ``pair_counts[i, j]`` is the number of codes with both bits i and j set. Concentrating skew in a
    few partitions keeps the others selective and lets threshold allocation avoid the skewed ones.
    """
    joint_probs = pair_counts / max(num_codes, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    scale = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    affinity = np.abs(
        np.divide(covariance, scale, out=np.ones_like(scale), where=scale > 0)
    )

    unused, partitions = list(range(BITS)), []
    for width in map(len, np.array_split(range(BITS), num_partitions)):
        group: list[int] = []
        while len(group) < width:
            group.append(
                unused.pop(
                    affinity[np.ix_(unused, group or unused)].sum(axis=1).argmax()
                )
            )
        partitions.append(group)
    return partitions


def split_into_segments(
    partitions: Sequence[Sequence[int]],
) -> list[tuple[int, np.ndarray]]:
    """Split the partitions into segments, returned as ``(partition index, bit positions)``."""
    return [
        (index, segment)
        for index, positions in enumerate(partitions)
        for segment in np.array_split(positions, -(-len(positions) // SEGMENT_BITS))
    ]


def compute_distance_distribution(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return an array where ``[v, d]`` is the fraction of codes whose segment is d bits from v."""
    distribution = np.zeros((len(histogram), distance + 1))
    distribution[:, 0] = histogram / max(histogram.sum(), 1)
    for bit in range(SEGMENT_BITS):
        distribution[:, 1:] += distribution[np.arange(len(histogram)) ^ (1 << bit), :-1]
    return distribution


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds, indexed ``[partition, code]``.

    ``costs[partition, code, t + 1]`` is the cost of threshold t. Counting each threshold as t + 1
    units, dynamic programming allocates exactly ``distance + 1`` units across a code's partitions.
    """
    num_partitions, num_codes, levels = costs.shape
    min_costs, allocations = costs[0], np.empty(costs.shape, int)
    allocations[0] = np.arange(levels)
    for partition in range(1, num_partitions):
        split_costs = [
            min_costs[:, units::-1] + costs[partition, :, : units + 1]
            for units in range(levels)
        ]
        allocations[partition] = np.column_stack(
            [cost.argmin(axis=1) for cost in split_costs]
        )
        min_costs = np.column_stack([cost.min(axis=1) for cost in split_costs])

    thresholds = np.empty((num_partitions, num_codes), int)
    budget = np.full(num_codes, levels - 1)
    for partition in reversed(range(num_partitions)):
        units = allocations[partition, np.arange(num_codes), budget]
        thresholds[partition], budget = units - 1, budget - units
    return thresholds


@cache
def _flip_masks(width: int, flips: int) -> np.ndarray:
    bit_combinations = combinations(range(width), flips)
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and each segment's :func:`compute_distance_distribution` over all codes."""

    distance: int
    codes: int
    partitions: list[list[int]]
    shares: list[np.ndarray]

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return the bucket keys, indexed ``[partition, code]``."""
        bits = to_bit_matrix(codes)
        indexed_parts = enumerate(self.partitions)
        return np.stack(
            [index << 56 | bits_to_int(bits, part) for index, part in indexed_parts]
        )

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Return ``[partition, code]`` thresholds. Cost estimates assume independent segments."""
        bits = to_bit_matrix(codes)
        levels = self.distance + 1
        counts = np.zeros((len(self.partitions), len(codes), levels))
        counts[:, :, 0] = self.codes
        for (index, segment), distribution in zip(
            split_into_segments(self.partitions), self.shares
        ):
            probs = distribution[bits_to_int(bits, segment)]
            prev = counts[index].copy()
            for flips in range(levels):
                counts[index, :, flips] = (
                    prev[:, flips::-1] * probs[:, : flips + 1]
                ).sum(axis=1)
        probes = [
            [[comb(len(part), flips) for flips in range(levels)]]
            for part in self.partitions
        ]
        costs = np.cumsum(counts + PROBE_COST * np.array(probes), axis=2)
        return allocate_thresholds(np.pad(costs, ((0, 0), (0, 0), (1, 0))))

    def probes(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of bucket keys to probe and their query codes."""
        plans = zip(self.partitions, self.buckets(codes), self.thresholds(codes))
        for positions, buckets, thresholds in plans:
            for flips in range(thresholds.max(initial=-1) + 1):
                masks = _flip_masks(len(positions), flips)
                active = thresholds >= flips
                yield (buckets[active, None] ^ masks).ravel(), np.repeat(
                    codes[active], len(masks)
                )
