"""Apply BPE merges in rank order using segment trees over the ranks of adjacent pairs."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

import numpy as np

# Sentinel rank for pairs with no merge rule. UNRANKED * MAX_ROW_WIDTH still fits in 32 bits.
UNRANKED = 2**24
MAX_ROW_WIDTH = 64

_NO_MERGE = sys.maxsize


def merge_symbols(
    symbols: list[int], ranks: Mapping[tuple[int, int], int], merged_ids: Sequence[int]
) -> list[int]:
    """Repeatedly merge the leftmost lowest-rank pair until no mergeable pair remains.

    Leaf i of a segment tree stores ``rank * n + i`` for the pair starting at symbol i. Internal
    nodes store minima, so the root identifies the next merge. Each merge updates three leaves, so
    a word of n symbols takes O(n log n). ``merged_ids`` maps each rank to its merged symbol.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    # The trailing -1 is the "no symbol" sentinel for both ends of the word.
    symbols = [*symbols, -1]
    prev_pos = list(range(-1, n))
    next_pos = list(range(1, n + 1))
    tree = [_NO_MERGE] * (2 * n)
    for pos, rank in enumerate(map(ranks.get, pairwise(symbols))):
        if rank is not None:
            tree[n + pos] = rank * n + pos
    for node in range(n - 1, 0, -1):
        left_min = tree[2 * node]
        right_min = tree[2 * node + 1]
        tree[node] = left_min if left_min < right_min else right_min

    while tree[1] != _NO_MERGE:
        rank, left = divmod(tree[1], n)
        right = next_pos[left]
        symbols[left], symbols[right] = merged_ids[rank], -1
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pos in (right, left, prev_pos[left]) if left else (right, left):
            rank = ranks.get((symbols[pos], symbols[next_pos[pos]]))
            min_key = _NO_MERGE if rank is None else rank * n + pos
            node = n + pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                if tree[node ^ 1] < min_key:
                    min_key = tree[node ^ 1]
                node >>= 1
    return [symbol for symbol in symbols if symbol >= 0]


def merge_rows(
    words: np.ndarray,
    lookup_ranks: Callable[[np.ndarray, np.ndarray], np.ndarray],
    merged_ids: np.ndarray,
) -> np.ndarray:
    """Apply a vectorized :func:`merge_symbols` to a batch of short words, with one tree per word.

    ``words`` has one word per row, padded with -1 to a power-of-two width. All trees are updated
    in lockstep. In the result, -1 also marks symbols removed by a merge.
    """
    num_words, width = words.shape
    # All arrays use the same row stride as the trees, so they can share one base index.
    symbols = np.pad(words, ((0, 0), (0, width)), constant_values=-1)
    trees = np.empty((num_words, 2 * width), np.int32)
    initial_ranks = lookup_ranks(words.ravel(), symbols[:, 1 : width + 1].ravel())
    trees[:, width:] = initial_ranks.reshape(num_words, width) * width + np.arange(
        width
    )
    for node in range(width - 1, 0, -1):
        trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
    positions = np.tile(np.arange(2 * width, dtype=np.int16), num_words)
    prev_pos = np.maximum(positions - 1, 0)
    next_pos = positions + 1
    symbols, trees = symbols.ravel(), trees.ravel()

    def update_leaves(
        base: np.ndarray, pos: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        node = pos + width
        min_key = (ranks * width + pos).astype(np.int32)
        for _ in range(width.bit_length()):
            index = base + node
            trees[index] = min_key
            np.minimum(min_key, trees[index ^ 1], out=min_key)
            node >>= 1

    base = np.arange(num_words) * 2 * width
    while len(base := base[trees[base + 1] < UNRANKED * width]):
        ranks, left = np.divmod(trees[base + 1].astype(int), width)
        right = next_pos[base + left].astype(int)
        predecessor = prev_pos[base + left].astype(int)
        successor = next_pos[base + right]
        symbols[base + left], symbols[base + right] = merged_ids[ranks], -1
        next_pos[base + left], prev_pos[base + successor] = successor, left
        update_leaves(base, right, UNRANKED)
        for pos in (left, predecessor):
            update_leaves(
                base,
                pos,
                lookup_ranks(symbols[base + pos], symbols[base + next_pos[base + pos]]),
            )
    return symbols.reshape(num_words, -1)[:, :width]
