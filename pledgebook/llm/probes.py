"""Select a small set of low-frequency forks that covers every repeat of a text's kept words.

A *span* is a contiguous run of kept words. A repeat that extends from removed text into a span has
a fork near that boundary. A repeat entirely within a span requires many repeated k-mers close
together. Common phrases are too sparse for that, so they are not looked up, regardless of how many
texts contain them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pledgebook.llm.chaining import MatchConfig
from pledgebook.llm.forks import is_mid_loop
from pledgebook.llm.tasks import to_list_array, spread
from pledgebook.llm.words import hash_ngrams, mix64

FORKS_FIELD = "forks array<struct<place: int, seed: long>>"
# Each probe covers one span, which extends `behind` words before its seed and `ahead` words after.
PROBES_FIELD = "probes array<struct<place: int, seed: long, holders: long, behind: int, ahead: int>>"


def choose_probes(
    forks: pa.ListArray,
    hashes: np.ndarray,
    offsets: np.ndarray,
    is_kept: np.ndarray,
    config: MatchConfig,
) -> tuple[pa.Array, pa.Array]:
    """Build the ``FORKS_FIELD`` and ``PROBES_FIELD`` arrays for a batch of texts.

    The texts' words are concatenated and delimited by ``offsets``. Every alignment that overlaps a
    span contains a probe for that span.
    """
    k = config.intact_words
    gap = config.unseeded_words
    ngrams = hash_ngrams(hashes, k)
    valid_forks, positions = _filter_matching_forks(forks, ngrams, offsets, k)
    frequencies, is_repeat, continues = (
        valid_forks.field(name).to_numpy(zero_copy_only=False)
        for name in ("holders", "is_repeat", "goes_on")
    )
    loop_positions = np.flatnonzero(is_mid_loop(ngrams, offsets, k))

    def has_loop(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return loop_positions.searchsorted(first) < loop_positions.searchsorted(
            last, "right"
        )

    continues = continues | has_loop(positions, positions + k)
    near_loop = has_loop(positions - k, positions + k)
    bounds = np.union1d(np.flatnonzero(np.diff(is_kept)) + 1, offsets)
    starts = bounds[:-1][is_kept[bounds[:-1]]]
    ends = bounds[1:][is_kept[bounds[:-1]]]
    text_idx = offsets.searchsorted(starts, "right") - 1
    follows_removal = starts > offsets[text_idx]
    precedes_removal = ends < offsets[text_idx + 1]
    # An alignment can cross a short span between two removed ranges even if the span has no fork.
    lookback = gap * (follows_removal & precedes_removal & (ends - starts <= gap))
    search_start, overlap_start, search_end = positions.searchsorted(
        [starts - lookback - k + 1, starts - k + 1, ends]
    )
    # If a loop extends beyond a span, the forks of its outermost repetition are in removed text.
    loop_start = overlap_start - k * has_loop(starts - k + 1, starts)
    loop_end = search_end + k * has_loop(ends - k, ends - 1)
    first_fork = np.maximum(
        np.minimum(search_start, loop_start), positions.searchsorted(offsets[text_idx])
    )
    span_idx, fork_offset = spread(
        np.minimum(loop_end, positions.searchsorted(offsets[text_idx + 1])) - first_fork
    )
    fork_idx = first_fork[span_idx] + fork_offset
    is_loop_fork = near_loop[fork_idx] & (fork_idx >= loop_start[span_idx])
    eligible = is_repeat[fork_idx] & (
        is_loop_fork
        | (fork_idx >= search_start[span_idx]) & (fork_idx < search_end[span_idx])
    )
    span_idx, fork_idx, is_loop_fork = (
        span_idx[eligible],
        fork_idx[eligible],
        is_loop_fork[eligible],
    )
    behind = positions[fork_idx] - starts[span_idx]
    ahead = ends[span_idx] - positions[fork_idx] - k
    behind[is_loop_fork] = np.maximum(behind[is_loop_fork], 1 - k)
    is_probe = follows_removal[span_idx] & (is_loop_fork | (behind < gap))
    is_probe |= precedes_removal[span_idx] & (is_loop_fork | (ahead < gap))

    pending = np.flatnonzero(~is_probe)
    max_frequency = 0
    while len(pending):
        pending = pending[
            _could_be_in_passage(
                fork_idx[pending], span_idx[pending], positions, continues, config
            )
        ]
        max_frequency = max(
            2 * max_frequency, frequencies[fork_idx[pending]].min(initial=2**60)
        )
        is_probe[pending] = frequencies[fork_idx[pending]] <= max_frequency
        pending = pending[~is_probe[pending]]

    fork_columns = {name: valid_forks.field(name) for name in ("place", "seed")}
    probe_columns = {
        name: column.take(fork_idx[is_probe]) for name, column in fork_columns.items()
    }
    probe_columns["holders"] = frequencies[fork_idx[is_probe]]
    probe_columns["behind"], probe_columns["ahead"] = np.int32(
        [behind[is_probe], ahead[is_probe]]
    )
    probe_offsets = text_idx[span_idx[is_probe]].searchsorted(np.arange(len(offsets)))
    return (
        to_list_array(
            pa.record_batch(fork_columns).to_struct_array(),
            positions.searchsorted(offsets),
        ),
        to_list_array(pa.record_batch(probe_columns).to_struct_array(), probe_offsets),
    )


def _filter_matching_forks(
    forks: pa.ListArray, ngrams: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[pa.StructArray, np.ndarray]:
    """Return sorted forks and batch word positions, excluding forks from other rows of an id."""
    flat_forks, (text_idx, _) = forks.flatten(), spread(
        forks.value_lengths().fill_null(0).to_numpy()
    )
    positions = offsets[text_idx] + flat_forks.field("place").to_numpy()
    valid_idx = np.flatnonzero(positions + k <= offsets[text_idx + 1])
    keys = flat_forks.field("seed").to_numpy().astype(np.uint32)
    valid_idx = valid_idx[
        keys[valid_idx] == mix64(ngrams[positions[valid_idx]]).astype(np.uint32)
    ]
    is_terminal = ~flat_forks.field("goes_on").to_numpy(zero_copy_only=False)
    valid_idx = valid_idx[np.argsort(2 * positions[valid_idx] + is_terminal[valid_idx])]
    valid_idx = valid_idx[np.diff(positions[valid_idx], prepend=-1) > 0]
    return flat_forks.take(valid_idx), positions[valid_idx]


def _could_be_in_passage(
    fork_idx: np.ndarray,
    span_idx: np.ndarray,
    positions: np.ndarray,
    continues: np.ndarray,
    config: MatchConfig,
) -> np.ndarray:
    """Flag the given forks that could be in a passage whose exact matches contain no other forks.

    A passage's match score must offset its edit penalties. In the best case, it scores one for each
    k-mer found in an earlier text and needs one edit for every k unmatched k-mers.
    """
    k = config.intact_words
    starts = positions[fork_idx]
    gaps = np.diff(starts) - 1
    is_contiguous = continues[fork_idx[:-1]] & (np.diff(fork_idx) == 1)
    penalties = np.clip(config.edit_cost + 1 - k, 0, 1) * np.ceil(gaps / k)
    gains = 1 + np.where(is_contiguous, gaps, -penalties)
    # Penalise span boundaries heavily enough that no passage can cross one.
    gains[np.diff(span_idx) > 0] = -(np.abs(gains).sum() + k + 1)
    scores = np.concatenate([[0], np.cumsum(gains)])
    # For each fork, find the earliest fork that could start a passage ending there.
    first = np.maximum.accumulate(-scores).searchsorted(-scores - k - 0.01)
    last = np.flatnonzero(starts + k - starts[first] >= config.min_words)
    opened, closed = (
        np.bincount(end, minlength=len(fork_idx) + 1) for end in (first[last], last + 1)
    )
    return np.cumsum(opened - closed)[:-1] > 0
