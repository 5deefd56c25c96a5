"""Vectorized word tokenization and hashing. Words are byte sequences split on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pledgebook.llm.tasks import sizes_to_bounds, get_binary_buffers, spread

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram of ``ngram_size`` consecutive words."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:count].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + count]
    return ngram_hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts in flat arrays. Word i is ``data[starts[i]:ends[i]]``. Text t
    starts at byte ``text_bounds[t]`` and word ``word_bounds[t]``, and ends at the next bound.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        data, text_bounds = get_binary_buffers(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.word_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.astype(np.uint64) * _HASH_MULTIPLIER

        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_idx, chunk_idx = spread(extra_chunk_counts)
        offsets = 8 * (chunk_idx + 1)
        chunk_sizes = np.minimum(lengths[long_words][word_idx] - offsets, 8)
        chunks = (
            uint64_view[self.starts[long_words][word_idx] + offsets]
            & _LOW_BYTE_MASKS[chunk_sizes]
        )
        chunks = mix64(chunks + offsets.astype(np.uint64) * _HASH_MULTIPLIER)
        hashes[long_words] += np.add.reduceat(
            chunks, sizes_to_bounds(extra_chunk_counts)[:-1]
        )
        return mix64(hashes)
