"""Split texts into passages and extract a language-agnostic feature vector for each."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from pledgebook.llm.tasks import sizes_to_bounds, spread
from pledgebook.llm.words import TokenizedTexts, hash_ngrams, mix64

PASSAGE_WORDS = 64
MAX_WORD_LENGTH = 14
WORD_BUCKETS = 64

# Each group is one byte class. Every punctuation mark has its own; unlisted bytes share class 0.
_BYTE_GROUPS = [
    *(
        group.encode()
        for group in (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    ),
    *(mark.encode() for mark in " \n" + string.punctuation),
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0x100)),
]
_BYTE_CLASSES = len(_BYTE_GROUPS) + 1
_CLASS_OF_BYTE = bytes(
    next(
        (class_id for class_id, group in enumerate(_BYTE_GROUPS, 1) if byte in group), 0
    )
    for byte in range(0x100)
)
NUM_FEATURES = _BYTE_CLASSES + MAX_WORD_LENGTH + WORD_BUCKETS + 4


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets for each text.

    Each text is fully covered by evenly sized passages of at most :data:`PASSAGE_WORDS` words. A
    text with no words yields one passage. Features are the square roots of these fractions: the
    frequencies of byte classes, word lengths and word hash buckets, the rates of unigrams and
    bigrams repeated within the passage and of 5-grams repeated within the text, and the passage
    length relative to the maximum.
    """
    words = TokenizedTexts.of(texts)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_ids, passage_index = spread(passage_counts)
    first_word = (
        words.word_bounds[text_ids]
        + passage_index * words.counts[text_ids] // passage_counts[text_ids]
    )
    first_byte = words.text_bounds[text_ids]
    first_byte[passage_index > 0] = words.starts[first_word[passage_index > 0]]
    word_counts = np.diff(first_word, append=len(words.starts))
    byte_counts = np.diff(first_byte, append=len(words.data))

    def compute_frequencies(
        categories: np.ndarray, num_categories: int, sizes: np.ndarray
    ) -> np.ndarray:
        bin_indices = np.repeat(np.arange(len(sizes)) * num_categories, sizes)
        bin_indices += categories
        counts = np.bincount(bin_indices, minlength=len(sizes) * num_categories)
        return counts.reshape(-1, num_categories) / np.maximum(sizes, 1)[:, None]

    def compute_repetition_rate(n: int, group_ids: np.ndarray) -> np.ndarray:
        word_groups = np.repeat(group_ids, word_counts)
        starts = np.flatnonzero(
            word_groups[: max(len(word_groups) - n + 1, 0)] == word_groups[n - 1 :]
        )
        keys = hash_ngrams(hashes, n)[starts] + mix64(
            word_groups[starts].astype(np.uint64)
        )
        key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.zeros(len(word_groups), bool)
        is_repeated[starts] = np.bincount(key_ids)[key_ids] > 1
        return compute_frequencies(is_repeated, 2, word_counts)[:, 1]

    hashes = words.hashes()
    passage_ids = np.arange(len(text_ids))
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(_CLASS_OF_BYTE), np.uint8
    )
    features = [
        compute_frequencies(byte_classes, _BYTE_CLASSES, byte_counts),
        compute_frequencies(
            np.minimum(words.ends - words.starts, MAX_WORD_LENGTH) - 1,
            MAX_WORD_LENGTH,
            word_counts,
        ),
        compute_frequencies(
            (hashes % WORD_BUCKETS).astype(int), WORD_BUCKETS, word_counts
        ),
        compute_repetition_rate(1, passage_ids),
        compute_repetition_rate(2, passage_ids),
        compute_repetition_rate(5, text_ids),
        word_counts / PASSAGE_WORDS,
    ]
    return np.sqrt(np.column_stack(features), dtype=np.float32), sizes_to_bounds(
        passage_counts
    )
