"""Vectorized byte-level BPE: pre-tokenize a batch of texts and encode each distinct word once."""

from __future__ import annotations

import json
import re
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from pledgebook.errors import ConfigError
from pledgebook.llm.merge_trees import (
    UNRANKED,
    MAX_ROW_WIDTH,
    merge_rows,
    merge_symbols,
)
from pledgebook.llm.tasks import to_binary_array, sizes_to_bounds, get_binary_buffers

# Contraction suffixes that byte-level BPE splits off together with the apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _DIGIT, _OTHER, _SPACE = range(4)
_SYMBOL_BATCH_SIZE = 2**16


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the BPE alphabet to bytes. Visible Latin-1 maps to itself; the rest start at U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped = sorted(set(range(0x100)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + offset): byte for offset, byte in enumerate(remapped)
    }


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported))
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and _build_char_to_byte_map().keys() <= model["vocab"].keys()
    )
    if not is_supported:
        raise ConfigError("only plain byte-level BPE tokenizers are supported")
    for token in spec.get("added_tokens", []):
        if any(map(token.get, ("single_word", "lstrip", "rstrip"))):
            raise ConfigError(
                f"added token {token['content']!r} depends on what surrounds it"
            )


@cache
def _classify_char(character: str) -> int:
    """Classify a character with ``tokenizers``, whose Unicode tables may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, sample in ((_LETTER, "a"), (_DIGIT, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(sample + character)) == 1:
            return char_class
    return _SPACE


def _classify_bytes(padded: np.ndarray) -> np.ndarray:
    """Return the class of the character that each UTF-8 byte belongs to."""
    table = bytes(
        _classify_char(chr(byte)) if byte < 0x80 else _OTHER for byte in range(0x100)
    )
    classes = np.frombuffer(bytearray(padded).translate(table), np.uint8)
    lead_indices = np.flatnonzero(padded >= 0xC0)
    sizes = (
        2 + (padded[lead_indices] >= 0xE0).astype(int) + (padded[lead_indices] >= 0xF0)
    )
    byte_windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    inverse, distinct = pd.factorize(
        byte_windows[lead_indices] & ((1 << 8 * sizes) - 1)
    )
    characters = (
        code.to_bytes(4, "little").decode(errors="replace")
        for code in distinct.tolist()
    )
    lead_classes = np.array([_classify_char(text[0]) for text in characters], np.uint8)[
        inverse
    ]
    for offset in range(4):
        classes[lead_indices[sizes > offset] + offset] = lead_classes[sizes > offset]
    return classes


def _find_word_starts(data: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a BPE word, given a mask of text boundaries.

    A word is a contraction, a run of one character class with an optional leading space, or
    whitespace. A whitespace run followed by more text is split before its last character.
    """
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    is_boundary = np.concatenate([is_boundary, [True] * 3])
    classes = _classify_bytes(padded)
    is_start = is_boundary.copy()
    is_start[1:] |= (classes[1:] != classes[:-1]) & (padded[:-1] != 0x20)

    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:]
    )
    for _ in range(2):
        last_spaces -= padded[last_spaces] & 0xC0 == 0x80
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero((padded == 0x27) & is_start)
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[
                (padded[matches + offset] == byte) & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start[: len(data) + 1]


class BytePairCodec:
    """Byte-level BPE encoder and decoder built from the contents of a ``tokenizer.json`` file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _check_supported(spec)
        vocabulary = spec["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self._ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self._pairs = pd.Index(
            [left << 32 | right for left, right in self._ranks], dtype=np.int64
        )
        self._pair_ranks = np.array([*self._ranks.values(), UNRANKED])
        self._products = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        alphabet = sorted(char_to_byte, key=char_to_byte.get)
        self._symbols = np.array([vocabulary[char] for char in alphabet], np.int32)

        added_tokens = {
            token["content"]: token["id"] for token in spec.get("added_tokens", [])
        }
        self._added = {
            token.encode(): token_id for token, token_id in added_tokens.items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )

        tokens = vocabulary | added_tokens
        id_to_bytes = [b""] * (max(tokens.values()) + 2)
        for token, token_id in tokens.items():
            in_alphabet = char_to_byte.keys() >= set(token)
            id_to_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if in_alphabet else token.encode()
            )
        self._spellings = pa.array(id_to_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning a flat array of token IDs and each text's offsets in it."""
        data, text_bounds = get_binary_buffers(texts)
        added_spans = [
            match.span()
            for start, end in pairwise(text_bounds.tolist())
            for match in self._added_pattern.finditer(data, start, end)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = is_boundary[np.array(added_spans, int)] = True
        is_start = _find_word_starts(data, is_boundary)
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        starts = np.flatnonzero(is_start)

        words = to_binary_array(data, starts).dictionary_encode()
        packed, word_bounds = get_binary_buffers(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            packed.view("<i4"),
            word_bounds[np.searchsorted(starts, text_bounds)] // 4,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs. Unknown IDs are skipped; invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, token_bounds = get_binary_buffers(self._spellings.take(ids))
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = to_binary_array(data, token_bounds[sizes_to_bounds(lengths)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as packed token IDs. Short words are merged in batches by width."""
        data, bounds = get_binary_buffers(words)
        lengths = np.diff(bounds)
        widths = 2 ** np.ceil(np.log2(np.maximum(lengths, 2))).astype(int)
        is_added = pc.is_in(words, pa.array(self._added.keys(), pa.binary()))
        widths[(widths > MAX_ROW_WIDTH) | is_added.to_numpy(zero_copy_only=False)] = 0

        unbatched_words = words.filter(widths == 0).to_pylist()
        encoded = [pa.array(map(self._encode_alone, unbatched_words), pa.binary())]
        for width in np.unique(widths[widths > 0]).tolist():
            bucket = np.flatnonzero(widths == width)
            offsets = np.arange(width)
            for batch in np.array_split(
                bucket, -(-len(bucket) * width // _SYMBOL_BATCH_SIZE)
            ):
                rows = self._symbols[
                    data.take(bounds[batch, None] + offsets, mode="clip")
                ]
                rows[offsets >= lengths[batch, None]] = -1
                rows = merge_rows(rows, self._rank_of, self._products)
                encoded.append(
                    to_binary_array(
                        rows[rows >= 0], sizes_to_bounds((rows >= 0).sum(axis=1))
                    )
                )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(widths, kind="stable"))
        )

    def _encode_alone(self, word: bytes) -> bytes:
        if word in self._added:
            return self._added[word].to_bytes(4, "little")
        symbols = self._symbols[np.frombuffer(word, np.uint8)].tolist()
        return np.array(
            merge_symbols(symbols, self._ranks, self._products.data), "<i4"
        ).tobytes()

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]
