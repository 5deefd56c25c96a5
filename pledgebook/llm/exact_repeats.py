"""Exact detection of the repeats that seed chaining misses.

A seed links only to the first document containing it, which may overlap too little to be a source.
So every ``min_words`` window is also traced to its own first occurrence, without a row per window.

A window's *core* is its minimum k-mer hash, and consecutive windows with the same core form a
*span*. A span that occurs in full in an earlier document is resolved with one row. Identical
windows in different spans have the same core, so spans are exploded into windows only when their
core has several distinct spans, and only for the first document containing each. A passage with a
million copies is therefore exploded once.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.chaining import MatchConfig, Passage, sliding_window_reduce
from pledgebook.llm.tasks import (
    Batches,
    sizes_to_bounds,
    select_id_and_text,
    rebatch_by_size,
    map_batches,
    spread,
)
from pledgebook.llm.words import TokenizedTexts, hash_ngrams, mix64
from pledgebook.sources.scratch import materialize, scratch_path, scratch_scope

_SPAN_SCHEMA = "core long, digest long, doc_id long, place int, windows int"
_REPEAT_COLUMNS = ["place", "windows", "digest", "source_id", "source_place"]


class _Spans(NamedTuple):
    """Parallel arrays of each span's text index, word offset in the batch, window count and core."""

    text: np.ndarray
    at: np.ndarray
    windows: np.ndarray
    core: np.ndarray


def find_exact_repeats(docs_df: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return ``repeats`` per ``doc_id``, covering every window that also occurs under a smaller id.

    ``docs_df`` must have a non-null long ``doc_id`` and a binary ``text``. It is joined on id with
    all its columns, so a caller that does the same reuses the shuffle of the texts.
    """
    spans_df = _find_shared_spans(docs_df, matching)
    unresolved_df = spans_df.filter("varies AND (source_id < doc_id) IS NOT TRUE")
    positions_df = unresolved_df.groupBy("doc_id").agg(
        F.collect_set("place").alias("places")
    )
    unresolved_docs_df = docs_df.join(positions_df, "doc_id")
    windows_df = map_batches(
        unresolved_docs_df, partial(_emit_window_spans, matching), _SPAN_SCHEMA
    )
    matches_df = spans_df.drop("varies").unionByName(_with_first_occurrence(windows_df))
    repeats_by_doc = matches_df.filter("source_id < doc_id").groupBy("doc_id")
    return repeats_by_doc.agg(
        F.collect_set(F.struct(*_REPEAT_COLUMNS)).alias("repeats")
    )


def find_missed_passages(
    hashes: np.ndarray,
    is_kept: np.ndarray,
    repeats: pa.StructArray,
    matching: MatchConfig,
) -> list[Passage]:
    """Return passages covering the exact repeats of a text that still contain a kept word.

    Each repeat is verified against the word hashes, as it may come from another row with that id.
    """
    starts, windows, digests, source_ids, source_starts = (
        c.to_numpy() for c in repeats.flatten()
    )
    ends = starts + windows + matching.min_words - 1
    kept_prefix_sum = sizes_to_bounds(is_kept)
    missed = np.flatnonzero(ends <= len(hashes))
    missed = missed[kept_prefix_sum[ends[missed]] > kept_prefix_sum[starts[missed]]]
    if not len(missed):
        return []
    missed = missed[
        _hash_spans(hashes, starts[missed], windows[missed], matching)
        == digests[missed]
    ]

    passages: list[Passage] = []
    columns = (
        column[missed].tolist() for column in (starts, ends, source_ids, source_starts)
    )
    for start, end, source_id, source_start in sorted(zip(*columns)):
        shift = source_start - start
        last = passages[-1] if passages else None
        if last and end <= last.end:
            continue
        is_collinear = last and (last.source_id, last.source_end - last.end) == (
            source_id,
            shift,
        )
        if is_collinear and start <= last.end:
            start = passages.pop().start
        elif len(passages) > 1 and start <= passages[-2].end:
            passages.pop()
        passages.append(Passage(start, end, source_id, start + shift, end + shift, 1.0))
    return passages


def _find_shared_spans(docs_df: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return spans whose core is in several documents; ``varies`` flags cores with several digests."""
    spark = docs_df.sparkSession
    path = scratch_path(spark, "stretches")
    with scratch_scope(spark):
        emit_spans = partial(_emit_spans, matching)
        spans_df = materialize(
            map_batches(select_id_and_text(docs_df), emit_spans, _SPAN_SCHEMA)
        )
        cores_df = spans_df.groupBy("core").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
            (F.min("digest") < F.max("digest")).alias("varies"),
        )
        shared_df = spans_df.join(
            materialize(cores_df.filter("is_shared").drop("is_shared")), "core"
        )
        result_df = _with_first_occurrence(materialize(shared_df))
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def _with_first_occurrence(spans_df: DataFrame) -> DataFrame:
    """Add ``source_id`` and ``source_place``, which are null for spans unique to one document."""
    # Grouping by a struct forces a separate shuffle for the join. Without it, adaptive query
    # execution cannot split the skewed partition of a frequent span.
    occurrences_df = spans_df.groupBy(F.struct("digest", "core").alias("key")).agg(
        F.min("doc_id").alias("source_id"),
        F.min_by("place", "doc_id").alias("source_place"),
        F.max("doc_id").alias("last_id"),
    )
    shared_df = occurrences_df.filter("source_id < last_id").select(
        "key.*", "source_id", "source_place"
    )
    return spans_df.join(shared_df, ["digest", "core"], "left")


def _emit_spans(matching: MatchConfig, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        words = TokenizedTexts.of(batch["text"])
        hashes = words.hashes()
        yield _to_record_batch(
            batch, words, hashes, _split_into_spans(words, hashes, matching), matching
        )


def _emit_window_spans(matching: MatchConfig, batches: Batches) -> Batches:
    """Explode the spans that start at ``places`` into single-window spans."""
    for batch in rebatch_by_size(batches, "text"):
        words = TokenizedTexts.of(batch["text"])
        hashes = words.hashes()
        text_idx, offsets, windows, cores = _split_into_spans(words, hashes, matching)
        row_idx, _ = spread(batch["places"].value_lengths().to_numpy())
        is_requested = np.isin(
            offsets, words.word_bounds[row_idx] + batch["places"].flatten().to_numpy()
        )
        span_idx, step = spread(windows * is_requested)
        window_spans = _Spans(
            text_idx[span_idx],
            offsets[span_idx] + step,
            np.ones_like(span_idx),
            cores[span_idx],
        )
        yield _to_record_batch(batch, words, hashes, window_spans, matching)


def _split_into_spans(
    words: TokenizedTexts, hashes: np.ndarray, matching: MatchConfig
) -> _Spans:
    kmers = hash_ngrams(hashes, matching.seed_words)
    cores = sliding_window_reduce(
        np.minimum, kmers, matching.min_words - matching.seed_words + 1
    )
    text_idx, positions = spread(np.maximum(words.counts - matching.min_words + 1, 0))
    offsets = words.word_bounds[text_idx] + positions
    starts = np.flatnonzero((positions == 0) | (cores[offsets] != cores[offsets - 1]))
    return _Spans(
        text_idx[starts],
        offsets[starts],
        np.diff(starts, append=len(offsets)),
        cores[offsets[starts]],
    )


def _hash_spans(
    hashes: np.ndarray, offsets: np.ndarray, windows: np.ndarray, matching: MatchConfig
) -> np.ndarray:
    """Return a digest of all the words in each span."""
    span_idx, step = spread(windows)
    window_hashes = hash_ngrams(hashes, matching.min_words)[
        offsets[span_idx] + step
    ] + step.astype(np.uint64)
    return np.add.reduceat(mix64(window_hashes), sizes_to_bounds(windows)[:-1]).view(
        np.int64
    )


def _to_record_batch(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    hashes: np.ndarray,
    spans: _Spans,
    matching: MatchConfig,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "core": spans.core.view(np.int64),
            "digest": _hash_spans(hashes, spans.at, spans.windows, matching),
            "doc_id": batch["doc_id"].take(spans.text),
            "place": (spans.at - words.word_bounds[spans.text]).astype(np.int32),
            "windows": spans.windows.astype(np.int32),
        }
    )
