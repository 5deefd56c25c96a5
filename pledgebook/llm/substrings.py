"""Remove passages that are exact or near duplicates of text in an earlier document.

Each seed is joined only to its first occurrence, so a passage shared by a million documents yields
a million anchors rather than all pairs. Anchors are chained per document. Each chain fetches an
excerpt of its source as word hashes and is aligned in the task that holds its own document. An
exact-match check then catches passages whose seeds all point to documents with only a partial copy.

This first pass finds most duplicates cheaply. The remaining text is then searched with dense seeds,
so that some seeds survive edits; see :mod:`pledgebook.llm.fuzzy_repeats`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_digest

from pledgebook.llm.chaining import (
    MatchConfig,
    Passage,
    align_chain,
    find_seeds,
    find_candidate_chains,
)
from pledgebook.llm.exact_repeats import find_exact_repeats, find_missed_passages
from pledgebook.llm.families import (
    FAMILY_EXCERPT_SCHEMA,
    assign_family_slices,
    sources_in_families,
)
from pledgebook.llm.fuzzy_repeats import (
    dense_alignments,
    find_leads,
    collect_forks_by_document,
    sketch,
)
from pledgebook.llm.probes import FORKS_FIELD, PROBES_FIELD, choose_probes
from pledgebook.llm.tables import collect_salted_groups
from pledgebook.llm.tasks import (
    Batches,
    select_id_and_text,
    rebatch_by_size,
    map_batches,
    map_to_rows,
    rebatch_by_key,
)
from pledgebook.llm.words import TokenizedTexts
from pledgebook.sources.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    short_lived_shuffles,
)

# Approximate number of chains served by each read of a source document's text.
CHAINS_PER_SLICE = 256
# 32-bit hashes are sufficient for pairwise word comparisons.
_SHORT_HASH_DTYPE = "<u4"

_SEED_SCHEMA = "seed long, doc_id long, place int, is_first boolean"
_CHAIN_SCHEMA = "doc_id long, source_id long, anchors binary"
_EXCERPT_SCHEMA = f"{_CHAIN_SCHEMA}, excerpt_start long, excerpt binary"
_PASSAGES_FIELD = (
    "passages array<struct<start_word: long, end_word: long,"
    " source_id: long, source_start_word: long, source_end_word: long, identity: double>>"
)
_FIRST_PASS_SCHEMA = f"doc_id long, digest binary, {_PASSAGES_FIELD}, sketch binary, {FORKS_FIELD}, {PROBES_FIELD}"
_SOURCE_EXCERPT_SCHEMA = (
    "doc_id long, source_id long, excerpt_start long, excerpt binary"
)
_CLEANED_SCHEMA = f"text binary, removed_words long, {_PASSAGES_FIELD}"


def remove_repeated_passages(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, cleaned ``text``, ``removed_words`` and removed ``passages``.

    A passage is removed if it aligns with a document that has a smaller id, so the first occurrence
    is kept. Word offsets are zero-based and end-exclusive, and passages may overlap but never nest.
    Texts are searched in full. The text around a removed passage is joined with a space, or with a
    newline if one bordered the passage. A full copy of an earlier document becomes empty. Every
    exact duplicate of at least ``min_words`` words is found. A fuzzy match extends from its first
    to its last run of unchanged words.

    Null, empty and short texts are unchanged. Rows that share an id are never matched against each
    other and are cleaned independently. Rows with a null id are unchanged and never used as a
    source. Other columns are dropped.
    """
    cleaned = _clean_documents(documents.select("doc_id", "text"), matching)
    return cleaned.select("rest.doc_id", "text", "removed_words", "passages")


def deduplicate_passages(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove duplicate passages, preserving all columns and dropping rows emptied as a result."""
    cleaned = _clean_documents(documents, matching).filter(
        "removed_words = 0 OR text <> ''"
    )
    columns = (
        (F.col("text") if name.lower() == "text" else F.col("rest")[name]).alias(name)
        for name in documents.columns
    )
    return cleaned.select(*columns)


def find_chains(documents: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return each chain's ``doc_id``, ``source_id`` and ``anchors`` (32-bit position pairs)."""
    spark = documents.sparkSession
    docs_with_id = select_id_and_text(documents).filter("doc_id IS NOT NULL")
    path = scratch_path(spark, "chains")
    with scratch_scope(spark):
        seeds = materialize(
            map_batches(docs_with_id, partial(_emit_seeds, matching), _SEED_SCHEMA)
        )
        first_occurrences = seeds.filter("is_first").groupBy("seed")
        seed_sources = first_occurrences.agg(
            F.min("doc_id").alias("source_id"),
            F.min_by("place", "doc_id").alias("source_place"),
            F.max("doc_id").alias("last_id"),
        )
        # Materialize this side so adaptive query execution can split skewed seeds in the join.
        shared_seeds = materialize(
            seed_sources.filter("source_id < last_id").drop("last_id")
        )
        columns = ["doc_id", "place", "source_id", "source_place"]
        anchors = (
            seeds.join(shared_seeds, "seed")
            .filter("source_id < doc_id")
            .select(*columns)
        )
        by_document = anchors.repartition("doc_id").sortWithinPartitions(*columns)
        map_to_rows(
            by_document, partial(_emit_chains, matching), _CHAIN_SCHEMA
        ).write.parquet(path)
    return spark.read.schema(_CHAIN_SCHEMA).parquet(path)


def _clean_documents(documents: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return a ``rest`` struct of all columns except text, then the ``_CLEANED_SCHEMA`` columns."""
    docs = documents.select(F.struct("*").alias("row")).select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        F.col("row.text").cast("string").cast("binary").alias("text"),
        F.col("row").dropFields("text").alias("rest"),
    )
    # All joins in a pass use the same rows and columns, so the texts are shuffled once per pass.
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    with short_lived_shuffles(documents.sparkSession):
        first_pass = _run_first_pass(docs_with_id.drop("rest"), matching)
        candidates = materialize(find_leads(first_pass, matching))
    pairs = candidates.filter("family IS NULL")
    requests = pairs.select(
        "source_id", F.struct("doc_id", "start", "end").alias("request")
    )
    first_pass_matches = (
        first_pass.filter("size(passages) > 0")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("digest", "passages")).alias("settled"))
    )
    family_docs = docs_with_id.join(assign_family_slices(candidates), "doc_id").join(
        first_pass_matches, "doc_id", "left"
    )
    family_excerpts = map_to_rows(
        family_docs, _emit_family_excerpts, FAMILY_EXCERPT_SCHEMA
    )
    by_cell = family_excerpts.repartition("cell").sortWithinPartitions(
        "cell", "asks", "doc_id"
    )
    sources_by_doc = (
        map_to_rows(
            _join_requests(docs_with_id, requests),
            _emit_source_excerpts,
            _SOURCE_EXCERPT_SCHEMA,
        )
        .union(
            map_to_rows(
                by_cell, partial(sources_in_families, matching), _SOURCE_EXCERPT_SCHEMA
            )
        )
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.struct("source_id", "excerpt_start", "excerpt")).alias(
                "sources"
            )
        )
    )
    schema = StructType([docs.schema["rest"], *StructType.fromDDL(_CLEANED_SCHEMA)])
    clean_func = partial(
        _clean_batches, matching, to_arrow_type(schema["passages"].dataType)
    )
    enriched = docs_with_id.join(sources_by_doc, "doc_id", "left").join(
        first_pass_matches, "doc_id", "left"
    )
    cleaned = map_batches(enriched, clean_func, schema)
    docs_without_id = docs.filter("doc_id IS NULL").select(
        "rest", "text", F.lit(0), F.array()
    )
    return cleaned.union(docs_without_id).withColumn(
        "text", F.col("text").cast("string")
    )


def _run_first_pass(documents: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return each row's minimizer and exact matches, plus the inputs for the fuzzy search."""
    spark = documents.sparkSession
    path = scratch_path(spark, "searched")
    with scratch_scope(spark):
        forks = collect_forks_by_document(documents, matching)
        chains = find_chains(documents, matching)
        requests = chains.select(
            "source_id", F.struct("doc_id", "anchors").alias("request")
        )
        chain = F.struct("source_id", "anchors", "excerpt_start", "excerpt")
        chains_by_doc = (
            map_to_rows(
                _join_requests(documents, requests),
                partial(_emit_chain_excerpts, matching),
                _EXCERPT_SCHEMA,
            )
            .groupBy("doc_id")
            .agg(F.collect_list(chain).alias("chains"))
        )
        enriched = documents
        for lookup_df in (
            chains_by_doc,
            find_exact_repeats(documents, matching),
            forks,
        ):
            enriched = enriched.join(lookup_df, "doc_id", "left")
        search_func = partial(
            _search_batches,
            matching,
            to_arrow_schema(StructType.fromDDL(_FIRST_PASS_SCHEMA)),
        )
        map_batches(enriched, search_func, _FIRST_PASS_SCHEMA).write.parquet(path)
    return spark.read.schema(_FIRST_PASS_SCHEMA).parquet(path)


def _join_requests(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each source document to salted groups of its ``request`` values, as ``members``."""
    request_groups = collect_salted_groups(
        requests, "source_id", "request", CHAINS_PER_SLICE
    )
    return documents.join(
        request_groups.withColumnRenamed("source_id", "doc_id"), "doc_id"
    )


def _emit_seeds(matching: MatchConfig, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        text_indices, positions, seeds = find_seeds(
            TokenizedTexts.of(batch["text"]), matching
        )
        is_first = np.zeros(len(seeds), bool)
        is_first[np.unique(seeds + text_indices, return_index=True)[1]] = True
        columns = [
            seeds,
            batch["doc_id"].take(text_indices),
            positions.astype(np.int32),
            is_first,
        ]
        yield pa.record_batch(columns, names=["seed", "doc_id", "place", "is_first"])


def _emit_chains(matching: MatchConfig, batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_key(batches, "doc_id"):
        ids, starts = np.unique(batch["doc_id"].to_numpy(), return_index=True)
        columns = [column.to_numpy().tolist() for column in batch.columns[1:]]
        for doc_id, (start, end) in zip(ids.tolist(), pairwise([*starts, len(batch)])):
            anchors = (column[start:end] for column in columns)
            for source_id, chain in find_candidate_chains(*anchors, matching):
                yield doc_id, source_id, np.array(chain, "<i4").tobytes()


def _emit_chain_excerpts(matching: MatchConfig, batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_size(batches, "text"):
        hashes_per_text = _hash_words_per_text(TokenizedTexts.of(batch["text"]))
        for source_id, hashes, chains in zip(
            batch["doc_id"].to_pylist(), hashes_per_text, batch["members"]
        ):
            for chain in chains.as_py():
                positions = np.frombuffer(chain["anchors"], "<i4")[1::2]
                start = max(int(positions[0]) - matching.margin, 0)
                excerpt = hashes[
                    start : positions[-1] + matching.seed_words + matching.margin
                ]
                excerpt_bytes = excerpt.astype(_SHORT_HASH_DTYPE).tobytes()
                yield chain["doc_id"], source_id, chain["anchors"], start, excerpt_bytes


def _search_batches(
    matching: MatchConfig, types: pa.Schema, batches: Batches
) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        batch = batch.filter(batch["text"].is_valid())
        rows = []
        if not len(batch):
            continue
        words = TokenizedTexts.of(batch["text"])
        keep_masks = []
        hashes_per_text = _hash_words_per_text(words)
        for hashes, chains, repeats in zip(
            hashes_per_text, batch["chains"], batch["repeats"]
        ):
            aligned = (
                _align_chains(hashes, chains.as_py(), matching)
                if chains.is_valid
                else []
            )
            passages, keep_mask = _drop_nested_passages(aligned, len(hashes))
            if repeats.is_valid and keep_mask.any():
                missed = find_missed_passages(
                    hashes, keep_mask, repeats.values, matching
                )
                passages, keep_mask = _drop_nested_passages(
                    passages + missed, len(hashes)
                )
            rows.append((xxh3_64_digest(hashes), passages, sketch(hashes, matching)))
            keep_masks.append(keep_mask)
        probe_columns = choose_probes(
            batch["forks"],
            np.concatenate(hashes_per_text),
            words.word_bounds,
            np.concatenate(keep_masks),
            matching,
        )
        yield pa.record_batch(
            [batch["doc_id"], *zip(*rows), *probe_columns], schema=types
        )


def _emit_source_excerpts(batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_size(batches, "text"):
        hashes_per_text = _hash_words_per_text(TokenizedTexts.of(batch["text"]))
        for source_id, hashes, requests in zip(
            batch["doc_id"].to_pylist(), hashes_per_text, batch["members"]
        ):
            for request in requests.as_py():
                excerpt_bytes = (
                    hashes[request["start"] : request["end"]]
                    .astype(_SHORT_HASH_DTYPE)
                    .tobytes()
                )
                yield request["doc_id"], source_id, request["start"], excerpt_bytes


def _emit_family_excerpts(batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_size(batches, "text"):
        ids = batch["doc_id"].to_pylist()
        hashes_per_text = _hash_words_per_text(TokenizedTexts.of(batch["text"]))
        for doc_id, hashes, assignments, first_pass_matches in zip(
            ids, hashes_per_text, batch["seats"], batch["settled"]
        ):
            words = hashes.astype(_SHORT_HASH_DTYPE)
            mask_bytes = _get_first_pass_result(hashes, first_pass_matches)[1].tobytes()
            for cell, is_query, start, end in (
                assignment.values() for assignment in assignments.as_py()
            ):
                yield cell, is_query, doc_id, start, words[start:end].tobytes(), (
                    mask_bytes if is_query else None
                )


def _clean_batches(
    matching: MatchConfig, passages_type: pa.DataType, batches: Batches
) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        has_match_data = pc.or_(
            batch["settled"].is_valid(), batch["sources"].is_valid()
        )
        is_candidate = pc.and_(has_match_data, batch["text"].is_valid())
        candidates = batch.filter(is_candidate)
        words = TokenizedTexts.of(candidates["text"])
        texts = []
        removed_counts = np.zeros(len(batch), int)
        passages = [[]] * len(batch)
        row_indices = np.flatnonzero(is_candidate)
        candidate_rows = zip(
            row_indices,
            _hash_words_per_text(words),
            candidates["settled"],
            candidates["sources"],
        )
        for text_index, (row_index, hashes, first_pass_matches, sources) in enumerate(
            candidate_rows
        ):
            passages[row_index], keep_mask = _get_first_pass_result(
                hashes, first_pass_matches
            )
            if sources.is_valid:
                fuzzy_matches = _align_with_dense_anchors(
                    hashes, keep_mask, sources.as_py(), matching
                )
                passages[row_index], keep_mask = _drop_nested_passages(
                    [*passages[row_index], *fuzzy_matches], len(hashes)
                )
            removed_counts[row_index] = len(keep_mask) - keep_mask.sum()
            texts.append(_rebuild_text(words, text_index, keep_mask))
        yield pa.record_batch(
            {
                "rest": batch["rest"],
                "text": pc.replace_with_mask(
                    batch["text"], is_candidate, pa.array(texts, pa.binary())
                ),
                "removed_words": removed_counts,
                "passages": pa.array(passages, passages_type),
            }
        )


def _get_first_pass_result(
    hashes: np.ndarray, first_pass_matches: pa.ListScalar
) -> tuple[list[Passage], np.ndarray]:
    """Look up a row's first-pass passages and keep mask by digest, since ids may not be unique."""
    by_digest = {
        entry["digest"]: entry["passages"] for entry in first_pass_matches.as_py() or []
    }
    passages = (
        Passage(*entry.values()) for entry in by_digest.get(xxh3_64_digest(hashes), [])
    )
    return _drop_nested_passages(passages, len(hashes))


def _hash_words_per_text(words: TokenizedTexts) -> list[np.ndarray]:
    hashes = words.hashes()
    return [hashes[start:end] for start, end in pairwise(words.word_bounds)]


def _align_chains(
    hashes: np.ndarray, chains: list[dict], matching: MatchConfig
) -> Iterator[Passage]:
    words = hashes.astype(_SHORT_HASH_DTYPE).tolist()
    for chain in chains:
        offset = chain["excerpt_start"]
        anchors = (
            np.frombuffer(chain["anchors"], "<i4").reshape(-1, 2) - [0, offset]
        ).tolist()
        excerpt = np.frombuffer(chain["excerpt"], _SHORT_HASH_DTYPE).tolist()
        for alignment in align_chain(words, excerpt, anchors, matching):
            source_span = (
                chain["source_id"],
                alignment.source_start + offset,
                alignment.source_end + offset,
            )
            yield Passage(
                alignment.start, alignment.end, *source_span, alignment.identity
            )


def _align_with_dense_anchors(
    hashes: np.ndarray,
    keep_mask: np.ndarray,
    sources: list[dict],
    matching: MatchConfig,
) -> Iterator[Passage]:
    """Yield passages that remove at least one additional word, earliest source first."""
    words = hashes.astype(_SHORT_HASH_DTYPE)
    keep_mask = keep_mask.copy()
    for source_id, offset, excerpt_bytes in sorted(
        tuple(source.values()) for source in sources
    ):
        if not keep_mask.any():
            return
        for alignment in dense_alignments(
            words, np.frombuffer(excerpt_bytes, _SHORT_HASH_DTYPE), keep_mask, matching
        ):
            if keep_mask[alignment.start : alignment.end].any():
                keep_mask[alignment.start : alignment.end] = False
                source_span = (
                    source_id,
                    alignment.source_start + offset,
                    alignment.source_end + offset,
                )
                yield Passage(
                    alignment.start, alignment.end, *source_span, alignment.identity
                )


def _drop_nested_passages(
    passages: Iterable[Passage], n_words: int
) -> tuple[list[Passage], np.ndarray]:
    """Return the outermost passages in order, and a mask of the words they do not cover."""
    outermost, keep_mask = [], np.ones(n_words, bool)
    for passage in sorted(passages, key=lambda p: (p.start, -p.end, p)):
        if keep_mask[passage.end - 1]:
            outermost.append(passage)
            keep_mask[passage.start : passage.end] = False
    return outermost, keep_mask


def _rebuild_text(
    words: TokenizedTexts, text_index: int, keep_mask: np.ndarray
) -> bytes:
    """Rebuild a text from the words in ``keep_mask``, preserving whitespace within kept spans."""
    text_start, text_end = words.text_bounds[text_index : text_index + 2]
    text = words.data[text_start:text_end].tobytes()
    if keep_mask.all():
        return text
    word_slice = slice(*words.word_bounds[text_index : text_index + 2])
    starts = words.starts[word_slice] - text_start
    ends = words.ends[word_slice] - text_start
    starts[0], ends[-1] = 0, len(text)
    parts, trailing_whitespace = [], b""
    span_bounds = np.flatnonzero(np.diff(keep_mask, prepend=False, append=False))
    for start_word, end_word in span_bounds.reshape(-1, 2):
        if parts:
            adjacent_whitespace = (
                trailing_whitespace + text[ends[start_word - 1] : starts[start_word]]
            )
            parts.append(b"\n" if b"\n" in adjacent_whitespace else b" ")
        parts.append(text[starts[start_word] : ends[end_word - 1]])
        trailing_whitespace = (
            text[ends[end_word - 1] : starts[end_word]]
            if end_word < len(starts)
            else b""
        )
    return b"".join(parts)
