"""Document quality scoring using attention over passages.

The model is fitted on a bounded sample of labelled documents. Scoring is a single narrow
transformation that encodes every passage of every document and uses only the text as input.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.llm.attention import AttentionModel
from pledgebook.llm.passage_features import NUM_FEATURES, extract_passage_features
from pledgebook.llm.tables import sample_labelled_documents
from pledgebook.llm.tasks import (
    Batches,
    to_binary_array,
    rebatch_by_size,
    map_batches,
    iter_chunk_slices,
    ship_library,
    to_utf8_bytes,
)
from pledgebook.sources.scratch import materialize

THRESHOLD = 0.5


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 32 * 2**20,
) -> AttentionModel:
    """Train a ``quality`` model on at most ``max_examples`` whole documents, up to ``max_bytes``.

    The byte limit applies to the whole sample. Executors extract the feature vectors (half a
    kilobyte per passage), which are collected to the driver instead of the text. If there are no
    usable labels, the model scores every text 0.5.
    """

    def extract_features(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text"):
            features, offsets = extract_passage_features(batch["text"])
            passages = to_binary_array(features.ravel(), offsets * NUM_FEATURES)
            yield pa.record_batch({"label": batch["label"], "passages": passages})

    candidates = sample_labelled_documents(documents, labels, max_examples).select(
        "doc_id", "label", to_utf8_bytes("text")
    )
    sample = _limit_to_byte_budget(materialize(candidates), max_bytes)
    examples = sorted(
        map_batches(sample, extract_features, "label int, passages binary").collect()
    )
    bags = [
        np.frombuffer(row.passages, np.float32).reshape(-1, NUM_FEATURES)
        for row in examples
    ]
    return AttentionModel.train(
        bags, np.float32([row.label for row in examples]), NUM_FEATURES
    )


def score(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Return ``doc_id``, a quality ``score`` from 0 to 1 and attention details for each row.

    ``key_passage`` is the index of the first of the text's ``n_passages`` with the highest
    attention weight, and ``key_weight`` is that weight. Null text is treated as empty, which is a
    single passage with no words. Rows are scored independently, so duplicate rows and null ids need
    no special handling. Other columns are dropped.
    """
    prediction = _predict_quality(documents.sparkSession, model)
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_quality(
    documents: DataFrame, model: AttentionModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return documents.filter(
        _predict_quality(documents.sparkSession, model)["score"] >= threshold
    )


def _limit_to_byte_budget(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Greedily select rows of a bounded sample, in id hash order, that fit within ``max_bytes``."""
    sizes = sample.select(F.xxhash64("doc_id"), "doc_id", F.length("text")).collect()
    excluded_ids = []
    for _, doc_id, size in sorted(sizes):
        if size > max_bytes:
            excluded_ids.append(doc_id)
        else:
            max_bytes -= size
    return sample.filter(~F.col("doc_id").isin(excluded_ids))


def _predict_quality(spark: SparkSession, model: AttentionModel) -> Column:
    ship_library(spark)

    @F.arrow_udf("score double, n_passages long, key_passage long, key_weight double")
    def quality_udf(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        key_weights = np.empty(len(texts))
        n_passages = np.empty(len(texts), int)
        key_passages = np.empty(len(texts), int)
        for chunk in iter_chunk_slices(texts):
            features, offsets = extract_passage_features(texts[chunk])
            scores[chunk], attention = model.predict(features, offsets)
            key_passages[chunk] = [
                attention[start:end].argmax() for start, end in pairwise(offsets)
            ]
            n_passages[chunk], key_weights[chunk] = (
                np.diff(offsets),
                attention[offsets[:-1] + key_passages[chunk]],
            )
        names = ["score", "n_passages", "key_passage", "key_weight"]
        return pa.StructArray.from_arrays(
            [scores, n_passages, key_passages, key_weights], names
        )

    return quality_udf(to_utf8_bytes("text"))
