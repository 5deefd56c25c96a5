"""Tests for the attention model's gradients, passage attribution and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pledgebook.llm import attention, quality_classifier, queries
from pledgebook.llm.passage_features import extract_passage_features
from tests.llm.corpus import (
    documents,
    make_low_quality_text,
    labels,
    make_prose,
    table_rows,
)
from tests.support import collect_by_key, collect_sorted_tuples


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = attention.init_weights(5, 4, rng)
    weights = {
        name: rng.normal(size=value.shape) for name, value in initial_weights.items()
    }
    instances = rng.normal(size=(7, 5))
    bounds = np.array([0, 1, 4, 7])
    targets = np.array([1, 0, 1])

    def compute_loss(name, delta):
        perturbed = weights | {name: weights[name] + delta}
        scores = attention.forward(perturbed, instances, bounds).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in attention.compute_gradients(
        weights, instances, bounds, targets
    ).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_change = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert loss_change == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_passage_features_are_independent_of_batching():
    texts = [
        "",
        "ab",
        "ab ab",
        " \n",
        make_prose(200, 1),
        make_prose(200, 1),
        "x" * 500,
    ]
    batched, bounds = extract_passage_features(pa.array(texts, pa.binary()))
    unbatched = [
        extract_passage_features(pa.array([text], pa.binary()))[0] for text in texts
    ]
    assert np.diff(bounds).tolist() == [1, 1, 1, 1, 4, 4, 1]
    assert (batched == np.concatenate(unbatched)).all()


def test_learns_to_locate_low_quality_passage_from_document_labels(spark):
    def make_text(doc_id):
        passages = [make_prose(64, (doc_id, index)) for index in range(8)]
        if doc_id % 2:
            passages[doc_id // 2 % 8] = make_low_quality_text(64, 3 * doc_id + 1)
        return " ".join(passages)

    edge_cases = [
        (None, make_text(0)),
        (-1, None),
        (-2, ""),
        (-3, f"{make_prose(64 * 400, 0)} {make_low_quality_text(64, 1)}"),
    ]
    docs_df = documents(
        spark, [*((doc_id, make_text(doc_id)) for doc_id in range(160)), *edge_cases]
    )
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(100)]
    label_rows += [(0, 1), (2, 0), (4, None), (None, 0)]
    model = quality_classifier.fit(docs_df, labels(spark, label_rows))
    actual = collect_by_key(quality_classifier.score(docs_df, model))

    for doc_id in range(100, 160):
        score, passage_count, key_passage, _ = actual[doc_id]
        assert (score >= 0.5, passage_count) == (doc_id % 2 == 0, 8)
        assert doc_id % 2 == 0 or key_passage == doc_id // 2 % 8
    assert actual[-1] == actual[-2] and 0 <= actual[-1][0] <= 1
    assert actual[None] == pytest.approx(actual[0]) and actual[-3][1:3] == (401, 400)

    filtered_df = quality_classifier.filter_by_quality(
        docs_df.union(docs_df).filter("doc_id >= 156"), model
    )
    assert filtered_df.columns == docs_df.columns
    assert (
        collect_sorted_tuples(filtered_df, "doc_id", "score")
        == [(156, "score")] * 2 + [(158, "score")] * 2
    )


@pytest.mark.parametrize("known, max_bytes", [([], 100), ([(1, 0)], 3)])
def test_score_defaults_to_half_without_usable_training_examples(
    spark, known, max_bytes
):
    docs_df = documents(spark, [(1, "text")])
    model = quality_classifier.fit(docs_df, labels(spark, known), max_bytes=max_bytes)
    assert collect_sorted_tuples(quality_classifier.score(docs_df, model), "score") == [
        (0.5,)
    ]
    assert (
        collect_sorted_tuples(quality_classifier.score(docs_df.limit(0), model)) == []
    )


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    label_rows = table_rows(sample, "labels")
    held_out_ids = {
        row["doc_id"]
        for row in label_rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    flipped = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out_ids)}
        for row in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(sample / "documents.parquet")

    actual = collect_by_key(queries.quality_scores(spark, str(tmp_path)))
    assert actual == collect_by_key(queries.quality_scores(spark, str(sample)))
    assert {
        row["doc_id"] for row in label_rows if actual[row["doc_id"]][0]
    } == held_out_ids
    is_correct = [
        actual[row["doc_id"]][2] == row["quality"]
        for row in label_rows
        if row["doc_id"] in held_out_ids
    ]
    assert np.mean(is_correct) >= 0.95
