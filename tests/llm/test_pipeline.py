"""Tests that each pipeline stage removes exactly the test data it is meant to filter out."""

from unittest.mock import Mock

import pytest

import corpus_pipeline
from pledgebook.llm import substrings
from tests.llm.corpus import (
    corrupt_passage,
    make_low_quality_text,
    labels,
    make_prose,
    add_conflicting_columns,
    words,
)
from tests.support import collect_by_key, make_df, collect_dicts, collect_sorted_tuples

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture each stage's input DataFrame, keyed by stage name."""
    inputs = {}

    def wrap_stage(name, stage):
        return name, lambda spark, df, data_dir: stage(
            spark, inputs.setdefault(name, df), data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return inputs


def write_corpus(spark, data_dir, texts, label_rows) -> str:
    rows = [(key, text, None, "web", text and len(text) or 0) for key, text in texts]
    add_conflicting_columns(make_df(spark, DOCUMENTS_DDL, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels(spark, label_rows).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path, tokenizer, stage_inputs):
    clean = {doc_id: make_prose(60 + 3 * doc_id, doc_id) for doc_id in range(60)}
    clean |= {None: make_prose(70, "no id"), 60: make_prose(30_000, "long")}
    low_quality = {
        doc_id: make_low_quality_text(80, doc_id) for doc_id in range(100, 130)
    }
    short = {200: make_prose(19, 200), 201: "", 202: None}
    duplicate = {300: clean[50].replace(" ", "\n")}
    quoting = {400: f"{make_prose(90, 400)} {clean[7]}"}
    texts = clean | low_quality | short | duplicate | quoting
    label_rows = [(key, int(key not in low_quality)) for key in texts]
    data_dir = write_corpus(
        spark, tmp_path, [*texts.items(), (5, clean[5])], label_rows
    )
    pieces = collect_dicts(corpus_pipeline.run(spark, data_dir))

    input_df, *stage_dfs = stage_inputs.values()
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    expected_by_stage = [
        clean | short | duplicate | quoting,
        clean | duplicate | quoting,
        *[clean | quoting] * 2,
    ]
    assert [
        {key for key, in collect_sorted_tuples(df, "doc_id")} for df in stage_dfs
    ] == list(map(set, expected_by_stage))
    expected_texts = clean | {400: make_prose(90, 400)}
    cleaned = collect_by_key(stage_dfs[-1], "doc_id", "text", "n_chars")
    assert cleaned == {key: (text, len(text)) for key, text in expected_texts.items()}
    token_count = sum(
        len(tokenizer.encode(text).ids) + 1 for text in expected_texts.values()
    )
    assert sum(len(piece["token_bytes"]) for piece in pieces) == 4 * token_count


def test_removes_near_duplicate_passages_without_materializing_all_pairs(
    spark, tmp_path, monkeypatch
):
    materialize_spy = Mock(wraps=substrings.materialize)
    monkeypatch.setattr(substrings, "materialize", materialize_spy)
    suffixes = {key: f"own{key} {make_prose(20, key)}" for key in range(150)}
    texts = {
        key: " ".join([*corrupt_passage(words(138, "copied"), key, 7), suffixes[key]])
        for key in suffixes
    }
    rows = [(key, text, None, "web", len(text)) for key, text in texts.items()]
    docs_df = make_df(spark, DOCUMENTS_DDL, rows)
    cleaned_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, str(tmp_path))

    expected = {
        key: (text, len(text)) for key, text in (suffixes | {0: texts[0]}).items()
    }
    assert collect_by_key(cleaned_df, "doc_id", "text", "n_chars") == expected
    [candidates_df] = materialize_spy.call_args.args
    assert candidates_df.count() <= 3 * len(texts)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
        )
        == []
    )
