"""Tests that text statistics match reference counts and learned rules match the labeling rules."""

import random
import re
import zlib
from collections import Counter

import numpy as np

from pledgebook.llm import quality_rules, queries
from pledgebook.llm.decision_list import learn_rules
from tests.llm.corpus import (
    documents,
    make_low_quality_text,
    labels,
    make_prose,
    table_rows,
)
from tests.support import collect_by_key, get_physical_plan, collect_sorted_tuples

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_counts(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_reference_for_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "a\n", "\n", " \r\n", "😀#\x0b", "\xa0\t"]
    texts = [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        make_prose(40_000, 1) + " " + make_prose(9, 1),
    ]
    texts += ["".join(rng.choices(fragments[: 3 + n % 6], k=n)) for n in range(150)]
    rows = [(None, "no id"), *enumerate(texts), (999, "twice"), (999, "twice")]
    evaluated_df = quality_rules.evaluate_rules(documents(spark, rows), [])
    assert collect_sorted_tuples(evaluated_df, "doc_id", *COUNT_COLUMNS) == [
        (key, *compute_reference_counts(text)) for key, text in rows
    ]


def test_recovers_ground_truth_rules_from_noisy_labels():
    rng = np.random.default_rng(0)

    def make_dataset(count):
        features = dict(zip("abcd", rng.random((4, count))))
        return features, (features["a"] > 0.7) & (features["b"] <= 0.4) | (
            features["c"] > 0.9
        )

    train_features, targets = make_dataset(3_000)
    rules = learn_rules(train_features, targets ^ (rng.random(3_000) < 0.03))
    test_features, targets = make_dataset(3_000)
    rule_matches = [
        np.all([condition.holds(test_features) for condition in rule], axis=0)
        for rule in rules
    ]
    assert (np.any(rule_matches, axis=0) == targets).mean() > 0.98 and len(rules) <= 6


def test_learns_no_rules_from_uninformative_features():
    assert learn_rules({"a": np.ones(60)}, np.arange(60) < 20) == []


def test_learned_rules_filter_without_python_udfs_and_preserve_columns(spark):
    rows = [
        (n, make_low_quality_text(60, n) if n % 4 == 0 else make_prose(60, n))
        for n in range(240)
    ]
    docs_df = documents(spark, [*rows, (-1, None), (-2, "short")])
    label_rows = [(n, int(n % 4 > 0)) for n in range(-2, 180)]
    filtered_df = quality_rules.filter_by_rules(
        docs_df, quality_rules.fit(docs_df, labels(spark, label_rows * 2))
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "counts") == [
        (n, "counts") for n in range(240) if n % 4
    ]
    plan = get_physical_plan(filtered_df)
    assert "CASE WHEN" in plan and "Python" not in plan


def test_empty_input_returns_no_rules_or_rows(spark):
    empty_df = documents(spark, [])
    assert quality_rules.fit(empty_df, labels(spark, [(1, 0)])) == []
    assert collect_sorted_tuples(quality_rules.evaluate_rules(empty_df, [])) == []


def test_corpus_counts_and_held_out_accuracy(spark, sample):
    actual = collect_by_key(
        queries.rule_verdicts(spark, str(sample)), "doc_id", *COUNT_COLUMNS, "kept"
    )
    expected = {
        row["doc_id"]: compute_reference_counts(row["text"])
        for row in table_rows(sample, "documents")
    }
    assert {key: row[:-1] for key, row in actual.items()} == expected
    is_correct = [
        actual[row["doc_id"]][-1]
        == (row["quality"] == 1 and not expected[row["doc_id"]][-1])
        for row in table_rows(sample, "labels")
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    assert np.mean(is_correct) >= 0.95
