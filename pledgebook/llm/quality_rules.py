"""Interpretable quality rules, learnt from labels and evaluated as one ``CASE`` expression."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.decision_list import Rule, learn_rules
from pledgebook.llm.tables import sample_labelled_documents
from pledgebook.llm.text_statistics import text_statistics
from pledgebook.operators.frames import with_computed

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Ratio features available to rules, as name: (numerator, denominator).
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
}


def fit(
    documents: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> list[Rule]:
    """Learn rules that reject ``quality`` 0 documents from at most ``max_examples`` labelled ones.

    Statistics are computed in Spark, so only a few numbers per example are collected. Examples that
    fail the base checks need no rule and are excluded. Returns no rules if there are no low-quality
    examples.
    """
    sample = sample_labelled_documents(documents, labels, max_examples)
    with_stats = with_computed(sample, counts=text_statistics(F.col("text")))
    features = _build_features(F.col("counts"))
    examples = with_stats.filter(_base_failure_reason(F.col("counts")).isNull())
    rows = sorted(examples.select("label", *features.values()).collect())
    label, *values = np.array(rows, float).reshape(-1, len(features) + 1).T
    return learn_rules(dict(zip(features, values)), label == 0)


def evaluate_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``rejected_by`` per row.

    The base checks run first: at least 20 words, with at most 30% of them in repeated windows. Null
    and empty texts fail these checks. ``rejected_by`` describes the first check or rule that rejects
    the row. Texts are not truncated, rows are evaluated independently, and other columns are dropped.
    """
    results = _with_rule_results(documents.select("doc_id", "text"), rules)
    return results.select(
        "row.doc_id",
        "counts.*",
        _base_failure_reason(F.col("counts")).isNotNull().alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"),
        "rejected_by",
    )


def filter_by_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that :func:`evaluate_rules` marks as kept, preserving all columns."""
    return (
        _with_rule_results(documents, rules)
        .filter("rejected_by IS NULL")
        .select("row.*")
    )


def _with_rule_results(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rows = documents.select(F.struct("*").alias("row"))
    with_stats = with_computed(rows, counts=text_statistics(F.col("row.text")))
    reason = _base_failure_reason(F.col("counts"))
    features = _build_features(F.col("counts"))
    for rule in rules:
        matches_rule = reduce(
            operator.and_, (condition.holds(features) for condition in rule)
        )
        reason = reason.when(matches_rule, " and ".join(map(str, rule)))
    return with_stats.withColumn("rejected_by", reason)


def _base_failure_reason(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return F.when(counts["n_words"] < MIN_WORDS, "too short").when(
        is_repetitive, "repetitive"
    )


def _build_features(counts: Column) -> dict[str, Column]:
    return {"n_words": counts["n_words"]} | {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
