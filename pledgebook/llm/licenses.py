"""Detect the licences declared in documents using only built-in DataFrame functions.

Each paragraph's unigrams and bigrams are looked up in the model's vocabulary. A logistic
regression classifies the paragraph as a licence family or as unknown. A prediction is confirmed
only if the paragraph also contains most of the bigrams in one of that family's templates.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.llm import license_model
from pledgebook.llm.license_model import CLASSES, UNKNOWN, LicenseModel
from pledgebook.llm.tables import create_literal_df
from pledgebook.operators.frames import with_computed
from pledgebook.sources.scratch import materialize

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.8

# Match a blank line or a line break after a sentence, so line-wrapped notices are not split.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"


def scan_licenses(documents: DataFrame, max_background: int = 2000) -> DataFrame:
    """Return the ``license``, all confirmed ``licenses`` and the ``findings`` per ``doc_id``.

    ``license`` is the most probable confirmed family, with ties broken by the earliest paragraph.
    It is ``unknown`` if none is confirmed, including for null and empty texts. A finding holds a
    zero-based paragraph index and its predicted family, whether or not a template confirmed it.
    Texts are not truncated. Rows with the same id, including null, are treated as one document.
    Other columns are dropped.

    The unknown class is trained on at most ``max_background`` paragraphs from these documents.
    """
    paragraphs = materialize(extract_paragraph_ngrams(documents))
    findings = classify_paragraphs(paragraphs, fit(paragraphs, max_background))
    finding = F.struct("paragraph", "family", "probability", "similarity", "confirmed")
    confirmed = F.when(
        F.col("confirmed"), F.struct(-F.col("probability"), "paragraph", "family")
    )
    doc_ids = documents.select("doc_id")
    return (
        findings.select("doc_id", finding.alias("finding"), confirmed.alias("sure"))
        .unionByName(doc_ids, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.coalesce(F.min("sure")["family"], F.lit(UNKNOWN)).alias("license"),
            F.sort_array(F.collect_set("sure.family")).alias("licenses"),
            F.sort_array(F.collect_set("finding")).alias("findings"),
        )
    )


def extract_paragraph_ngrams(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``paragraph`` and vocabulary indices (``grams``) for each paragraph.

    Paragraphs with no in-vocabulary n-grams are dropped.
    """
    normalized = F.replace(F.lower("body"), F.lit("licence"), F.lit("license"))
    words = F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)
    for article in license_model.ARTICLES:
        words = F.array_remove(words, article)
    # xxhash64 ignores nulls, so one join key expression covers both unigrams and bigrams.
    vocabulary = create_literal_df(
        documents.sparkSession,
        (
            (index, *(*ngram, None)[:2])
            for ngram, index in license_model.vocabulary().items()
        ),
        "gram int, word string, next string",
    ).select("gram", F.xxhash64("word", "next").alias("key"))

    paragraph_keys = ["doc_id", "version", "paragraph"]
    exploded_paragraphs = F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias(
        "paragraph", "body"
    )
    ngram_hashes = F.array(
        F.xxhash64("word"), F.xxhash64("word", F.get("words", F.col("at") + 1))
    )
    return (
        documents.select("doc_id", "text", F.hash("text").alias("version"))
        .select("doc_id", "version", exploded_paragraphs)
        .transform(with_computed, words=words)
        .select(*paragraph_keys, "words", F.posexplode("words").alias("at", "word"))
        .select(*paragraph_keys, F.explode(ngram_hashes).alias("key"))
        .join(F.broadcast(vocabulary), "key")
        .groupBy(*paragraph_keys)
        .agg(F.sort_array(F.collect_set("gram")).alias("grams"))
        .drop("version")
    )


def fit(paragraphs: DataFrame, max_background: int) -> LicenseModel:
    """Train the model, labelling distinct paragraphs with low template similarity as unknown."""
    sample = (
        paragraphs.select("grams")
        .distinct()
        .orderBy(F.xxhash64("grams"))
        .limit(max_background)
    )
    all_templates = F.flatten(_templates_literal())
    background = sample.filter(_max_template_similarity(all_templates) < 0.5).collect()
    return LicenseModel.train(sorted(row.grams for row in background))


def classify_paragraphs(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return paragraphs with a predicted ``family``, scored against that family's templates."""
    weights = _typed_literal(model.weights.round(4).tolist(), "array<array<double>>")
    logits = F.aggregate(
        "grams",
        _typed_literal(model.bias.tolist(), "array<double>"),
        lambda acc, ngram_id: F.zip_with(acc, weights[ngram_id], lambda a, b: a + b),
    )
    scored = with_computed(paragraphs, logits=logits)
    max_logit = F.array_max("logits")
    predictions = with_computed(
        scored,
        label=(F.array_position("logits", max_logit) - 1).cast("int"),
        probability=1
        / F.aggregate("logits", F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit)),
    ).filter((F.col("label") > 0) & (F.col("probability") >= MIN_PROBABILITY))
    return with_computed(
        predictions,
        similarity=_max_template_similarity(_templates_literal()[F.col("label")]),
    ).select(
        "doc_id",
        "paragraph",
        _typed_literal(CLASSES, "array<string>")[F.col("label")].alias("family"),
        "probability",
        "similarity",
        (F.col("similarity") >= MIN_SIMILARITY).alias("confirmed"),
    )


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _templates_literal() -> Column:
    return _typed_literal(license_model.encode_templates(), "array<array<array<int>>>")


def _max_template_similarity(templates: Column) -> Column:
    """Return the highest fraction of any template's bigrams found in the paragraph."""
    similarities = F.transform(
        templates, lambda t: F.size(F.array_intersect(t, "grams")) / F.size(t)
    )
    return F.array_max(similarities)
