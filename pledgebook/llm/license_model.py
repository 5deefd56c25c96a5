"""Sparse logistic regression that predicts a paragraph's licence family from its n-grams."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise, product

import numpy as np

from pledgebook.llm import license_templates as known

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *known.FAMILIES)
# Articles are always dropped. Other function words are kept only in bigrams with a content word.
ARTICLES = ("the", "a", "an")
FUNCTION_WORDS = frozenset(
    """0 1 2 3 4 all alle and any are be by c for he his in into is it los may mit more no of one or
    she that this to was we what with""".split()
)
EXAMPLES_PER_FAMILY = 240

Gram = tuple[str, ...]


def extract_ngrams(text: str) -> set[Gram]:
    """Return a text's unigrams and bigrams, tokenized as in :mod:`pledgebook.llm.licenses`."""
    normalized = text.lower().replace("licence", "license")
    words = [
        word for word in re.findall(r"[^\W_]+", normalized) if word not in ARTICLES
    ]
    ngrams = {*zip(words), *pairwise(words)}
    return {ngram for ngram in ngrams if not FUNCTION_WORDS.issuperset(ngram)}


def _generate_training_examples() -> Iterator[tuple[str, int]]:
    """Yield labelled sentences generated from the templates with a fixed seed."""
    choice = random.Random(0).choice
    for label, family in enumerate(known.FAMILIES.values(), 1):
        grants = family.grants()
        statements = family.statements()
        for i in range(EXAMPLES_PER_FAMILY // 2):
            prefix = f"{choice(known.SUBJECTS)} {choice(known.VERBS)}"
            grant = grants[i % len(grants)]
            # Unrelated sentences in the same paragraph must not change a grant's label.
            distractors = " ".join(
                choice(known.HARD_NEGATIVES) for _ in range(choice((0, 0, 1, 3)))
            )
            yield f"{prefix} {grant} {choice(known.VERSIONS)} {distractors}", label
            statement = statements[i % len(statements)]
            # Open licences often follow "All rights reserved" and take precedence over it.
            preamble = "All rights reserved" if i % 7 == 0 else choice(known.PREAMBLES)
            yield f"{preamble} {statement} {choice(known.VERSIONS)} {distractors}", label
        for template, name in product(
            known.MENTION_TEMPLATES, family.names + family.identifiers
        ):
            yield template.format(name), 0
    for sentence in (
        *known.HARD_NEGATIVES,
        *known.SUBJECTS,
        *known.VERBS,
        *known.PREAMBLES,
    ) * 5:
        yield sentence, 0


@cache
def vocabulary() -> dict[Gram, int]:
    """Map each n-gram in the labelled sentences to a feature index. Only these get weights."""
    ngrams = sorted(
        set().union(
            *(extract_ngrams(text) for text, _ in _generate_training_examples())
        )
    )
    return {ngram: index for index, ngram in enumerate(ngrams)}


def encode_templates() -> list[list[list[int]]]:
    """Encode each class's templates as lists of bigram vocabulary indices."""

    def encode_bigrams(text: str) -> list[int]:
        return sorted(
            vocabulary()[ngram] for ngram in extract_ngrams(text) if len(ngram) == 2
        )

    families = known.FAMILIES.values()
    return [
        [],
        *(
            [*map(encode_bigrams, family.grants() + family.statements())]
            for family in families
        ),
    ]


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated softmax classifier with ``weights[ngram, class]`` and ``bias[class]``."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(cls, background: Sequence[Sequence[int]]) -> LicenseModel:
        """Train on the labelled sentences and the n-grams of paragraphs that name no licence.

        Each example is augmented with random unigrams to simulate surrounding text. Every fifth
        example is held out for calibration: a temperature and an unknown-class bias offset are
        chosen by maximum likelihood and folded into the model parameters.
        """
        examples = [
            ([vocabulary()[g] for g in extract_ngrams(text)], label)
            for text, label in _generate_training_examples()
        ]
        examples += [(ngram_ids, 0) for ngram_ids in background]
        random.Random(0).shuffle(examples)
        features = np.zeros((len(examples), len(vocabulary())), np.float32)
        for row, (ngram_ids, _) in zip(features, examples):
            row[ngram_ids] = 1
        rng = np.random.default_rng(0)
        unigram_ids = [
            index for ngram, index in vocabulary().items() if len(ngram) == 1
        ]
        noise_rates = rng.uniform(0, 12 / len(unigram_ids), (len(examples), 1))
        features[:, unigram_ids] = features[:, unigram_ids] + noise_rates > rng.random(
            (len(examples), len(unigram_ids))
        )
        labels = np.array([label for _, label in examples])
        is_holdout = np.arange(len(examples)) % 5 == 0

        weights, bias = _fit(features[~is_holdout], labels[~is_holdout])
        # Real notices deviate from the templates, so drop 10% of the holdout n-grams.
        holdout_features = features[is_holdout] * (
            rng.random(features[is_holdout].shape) > 0.1
        )
        logits = holdout_features @ weights + bias
        unknown_mask = np.eye(len(CLASSES))[0]

        def log_likelihood(params: tuple[float, float]) -> float:
            probs = _softmax(logits / params[0] + params[1] * unknown_mask)
            return np.log(
                probs[np.arange(len(probs)), labels[is_holdout]] + 1e-12
            ).sum()

        param_grid = product(np.geomspace(0.4, 4, 15), np.linspace(-3, 3, 13))
        temperature, bias_offset = max(param_grid, key=log_likelihood)
        return cls(
            weights / temperature, bias / temperature + bias_offset * unknown_mask
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit(
    features: np.ndarray,
    labels: np.ndarray,
    steps: int = 600,
    learning_rate: float = 0.5,
    l1: float = 2e-5,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with proximal AdaGrad. The L1 step zeroes uninformative weights."""
    weights = np.zeros((features.shape[1], len(CLASSES)), np.float32)
    bias = np.zeros(len(CLASSES), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-4)
    for batch in np.random.default_rng(0).integers(len(labels), size=(steps, 128)):
        error = _softmax(features[batch] @ weights + bias)
        error[np.arange(len(batch)), labels[batch]] -= 1
        gradient = features[batch].T @ error / len(batch)
        squared_grad_sum += gradient**2
        step_size = learning_rate / np.sqrt(squared_grad_sum)
        weights -= step_size * gradient
        weights -= np.clip(weights, -step_size * l1, step_size * l1)
        bias -= learning_rate * error.mean(axis=0)
    return weights, bias
