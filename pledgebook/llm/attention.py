"""Gated attention for multiple instance learning (Ilse, Tomczak and Welling, ICML 2018).

Each instance x is encoded as h = tanh(x E + e). Its attention weight in the bag is the softmax of
(tanh(h V) * sigmoid(h U)) w, and a logistic unit scores the weighted sum of the encodings. Only
bags have labels, so the model has to learn which instances matter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pledgebook.llm.tasks import sizes_to_bounds

Weights = dict[str, np.ndarray]


class _ForwardPass(NamedTuple):
    bag: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def forward(
    weights: Weights, instances: np.ndarray, bounds: np.ndarray
) -> _ForwardPass:
    """Compute every layer's activations. Each bag must be a non-empty range of ``instances``."""
    starts = bounds[:-1]
    bag = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    energy = (content * gate) @ weights["attention"]
    attention = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
    attention /= np.add.reduceat(attention, starts)[bag]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return _ForwardPass(bag, encoded, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights, instances: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    bag, encoded, content, gate, attention, pooled, scores = forward(
        weights, instances, bounds
    )
    d_logit = (scores - labels) / len(labels)
    d_pooled = np.outer(d_logit, weights["output"])[bag]
    d_energy = attention * ((encoded - pooled[bag]) * d_pooled).sum(axis=1)
    d_gated = np.outer(d_energy, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = attention[:, None] * d_pooled
    d_encoded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_encoded *= 1 - encoded**2
    return {
        "encoder": instances.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": (content * gate).T @ d_energy,
        "output": pooled.T @ d_logit,
        "output_bias": d_logit.sum(keepdims=True),
    }


def init_weights(
    num_features: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights, with a zeroed output layer so every bag scores 0.5."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape).astype(np.float32)

    return {
        "encoder": sample_normal(num_features, hidden_size),
        "encoder_bias": np.zeros(hidden_size, np.float32),
        "content": sample_normal(hidden_size, hidden_size // 2),
        "gate": sample_normal(hidden_size, hidden_size // 2),
        "attention": sample_normal(hidden_size // 2),
        "output": np.zeros(hidden_size, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


@dataclass(frozen=True)
class AttentionModel:
    """Trained weights and the feature standardization parameters used in training."""

    weights: Weights
    centre: np.ndarray
    scale: np.ndarray

    def predict(
        self, instances: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each instance's attention weight."""
        outputs = forward(
            self.weights, (instances.astype(float) - self.centre) / self.scale, bounds
        )
        return outputs.scores, outputs.attention

    @classmethod
    def train(
        cls,
        bags: Sequence[np.ndarray],
        labels: np.ndarray,
        num_features: int,
        hidden_size: int = 32,
        steps: int = 800,
        batch_size: int = 48,
        learning_rate: float = 0.01,
        weight_decay: float = 0.1,
        noise_scale: float = 2.0,
    ) -> AttentionModel:
        """Train with AdamW and a fixed seed. If ``bags`` is empty, the model always predicts 0.5.

        Adds uniform noise of up to ``noise_scale`` to instances to avoid overfitting on few labels.
        """
        rng = np.random.default_rng(0)
        weights = init_weights(num_features, hidden_size, rng)
        if not bags:
            return cls(weights, np.zeros(num_features), np.ones(num_features))
        all_instances = np.concatenate(bags)
        # Clamp the scale so that a feature with low training variance cannot dominate the others.
        centre = all_instances.mean(axis=0)
        scale = np.maximum(all_instances.std(axis=0), 0.1)

        exp_avg = dict.fromkeys(weights, 0.0)
        exp_avg_sq = dict.fromkeys(weights, 0.0)
        for step in range(1, steps + 1):
            indices = rng.integers(len(bags), size=batch_size)
            batch = [bags[index] for index in indices]
            instances = (np.concatenate(batch) - centre) / scale
            instances += noise_scale * (2 * rng.random(instances.shape, np.float32) - 1)
            gradients = compute_gradients(
                weights,
                instances,
                sizes_to_bounds(list(map(len, batch))),
                labels[indices],
            )
            for name, gradient in gradients.items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
                denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6
                update = (
                    exp_avg[name] / (1 - 0.9**step) / denom
                    + weight_decay * weights[name]
                )
                weights[name] -= learning_rate * (1 - step / steps) * update
        return cls(weights, centre, scale)
