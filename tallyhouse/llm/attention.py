"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag is a contiguous group of feature rows. Each row is encoded as ``h`` and assigned the attention
weight ``softmax(w . (tanh(V h) * sigmoid(U h)))`` within its bag. A logistic unit scores the
weighted sum of the encodings. Labels are only available at the bag level.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.passages import get_start_offsets

_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_STEPS, _BAGS_PER_STEP = 1200, 64
_LEARNING_RATE, _WEIGHT_PENALTY = 0.01, 3e-4


class Activations(NamedTuple):
    """Forward pass activations: per-row values followed by per-bag values."""

    centred: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """Gated attention model holding feature means and learned weights (about 10,000 values)."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, sizes: np.ndarray) -> Activations:
        """Run a forward pass over consecutive bags of the given ``sizes``, which must be > 0."""
        weights = self.weights
        offsets = get_start_offsets(sizes)
        centred = features - self.centre
        encoded = np.tanh(centred @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        energy = (content * gate) @ weights["attention"]
        exp_energy = np.exp(
            energy - np.repeat(np.maximum.reduceat(energy, offsets), sizes)
        )
        attention = exp_energy / np.repeat(np.add.reduceat(exp_energy, offsets), sizes)
        pooled = np.add.reduceat(encoded * attention[:, None], offsets)
        scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(centred, encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean bag-level cross-entropy loss for each weight array."""
        weights = self.weights
        centred, encoded, content, gate, attention, pooled, scores = self.forward(
            features, sizes
        )
        d_logit = (scores - labels) / len(labels)
        d_pooled = np.repeat(np.outer(d_logit, weights["output"]), sizes, axis=0)
        d_energy = attention * (
            d_pooled * (encoded - np.repeat(pooled, sizes, axis=0))
        ).sum(axis=1)
        d_gated = np.outer(d_energy, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_attention_input = (
            d_content @ weights["content"].T + d_gate @ weights["gate"].T
        )
        d_encoded = (d_pooled * attention[:, None] + d_attention_input) * (
            1 - encoded**2
        )
        return {
            "encoder": centred.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": (content * gate).T @ d_energy,
            "output": pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def init_network(
    feature_means: np.ndarray, rng: np.random.Generator
) -> AttentionNetwork:
    """Initialize a network with a zeroed output layer, so every bag initially scores 0.5."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    weights = {
        "encoder": init_weights(len(feature_means), _ENCODING_SIZE),
        "encoder_bias": np.zeros(_ENCODING_SIZE),
        "content": init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": init_weights(_ATTENTION_SIZE),
        "output": np.zeros(_ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }
    return AttentionNetwork(feature_means, weights)


def train_network(
    bags: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> AttentionNetwork:
    """Train all weights with Adam on random mini-batches of bags, with learning rate decay."""
    feature_means = np.mean(
        [bag.mean(axis=0, dtype=np.float64) for bag in bags], axis=0
    )
    network = init_network(feature_means, rng)
    sizes = np.array([len(bag) for bag in bags])
    exp_avg = dict.fromkeys(network.weights, 0.0)
    exp_avg_sq = dict.fromkeys(network.weights, 0.0)
    for step in range(1, _STEPS + 1):
        batch = rng.choice(len(bags), min(_BAGS_PER_STEP, len(bags)), replace=False)
        features = np.vstack([bags[index] for index in batch])
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(
            features, sizes[batch], labels[batch]
        ).items():
            gradient += _WEIGHT_PENALTY * network.weights[name]
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
            exp_avg_sq[name] = 0.999 * exp_avg_sq[name] + 0.001 * gradient**2
            network.weights[name] -= (
                lr * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
            )
    return network
