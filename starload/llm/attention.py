"""A small gated attention network for classifying bags of feature vectors.

Based on Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). Training uses only
bag-level labels; the network learns which instances in each bag are relevant.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starload.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

HIDDEN_UNITS = 24
ATTENTION_UNITS = 12

_TRAINING_STEPS = 600
_BAGS_PER_STEP = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class ForwardPass:
    """Forward pass activations. The first four fields are per instance and the last two are per bag."""

    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttentionNetwork:
    """Multiple instance classifier with gated attention pooling.

    Bag ``i`` is ``instances[offsets[i]:offsets[i + 1]]`` and must not be empty. Before training, every bag scores 0.5.
    """

    def __init__(self, n_features: int, seed: int = 0) -> None:
        self._random = np.random.default_rng(seed)
        self.weights = {
            "encoder": self._initial(n_features, HIDDEN_UNITS),
            "encoder_bias": np.zeros(HIDDEN_UNITS),
            "signal": self._initial(HIDDEN_UNITS, ATTENTION_UNITS),
            "gate": self._initial(HIDDEN_UNITS, ATTENTION_UNITS),
            "attention": self._initial(ATTENTION_UNITS),
            "output": np.zeros(HIDDEN_UNITS),
            "output_bias": np.zeros(1),
        }

    def forward(self, instances: np.ndarray, offsets: np.ndarray) -> ForwardPass:
        weights = self.weights
        bag_starts = offsets[:-1]
        bag_indices = lengths_to_parent_indices(np.diff(offsets))
        encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
        signal = np.tanh(encoded @ weights["signal"])
        gate = _sigmoid(encoded @ weights["gate"])
        attention_logits = (signal * gate) @ weights["attention"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_starts)[bag_indices]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return ForwardPass(encoded, signal, gate, attention, pooled, scores)

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean bag-level log loss with respect to each weight."""
        weights = self.weights
        bag_indices = lengths_to_parent_indices(np.diff(offsets))
        activations = self.forward(instances, offsets)
        grad_logits = (activations.scores - labels) / len(labels)
        grad_pooled = np.outer(grad_logits[bag_indices], weights["output"])
        grad_attention_logits = activations.attention * (
            (activations.encoded - activations.pooled[bag_indices]) * grad_pooled
        ).sum(axis=1)
        grad_gated_signal = np.outer(grad_attention_logits, weights["attention"])
        grad_signal = grad_gated_signal * activations.gate * (1 - activations.signal**2)
        grad_gate = (
            grad_gated_signal
            * activations.signal
            * activations.gate
            * (1 - activations.gate)
        )
        grad_encoded = (
            activations.attention[:, None] * grad_pooled
            + grad_signal @ weights["signal"].T
            + grad_gate @ weights["gate"].T
        )
        grad_preactivation = grad_encoded * (1 - activations.encoded**2)
        return {
            "encoder": instances.T @ grad_preactivation,
            "encoder_bias": grad_preactivation.sum(axis=0),
            "signal": activations.encoded.T @ grad_signal,
            "gate": activations.encoded.T @ grad_gate,
            "attention": (activations.signal * activations.gate).T
            @ grad_attention_logits,
            "output": activations.pooled.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def fit(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> None:
        """Train with Adam on random mini-batches of bags, decaying the learning rate linearly to zero."""
        bag_sizes = np.diff(offsets)
        first_moments, second_moments = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, _TRAINING_STEPS + 1):
            batch_indices = self._random.integers(len(labels), size=_BAGS_PER_STEP)
            gradients = self.gradients(
                instances[
                    concat_ranges(offsets[batch_indices], bag_sizes[batch_indices])
                ],
                lengths_to_offsets(bag_sizes[batch_indices]),
                labels[batch_indices],
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, weight in self.weights.items():
                gradient = gradients[name] + _WEIGHT_DECAY * weight
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
                weight -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )

    def _initial(self, *shape: int) -> np.ndarray:
        return self._random.normal(scale=shape[0] ** -0.5, size=shape)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
