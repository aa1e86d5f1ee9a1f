"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling 2018).

A document is a bag of passages with one label. Each passage is encoded, gate and content layers compute its
attention weight, and the weighted mean of the encodings is scored. Training all three needs only document labels.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from flightlag.llm.arrays import lengths_to_offsets, lengths_to_run_ids, concat_ranges

Weights = dict[str, np.ndarray]

_MIN_SCALE = 0.05
# Adam's decay rates for the first and second moments of the gradient, and its guard against division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


@dataclass(frozen=True)
class Bags:
    """Passage feature rows, grouped into one bag per document by ``offsets``. No bag is empty."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Select the bags at the given indices."""
        sizes = np.diff(self.offsets)[indices]
        return Bags(
            self.features[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-passage values by document."""
        return np.add.reduceat(values, self.offsets[:-1])


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and mini-batch Adam hyperparameters."""

    hidden_units: int = 32
    attention_units: int = 16
    steps: int = 1200
    batch_documents: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 0.002
    seed: int = 0


class _Pass(NamedTuple):
    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """A gated attention classifier: network weights, and the ``centre`` and ``scale`` that standardize features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls, bags: Bags, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
    ) -> "AttentionModel":
        """Minimize cross-entropy on 0/1 document labels. With no labels, the model always predicts 0.5."""
        rng = np.random.default_rng(config.seed)
        num_features = bags.features.shape[1]
        weights = _initial_weights(rng, num_features, config)
        if len(labels) == 0:
            return cls(np.zeros(num_features), np.ones(num_features), weights)
        model = cls(
            bags.features.mean(axis=0),
            np.maximum(bags.features.std(axis=0), _MIN_SCALE),
            weights,
        )
        first_moments, second_moments = (
            {name: np.zeros_like(value) for name, value in weights.items()}
            for _ in range(2)
        )
        for step in range(1, config.steps + 1):
            batch_indices = rng.integers(len(labels), size=config.batch_documents)
            learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
            for name, gradient in model.gradients(
                bags.take(batch_indices), labels[batch_indices]
            ).items():
                gradient = gradient + config.weight_decay * weights[name]
                first_moments[name] += (1 - _MEAN_DECAY) * (
                    gradient - first_moments[name]
                )
                second_moments[name] += (1 - _SQUARE_DECAY) * (
                    gradient**2 - second_moments[name]
                )
                denominator = (
                    np.sqrt(second_moments[name] / (1 - _SQUARE_DECAY**step)) + _EPSILON
                )
                weights[name] -= (
                    learning_rate
                    * first_moments[name]
                    / (1 - _MEAN_DECAY**step)
                    / denominator
                )
        return model

    def predict(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's probability of label 1 and each passage's attention weight within its document."""
        fwd = self._forward(bags)
        return fwd.scores, fwd.attention

    def gradients(self, bags: Bags, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy by backpropagation."""
        weights = self.weights
        fwd = self._forward(bags)
        bag_ids = lengths_to_run_ids(np.diff(bags.offsets))
        d_logit = (fwd.scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, weights["output"])[bag_ids]
        d_energy = fwd.attention * ((fwd.encoded - fwd.pooled[bag_ids]) * d_pooled).sum(
            axis=1
        )
        d_gated = np.outer(d_energy, weights["energy"])
        d_content = d_gated * fwd.gate * (1 - fwd.content**2)
        d_gate = d_gated * fwd.content * fwd.gate * (1 - fwd.gate)
        d_encoded = (
            fwd.attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_hidden = d_encoded * (1 - fwd.encoded**2)
        gradients = {"energy": (fwd.content * fwd.gate).T @ d_energy}
        layers = {
            "encoder": (fwd.inputs, d_hidden),
            "content": (fwd.encoded, d_content),
            "gate": (fwd.encoded, d_gate),
            "output": (fwd.pooled, d_logit),
        }
        for name, (inputs, d_outputs) in layers.items():
            gradients[name], gradients[f"{name}_bias"] = (
                inputs.T @ d_outputs,
                d_outputs.sum(axis=0),
            )
        return gradients

    def _forward(self, bags: Bags) -> _Pass:
        bag_ids = lengths_to_run_ids(np.diff(bags.offsets))
        inputs = (bags.features - self.centre) / self.scale
        encoded = np.tanh(self._layer("encoder", inputs))
        content = np.tanh(self._layer("content", encoded))
        gate = _sigmoid(self._layer("gate", encoded))
        energy = (content * gate) @ self.weights["energy"]
        exp_energy = np.exp(
            energy - np.maximum.reduceat(energy, bags.offsets[:-1])[bag_ids]
        )
        attention = exp_energy / bags.totals(exp_energy)[bag_ids]
        pooled = bags.totals(attention[:, None] * encoded)
        return _Pass(
            inputs,
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(self._layer("output", pooled)),
        )

    def _layer(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights[name] + self.weights[f"{name}_bias"]


def _initial_weights(
    rng: np.random.Generator, num_features: int, config: TrainingConfig
) -> Weights:
    hidden_dim = config.hidden_units
    attention_dim = config.attention_units
    shapes = {
        "encoder": (num_features, hidden_dim),
        "content": (hidden_dim, attention_dim),
        "gate": (hidden_dim, attention_dim),
    }
    weights = {
        name: rng.standard_normal(shape) / np.sqrt(shape[0])
        for name, shape in shapes.items()
    }
    weights |= {f"{name}_bias": np.zeros(shape[1]) for name, shape in shapes.items()}
    return weights | {
        "energy": np.zeros(attention_dim),
        "output": np.zeros(hidden_dim),
        "output_bias": np.zeros(1),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
