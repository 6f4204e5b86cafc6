"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each passage is encoded as ``h = tanh(x E)``. Its weight within the document is the softmax of
``(tanh(h V) * sigmoid(h U)) w``, and the document's score is a logistic function of the weighted
mean of ``h``. Only documents have labels; all parameters are learned jointly from them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pairwell.llm.arrays import run_offsets, run_indices
from pairwell.llm.quality.passages import NUM_FEATURES, Bags


class Training(NamedTuple):
    """Model dimensions and Adam hyperparameters. The learning rate decays linearly to zero."""

    hidden: int = 24
    attention: int = 12
    steps: int = 1200
    batch: int = 128
    rate: float = 0.02
    decay: float = 1e-4
    seed: int = 0


class AttentionModel(NamedTuple):
    """A fitted model: the mean of the training features and the learned parameters by name."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, bags: Bags, labels: np.ndarray, training: Training) -> AttentionModel:
        """Fit the model by minimising log loss. With no labels, it scores every document 0.5."""
        rng = np.random.default_rng(training.seed)
        feature_mean = bags.features.sum(axis=0, dtype=np.float64) / max(
            len(bags.features), 1
        )
        model = cls(feature_mean, _initial_weights(training, rng))
        first_moments = {
            name: np.zeros_like(value) for name, value in model.weights.items()
        }
        second_moments = {
            name: np.zeros_like(value) for name, value in model.weights.items()
        }
        for step in range(1, training.steps + 1 if len(labels) else 0):
            batch_idx = rng.integers(len(labels), size=training.batch)
            learning_rate = training.rate * (1 - (step - 1) / training.steps)
            for name, gradient in model.gradients(
                bags.take(batch_idx), labels[batch_idx]
            ).items():
                gradient += training.decay * model.weights[name]
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
                scale = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8
                model.weights[name] -= (
                    learning_rate * first_moments[name] / (1 - 0.9**step) / scale
                )
        return model

    def predict(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's score and each passage's attention weight within its document."""
        forward = self._forward(bags)
        return forward.scores, forward.attention

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each parameter."""
        inputs, encoded, values, gates, attention, pooled, scores = self._forward(bags)
        weights = self.weights
        bag_idx = run_indices(bags.sizes)
        grad_logit = (scores - labels) / len(labels)
        grad_pooled = np.outer(grad_logit, weights["output"])[bag_idx]
        grad_energy = attention * (grad_pooled * (encoded - pooled[bag_idx])).sum(
            axis=1
        )
        grad_gated = np.outer(grad_energy, weights["energy"])
        grad_value = grad_gated * gates * (1 - values**2)
        grad_gate = grad_gated * values * gates * (1 - gates)
        grad_encoded = grad_value @ weights["value"].T + grad_gate @ weights["gate"].T
        grad_hidden = (grad_encoded + attention[:, None] * grad_pooled) * (
            1 - encoded**2
        )
        return {
            "encoder": inputs.T @ grad_hidden,
            "encoder_bias": grad_hidden.sum(axis=0),
            "value": encoded.T @ grad_value,
            "gate": encoded.T @ grad_gate,
            "energy": grad_energy @ (values * gates),
            "output": grad_logit @ pooled,
            "output_bias": grad_logit.sum(keepdims=True),
        }

    def _forward(self, bags: Bags) -> _ForwardPass:
        weights = self.weights
        bag_idx = run_indices(bags.sizes)
        starts = run_offsets(bags.sizes)[:-1]
        inputs = bags.features - self.centre
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        values = np.tanh(encoded @ weights["value"])
        gates = _sigmoid(encoded @ weights["gate"])
        energies = (values * gates) @ weights["energy"]
        attention = np.exp(energies - np.maximum.reduceat(energies, starts)[bag_idx])
        attention /= np.add.reduceat(attention, starts)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _ForwardPass(inputs, encoded, values, gates, attention, pooled, scores)


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    encoded: np.ndarray
    values: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _initial_weights(
    training: Training, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    def lecun_normal(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape) / np.sqrt(shape[0])

    return {
        "encoder": lecun_normal(NUM_FEATURES, training.hidden),
        "encoder_bias": np.zeros(training.hidden),
        "value": lecun_normal(training.hidden, training.attention),
        "gate": lecun_normal(training.hidden, training.attention),
        "energy": lecun_normal(training.attention),
        "output": np.zeros(training.hidden),
        "output_bias": np.zeros(1),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
