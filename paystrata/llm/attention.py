"""A multiple-instance classifier with gated attention pooling (Ilse, Tomczak and Welling, ICML 2018)."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

HIDDEN, ATTENTION = 32, 16
BATCH_SIZE = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _PoolingOutput(NamedTuple):
    content: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    bags: np.ndarray
    chances: np.ndarray


class AttentionModel(NamedTuple):
    """An instance x is encoded as h = tanh(x E + e) and weighted by a softmax over (tanh(h V) * sigmoid(h U)) w.

    The probability of label 1 is a logistic function of the weighted sum of the bag's encodings.
    """

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, chunks: Iterable[np.ndarray]) -> tuple[float, np.ndarray]:
        """Return the probability of label 1 and the per-instance attention weights for one bag, passed in chunks."""
        hidden = np.concatenate([self._encode(chunk) for chunk in chunks])
        pooled = self._pool(hidden, np.array([len(hidden)]))
        return float(pooled.chances[0]), pooled.weights

    def gradient(
        self, bags: Sequence[np.ndarray], labels: np.ndarray
    ) -> "AttentionModel":
        """Return the gradient of the mean cross-entropy loss for each parameter, as an ``AttentionModel``."""
        instances = np.concatenate(bags)
        sizes = np.array([len(bag) for bag in bags])
        hidden = self._encode(instances)
        content, gate, weights, pooled, probabilities = self._pool(hidden, sizes)
        errors = ((probabilities - labels) / len(bags)).astype(hidden.dtype)
        weighted_errors = errors.repeat(sizes) * weights
        d_logits = weighted_errors * (
            hidden @ self.output - (pooled @ self.output).repeat(sizes)
        )
        d_gated = np.outer(d_logits, self.attention)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_hidden = (
            np.outer(weighted_errors, self.output)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_encoding = d_hidden * (1 - hidden**2)
        return AttentionModel(
            encoder=instances.T @ d_encoding,
            encoder_bias=d_encoding.sum(axis=0),
            content=hidden.T @ d_content,
            gate=hidden.T @ d_gate,
            attention=d_logits @ (content * gate),
            output=errors @ pooled,
            output_bias=errors.sum(keepdims=True),
        )

    def _encode(self, instances: np.ndarray) -> np.ndarray:
        return np.tanh(instances @ self.encoder + self.encoder_bias)

    def _pool(self, hidden: np.ndarray, sizes: np.ndarray) -> _PoolingOutput:
        offsets = sizes.cumsum() - sizes
        content = np.tanh(hidden @ self.content)
        gate = _sigmoid(hidden @ self.gate)
        logits = (content * gate) @ self.attention
        weights = np.exp(logits - np.maximum.reduceat(logits, offsets).repeat(sizes))
        weights /= np.add.reduceat(weights, offsets).repeat(sizes)
        pooled = np.add.reduceat(weights[:, None] * hidden, offsets)
        return _PoolingOutput(
            content,
            gate,
            weights,
            pooled,
            _sigmoid((pooled @ self.output + self.output_bias).astype(float)),
        )


def fit_attention(
    bags: Sequence[np.ndarray],
    labels: np.ndarray,
    n_features: int,
    steps: int,
    seed: int,
) -> AttentionModel:
    """Train on bags of instances with ``n_features`` features, using Adam with linear learning rate decay.

    If either class is missing, the model predicts the smoothed prior of label 1 for every bag.
    """
    rng = np.random.default_rng(seed)
    n_positives = int(labels.sum())
    initial_model = AttentionModel(
        encoder=rng.normal(0, n_features**-0.5, (n_features, HIDDEN)),
        encoder_bias=np.zeros(HIDDEN),
        content=rng.normal(0, HIDDEN**-0.5, (HIDDEN, ATTENTION)),
        gate=rng.normal(0, HIDDEN**-0.5, (HIDDEN, ATTENTION)),
        attention=np.zeros(ATTENTION),
        output=np.zeros(HIDDEN),
        output_bias=np.log([(n_positives + 1) / (len(labels) - n_positives + 1)]),
    )
    model = AttentionModel(*[param.astype(np.float32) for param in initial_model])
    if n_positives in (0, len(labels)):
        return model
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(bags), size=BATCH_SIZE)
        grads = model.gradient(
            [bags[index] for index in batch_indices], labels[batch_indices]
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            grad += WEIGHT_DECAY * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
