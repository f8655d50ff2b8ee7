"""Gated-attention multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each bag of instances x has a single label. The network learns which instances determine it:

    h = tanh(x E + e)                              instance embedding
    a = softmax(w . (tanh(h V) * sigmoid(h U)))    attention weight within the bag
    p = sigmoid(c . sum(a * h) + b)                bag score

Bags are stored as ragged arrays of rows and must be non-empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from postpulse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

_ENCODING_WIDTH, _ATTENTION_WIDTH = 24, 12
_STEPS, _BAGS_PER_STEP = 600, 96
_LEARNING_RATE, _WEIGHT_PENALTY = 0.02, 2e-4


class _ForwardPass(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """The network parameters E, e, V, U, w, c and b, in that order."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    salience: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, rng: np.random.Generator) -> AttentionNetwork:
        """Initialise a network with a zero output layer, so every bag scores 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        dim, attn_dim = _ENCODING_WIDTH, _ATTENTION_WIDTH
        attention = (
            init_weights(dim, attn_dim),
            init_weights(dim, attn_dim),
            init_weights(attn_dim),
        )
        encoder = init_weights(num_features, dim), np.zeros(dim)
        return cls(*encoder, *attention, np.zeros(dim), np.zeros(1))

    @classmethod
    def fit(
        cls,
        offsets: np.ndarray,
        instances: np.ndarray,
        labels: np.ndarray,
        seed: int = 0,
    ) -> AttentionNetwork:
        """Minimise the L2-regularised log loss with Adam on random mini-batches of bags."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(instances.shape[1], rng)
        if not len(labels):
            return network
        sizes = np.diff(offsets)
        means = instances.mean(axis=0, dtype=float)
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in network
        ]
        for step in range(1, _STEPS + 1):
            bag_idx = rng.integers(
                len(labels), size=min(_BAGS_PER_STEP, 2 * len(labels))
            )
            batch = instances[concat_ranges(offsets[bag_idx], sizes[bag_idx])] - means
            grads = network.gradient(
                lengths_to_offsets(sizes[bag_idx]), batch, labels[bag_idx]
            )
            lr = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            # Don't regularise the attention weights: their gradients are so small that the
            # penalty would drive them to zero.
            grads = grads._replace(
                encoder=grads.encoder + _WEIGHT_PENALTY * network.encoder,
                output=grads.output + _WEIGHT_PENALTY * network.output,
            )
            for weights, grad, (exp_avg, exp_avg_sq) in zip(
                network, grads, moments, strict=True
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                weights -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
        return network._replace(
            encoder_bias=network.encoder_bias - means @ network.encoder
        )

    def apply(self, offsets: np.ndarray, instances: np.ndarray) -> _ForwardPass:
        """Run the forward pass, returning attention weights, bag scores and activations."""
        starts = offsets[:-1]
        bag_idx = offsets_to_row_indices(offsets)
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.salience
        attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_idx])
        attention /= np.add.reduceat(attention, starts)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ self.output + self.output_bias)
        return _ForwardPass(encoded, content, gate, attention, pooled, scores)

    def gradient(
        self, offsets: np.ndarray, instances: np.ndarray, labels: np.ndarray
    ) -> AttentionNetwork:
        """Compute the gradient of the mean log loss with respect to every parameter."""
        encoded, content, gate, attention, pooled, scores = self.apply(
            offsets, instances
        )
        bag_idx = offsets_to_row_indices(offsets)
        errors = (scores - labels) / len(labels)
        weighted_errors = errors[bag_idx] * attention
        d_logits = weighted_errors * (
            encoded @ self.output - (pooled @ self.output)[bag_idx]
        )
        d_gated = np.outer(d_logits, self.salience)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_via_attention = d_content @ self.content.T + d_gate @ self.gate.T
        d_encoding = (np.outer(weighted_errors, self.output) + d_via_attention) * (
            1 - encoded**2
        )
        return AttentionNetwork(
            encoder=instances.T @ d_encoding,
            encoder_bias=d_encoding.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            salience=d_logits @ (content * gate),
            output=errors @ pooled,
            output_bias=errors.sum(keepdims=True),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
