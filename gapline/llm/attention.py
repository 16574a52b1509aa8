"""Gated attention pooling over bags of instances (Ilse, Tomczak and Welling, 2018), which MLlib does not provide."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class AttentionOutput(NamedTuple):
    """Outputs of a forward pass. The first four fields are per instance and the last two are per bag."""

    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    representation: np.ndarray
    probability: np.ndarray


class GatedAttention(NamedTuple):
    """Weights for the instance encoder, gated attention layer and classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_inputs: int, hidden_dim: int, log_odds: float, rng: np.random.Generator
    ) -> GatedAttention:
        """Initialize a network with uniform attention that predicts ``log_odds`` for every bag."""

        def init_weights(fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, hidden_dim))

        zeros = np.zeros(hidden_dim)
        return cls(
            init_weights(n_inputs),
            zeros,
            init_weights(hidden_dim),
            init_weights(hidden_dim),
            zeros,
            zeros,
            np.array(log_odds),
        )

    def pool(self, instances: np.ndarray, bag_sizes: np.ndarray) -> AttentionOutput:
        """Run a forward pass over the bags concatenated in ``instances``. Bags must be non-empty."""
        offsets = bag_sizes.cumsum() - bag_sizes
        hidden = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(hidden @ self.content)
        gate = _sigmoid(hidden @ self.gate)
        logits = (content * gate) @ self.attention
        weights = np.exp(
            logits - np.maximum.reduceat(logits, offsets).repeat(bag_sizes)
        )
        attention = weights / np.add.reduceat(weights, offsets).repeat(bag_sizes)
        representation = np.add.reduceat(attention[:, None] * hidden, offsets)
        probability = _sigmoid(representation @ self.classifier + self.classifier_bias)
        return AttentionOutput(
            hidden, content, gate, attention, representation, probability
        )

    def gradient(
        self,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        bag_weights: np.ndarray | None = None,
    ) -> GatedAttention:
        """Compute the gradient of the mean log loss over bags, weighted by ``bag_weights`` if given."""
        hidden, content, gate, attention, representation, probability = self.pool(
            instances, bag_sizes
        )
        error = (probability - labels) * (
            1 / len(labels) if bag_weights is None else bag_weights
        )
        instance_error = error.repeat(bag_sizes) * attention
        grad_logits = instance_error * (
            hidden @ self.classifier
            - (representation @ self.classifier).repeat(bag_sizes)
        )
        grad_product = np.outer(grad_logits, self.attention)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_hidden = (
            np.outer(instance_error, self.classifier)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_encoded = grad_hidden * (1 - hidden**2)
        return GatedAttention(
            encoder=instances.T @ grad_encoded,
            encoder_bias=grad_encoded.sum(axis=0),
            content=hidden.T @ grad_content,
            gate=hidden.T @ grad_gate,
            attention=grad_logits @ (content * gate),
            classifier=error @ representation,
            classifier_bias=error.sum(),
        )

    def trained(
        self,
        bags: Sequence[np.ndarray],
        labels: np.ndarray,
        batches: np.ndarray,
        learning_rate: float,
        weight_decay: float,
    ) -> GatedAttention:
        """Return the network after one Adam step per row of bag indices in ``batches``, with linear learning rate decay.

        Weight decay applies only to the encoder weights. Attention must be able to concentrate on a few
        instances, or large bags would dilute it.
        """
        network = self
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in self] for _ in range(2)
        )
        for step, batch in enumerate(batches, start=1):
            # Deduplicate the sampled bags so that a batch is never larger than the full dataset.
            bag_indices, sample_counts = np.unique(batch, return_counts=True)
            batch_bags = [bags[index] for index in bag_indices]
            bag_sizes = np.array([len(bag) for bag in batch_bags])
            grads = network.gradient(
                np.concatenate(batch_bags),
                bag_sizes,
                labels[bag_indices],
                sample_counts / len(batch),
            )
            grads = grads._replace(
                encoder=grads.encoder + weight_decay * network.encoder
            )
            first_moments = [
                0.9 * m + 0.1 * grad for m, grad in zip(first_moments, grads)
            ]
            second_moments = [
                0.999 * v + 0.001 * grad**2 for v, grad in zip(second_moments, grads)
            ]
            step_size = (
                learning_rate
                * (1 - (step - 1) / len(batches))
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            updates = (
                step_size * m / (np.sqrt(v) + 1e-8)
                for m, v in zip(first_moments, second_moments)
            )
            network = GatedAttention(
                *(weight - update for weight, update in zip(network, updates))
            )
        return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
