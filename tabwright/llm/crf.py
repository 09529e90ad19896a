"""Linear-chain conditional random field (CRF) with forward-backward inference and AdaGrad training."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tabwright.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

_FEATURE_LEARNING_RATE = 0.05
_TRANSITION_LEARNING_RATE = 0.5

# Dampens a feature's first updates, so that a single rare word cannot give it a large weight.
_ADAGRAD_INITIAL_ACCUMULATOR = 0.1


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with emission scores `weights[label, feature]` and transition scores `transitions[label, next]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, features: RaggedArray) -> np.ndarray:
        """Return each word's emission score per label, given one row of feature indices per word."""
        label_scores = [
            RaggedArray(row[features.values], features.offsets).sums()
            for row in self.weights
        ]
        return np.stack(label_scores, axis=1)

    def forward_backward(self, scores: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's posterior label marginals and the expected transition counts.

        All sequences are processed as one batch. They are packed in position-major order, longest
        first, so that each time step operates on a contiguous block.
        """
        packed_indices, step_offsets = _position_major_layout(scores.lengths)
        potentials = np.exp(self.transitions - self.transitions.max())
        beliefs = np.empty_like(scores.values)
        beliefs[packed_indices] = np.exp(
            scores.values - scores.values.max(axis=1, keepdims=True)
        )
        predicted = np.empty_like(beliefs)
        ones = np.ones_like(potentials)
        step_bounds = list(zip(step_offsets, step_offsets[1:], step_offsets[2:]))

        initial = beliefs[: np.count_nonzero(scores.lengths)]
        initial /= initial @ ones
        for prev_start, start, end in step_bounds:
            current = beliefs[start:end]
            current *= np.dot(
                beliefs[prev_start : prev_start + end - start],
                potentials,
                out=predicted[start:end],
            )
            current /= np.dot(current, ones)

        pairwise_sums = np.zeros_like(potentials)
        for prev_start, start, end in reversed(step_bounds):
            previous = beliefs[prev_start : prev_start + end - start]
            posterior_ratio = beliefs[start:end] / predicted[start:end]
            pairwise_sums += np.dot(previous.T, posterior_ratio)
            previous *= np.dot(posterior_ratio, potentials.T)
        return beliefs[packed_indices], pairwise_sums * potentials


def _position_major_layout(lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return each word's index in the position-major layout, and the offset of each time step."""
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    return step_offsets[positions] + np.repeat(rank, lengths), step_offsets.tolist()


def compute_gradients(
    crf: LinearChainCrf, features: RaggedArray, labels: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients for the weights and transitions, given labeled sequences."""
    marginals, expected_counts = crf.forward_backward(
        RaggedArray(crf.word_scores(features), labels.offsets)
    )
    errors = np.eye(len(expected_counts))[labels.values] - marginals
    word_indices = features.rows()
    num_features = crf.weights.shape[1]
    weight_gradients = [
        np.bincount(features.values, error[word_indices], num_features)
        for error in errors.T
    ]

    sequence_ids = labels.rows()
    observed_counts = np.zeros_like(expected_counts)
    pair_starts = np.flatnonzero(sequence_ids[1:] == sequence_ids[:-1])
    np.add.at(
        observed_counts, (labels.values[pair_starts], labels.values[pair_starts + 1]), 1
    )
    return np.array(weight_gradients, np.float32), observed_counts - expected_counts


def train_crf(
    batches: Iterable[tuple[RaggedArray, RaggedArray]],
    num_labels: int,
    num_features: int,
) -> LinearChainCrf:
    """Maximize the log-likelihood with AdaGrad over batches of (features per word, labels per sequence)."""
    crf = LinearChainCrf(
        np.zeros((num_labels, num_features), np.float32),
        np.zeros((num_labels, num_labels), np.float32),
    )
    params = (crf.weights, crf.transitions)
    learning_rates = (_FEATURE_LEARNING_RATE, _TRANSITION_LEARNING_RATE)
    accumulators = [
        np.full_like(param, _ADAGRAD_INITIAL_ACCUMULATOR) for param in params
    ]
    for batch in batches:
        for param, lr, accumulator, grad in zip(
            params, learning_rates, accumulators, compute_gradients(crf, *batch)
        ):
            accumulator += grad * grad
            param += lr * grad / np.sqrt(accumulator)
    return crf
