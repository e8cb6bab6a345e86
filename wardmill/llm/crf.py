"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira 2001).

Each token has a *type*, a small integer id, and each type has a fixed set of features. A label's score at a token
is the sum of the weights of the features within ``REACH`` tokens, with separate weights per relative position.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wardmill.llm.arrays import lengths_to_offsets, offsets_to_segment_ids

REACH = 3

# The padding token type for positions before and after a sequence.
OUTSIDE = 0

# Limits memory use: each time step holds a score for every label pair in every sequence of the batch.
_SEQUENCES_AT_ONCE = 512


class PackedSequences:
    """Token types in time-major order: the first token of every sequence, then the second, and so on.

    Sequences are sorted by descending length, so those active at each step are a prefix of the previous step's.
    """

    def __init__(self, types: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        step_offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        step_ids = offsets_to_segment_ids(step_offsets)
        seq_ids = longest_first[np.arange(len(types)) - step_offsets[step_ids]]
        self.tokens = offsets[seq_ids] + step_ids
        self.first = slice(0, np.count_nonzero(lengths))
        self.steps = [
            (
                slice(prev_start + batch_start, prev_start + batch_end),
                slice(start + batch_start, start + batch_end),
            )
            for (prev_start, _), (start, end) in pairwise(
                pairwise(step_offsets.tolist())
            )
            for batch_start, batch_end in pairwise(
                [*range(0, end - start, _SEQUENCES_AT_ONCE), end - start]
            )
        ]
        positions = self.tokens + REACH * (seq_ids + 1)
        padded = np.full(len(types) + REACH * (len(lengths) + 1), OUTSIDE, np.int64)
        padded[positions] = types[self.tokens]
        self.context = [
            padded[positions + distance] for distance in range(-REACH, REACH + 1)
        ]


@dataclass(frozen=True)
class Field:
    """CRF weights: emissions (by relative position, token type and label), label transitions and start labels."""

    emissions: np.ndarray
    transitions: np.ndarray
    openings: np.ndarray

    def scores(self, sequences: PackedSequences) -> np.ndarray:
        scores = np.zeros(
            (len(sequences.tokens), len(self.openings)), self.emissions.dtype
        )
        scores[sequences.first] = self.openings
        for weights, types in zip(self.emissions, sequences.context):
            scores += weights.take(types, axis=0)
        return scores

    def decode(self, sequences: PackedSequences) -> np.ndarray:
        """Run Viterbi decoding on each sequence and return the labels in the original token order."""
        path_scores = np.ascontiguousarray(self.scores(sequences).T)
        transitions = self.transitions[:, :, None]
        for prev, curr in sequences.steps:
            path_scores[:, curr] += np.maximum.reduce(
                path_scores[:, None, prev] + transitions
            )
        # Backtracking needs no stored backpointers, since only the chosen label's predecessor is required.
        path_scores = np.ascontiguousarray(path_scores.T)
        incoming = np.ascontiguousarray(self.transitions.T)
        labels = path_scores.argmax(axis=1)
        for prev, curr in reversed(sequences.steps):
            labels[prev] = (
                path_scores[prev] + incoming.take(labels[curr], axis=0)
            ).argmax(axis=1)
        unpacked_labels = np.empty_like(labels)
        unpacked_labels[sequences.tokens] = labels
        return unpacked_labels

    def expectations(
        self, sequences: PackedSequences, scores: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run forward-backward to get the log partition function, label marginals and expected transition counts."""
        max_scores = scores.max(axis=1, keepdims=True)
        exp_scores = np.exp(scores - max_scores)
        exp_transitions = np.exp(self.transitions)
        forward = exp_scores.copy()
        scales = exp_scores.sum(axis=1, keepdims=True)
        forward[sequences.first] /= scales[sequences.first]
        for prev, curr in sequences.steps:
            forward[curr] *= forward[prev] @ exp_transitions
            scales[curr] = forward[curr].sum(axis=1, keepdims=True)
            forward[curr] /= scales[curr]
        backward = np.ones_like(forward)
        transitions = np.zeros_like(exp_transitions)
        for prev, curr in reversed(sequences.steps):
            weighted_backward = exp_scores[curr] * backward[curr] / scales[curr]
            backward[prev] = weighted_backward @ exp_transitions.T
            transitions += forward[prev].T @ weighted_backward
        return (
            np.log(scales).sum() + max_scores.sum(),
            forward * backward,
            transitions * exp_transitions,
        )


def fit_crf(
    sequences: PackedSequences,
    labels: np.ndarray,
    n_labels: int,
    features: np.ndarray,
    penalty: float,
    tolerance: float,
) -> Field:
    """Fit a CRF by minimising the negative log-likelihood plus ``penalty / 2`` times the sum of squared weights.

    ``features`` is a binary matrix with one row per token type. Training stops when the relative decrease in
    the objective is at most ``tolerance``.
    """
    labels = labels[sequences.tokens]
    one_hot = np.eye(n_labels)[labels]
    true_transitions = sum(
        one_hot[prev].T @ one_hot[curr] for prev, curr in sequences.steps
    )
    flat_indices = [
        (types[:, None] * n_labels + np.arange(n_labels)).ravel()
        for types in sequences.context
    ]

    def unpack_weights(weights: np.ndarray) -> Field:
        matrix = weights.reshape(-1, n_labels)
        feature_weights = matrix[n_labels + 1 :].reshape(
            len(flat_indices), -1, n_labels
        )
        return Field(
            features.astype(matrix.dtype) @ feature_weights,
            matrix[:n_labels],
            matrix[n_labels],
        )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        crf = unpack_weights(weights)
        scores = crf.scores(sequences)
        log_partition, marginals, transitions = crf.expectations(sequences, scores)
        loss = (
            log_partition
            - (scores * one_hot).sum()
            - (crf.transitions * true_transitions).sum()
        )
        errors = marginals - one_hot
        type_grads = [
            np.bincount(idx, errors.ravel(), len(features) * n_labels).reshape(
                -1, n_labels
            )
            for idx in flat_indices
        ]
        start_grad = errors[sequences.first].sum(axis=0)
        gradient = np.vstack(
            [transitions - true_transitions, start_grad, *(features.T @ type_grads)]
        )
        return (
            loss + penalty / 2 * np.square(weights).sum(),
            gradient.ravel() + penalty * weights,
        )

    n_weights = (n_labels + 1 + len(flat_indices) * features.shape[1]) * n_labels
    return unpack_weights(
        _minimise_lbfgs(objective, np.zeros(n_weights), tolerance).astype(np.float32)
    )


def _minimise_lbfgs(
    objective: Callable, point: np.ndarray, tolerance: float
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""

    def dot(left: np.ndarray, right: np.ndarray) -> float:
        return np.einsum("i,i", left, right)

    loss, gradient = objective(point)
    history = deque(maxlen=10)
    while gradient.any():
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(dot(step, direction) / dot(step, grad_delta))
            direction -= alphas[-1] * grad_delta
        step, grad_delta = (
            history[-1] if history else (gradient / abs(gradient).max(), gradient)
        )
        direction *= dot(step, grad_delta) / dot(grad_delta, grad_delta)
        for step, grad_delta in history:
            direction += (
                alphas.pop() - dot(grad_delta, direction) / dot(step, grad_delta)
            ) * step

        while not (trial := objective(point + direction))[0] <= loss + 1e-4 * dot(
            gradient, direction
        ):
            direction /= 2
        history.append((direction, trial[1] - gradient))
        improvement, point, (loss, gradient) = loss - trial[0], point + direction, trial
        if improvement <= tolerance * loss:
            break
    return point
