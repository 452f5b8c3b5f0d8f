"""A linear-chain conditional random field (CRF) for BIO tagging (begin, inside, outside).

Sequences are concatenated, and each timestep is vectorised across all of them. Every sequence is treated as if
padded with an OUTSIDE token at both ends.
"""

from collections.abc import Iterator

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
_FORBIDDEN_SCORE = -1e4


def train(
    features: np.ndarray,
    tags: np.ndarray,
    lengths: np.ndarray,
    num_features: int,
    l2: float = 0.3,
    num_steps: int = 60,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights [tag, feature] and transitions [from, to] by maximising the L2-regularised conditional likelihood.

    `features` has shape [template, token], with values below `num_features`. Training uses full-batch AdaGrad.
    """
    active_features, feature_indices = np.unique(features, return_inverse=True)
    prev_tags = np.roll(tags, 1)
    prev_tags[np.cumsum(lengths) - lengths] = OUTSIDE
    observed_counts = np.zeros((3, 3))
    np.add.at(observed_counts, (prev_tags, tags), 1)
    np.add.at(observed_counts, (tags[np.cumsum(lengths) - 1], OUTSIDE), 1)

    weights = np.zeros((3, len(active_features)))
    transitions = np.zeros((3, 3))
    squared_grad_sums = np.ones_like(weights), np.ones_like(transitions)
    for _ in range(num_steps):
        transitions[OUTSIDE, INSIDE] = _FORBIDDEN_SCORE
        marginals, expected_counts = compute_marginals(
            compute_emissions(weights, feature_indices), transitions, lengths
        )
        residuals = np.eye(3)[tags] - marginals
        weight_grads = np.stack(
            [
                np.bincount(
                    feature_indices.ravel(), np.tile(column, len(feature_indices))
                )
                for column in residuals.T
            ]
        )
        for params, likelihood_grad, squared_grad_sum in zip(
            (weights, transitions),
            (weight_grads, observed_counts - expected_counts),
            squared_grad_sums,
        ):
            gradient = likelihood_grad - l2 * params
            squared_grad_sum += gradient * gradient
            params += gradient / np.sqrt(squared_grad_sum)
    transitions[OUTSIDE, INSIDE] = _FORBIDDEN_SCORE
    dense_weights = np.zeros((3, num_features), np.float32)
    dense_weights[:, active_features] = weights
    return dense_weights, transitions


def compute_emissions(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute emission scores with shape [token, tag]."""
    return np.stack(
        [tag_weights.take(features).sum(axis=0) for tag_weights in weights], axis=1
    )


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    transition_potentials = np.exp(transitions)
    ends = np.cumsum(lengths)
    timesteps = list(_iter_timestep_indices(lengths))
    prev_alpha = np.tile(np.eye(3)[OUTSIDE], (len(scores), 1))
    for indices in timesteps[1:]:
        prev_alpha[indices] = _normalize_rows(
            prev_alpha[indices - 1] @ transition_potentials * potentials[indices - 1]
        )
    beta = np.tile(transition_potentials[:, OUTSIDE], (len(scores), 1))
    for indices in reversed(timesteps[1:]):
        beta[indices - 1] = _normalize_rows(
            (beta[indices] * potentials[indices]) @ transition_potentials.T
        )
    joint = prev_alpha @ transition_potentials * potentials * beta
    normalizer = joint.sum(axis=1, keepdims=True)
    expected_counts = transition_potentials * (
        prev_alpha.T @ (potentials * beta / normalizer)
    )
    expected_counts[:, OUTSIDE] += (joint / normalizer)[ends - 1].sum(axis=0)
    return joint / normalizer, expected_counts


def decode(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags for all sequences, pruning tokens that must be OUTSIDE.

    Tokens whose OUTSIDE score margin exceeds the maximum possible transition gain are OUTSIDE on every optimal path.
    They split the chain into independent segments, so running Viterbi on just those segments is still exact.
    """
    via_entity = (transitions[:, 1:, None] + transitions[None, 1:, :]).max(axis=1)
    # Relabelling a token OUTSIDE forces a following INSIDE tag to become BEGIN, so include that token's cost.
    via_outside = (
        transitions[:, OUTSIDE, None] + transitions[OUTSIDE, [OUTSIDE, BEGIN, BEGIN]]
    )
    relabel_cost = (
        scores[:, INSIDE]
        - scores[:, BEGIN]
        + (transitions[INSIDE] - transitions[BEGIN]).max()
    )
    max_gain = (via_entity - via_outside).max() + np.maximum(
        np.roll(relabel_cost, -1), 0
    )
    candidates = np.flatnonzero(
        scores[:, OUTSIDE] - np.maximum(scores[:, BEGIN], scores[:, INSIDE]) <= max_gain
    )
    sequence_ids = np.searchsorted(np.cumsum(lengths), candidates, "right")
    segment_starts = np.flatnonzero(np.diff(candidates + sequence_ids, prepend=-2) != 1)
    tags = np.full(len(scores), OUTSIDE, np.int8)
    tags[candidates] = viterbi(
        scores[candidates], transitions, np.diff(segment_starts, append=len(candidates))
    )
    return tags


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags for each sequence. Sequences must be non-empty."""
    timesteps = list(_iter_timestep_indices(lengths))
    last_indices = np.cumsum(lengths) - 1
    best_scores = scores + transitions[OUTSIDE]
    backpointers = np.zeros(scores.shape, np.int8)
    for indices in timesteps[1:]:
        path_scores = best_scores[indices - 1][:, :, None] + transitions
        best_scores[indices], backpointers[indices] = scores[indices] + path_scores.max(
            axis=1
        ), path_scores.argmax(axis=1)
    tags = np.zeros(len(scores), np.int8)
    tags[last_indices] = (best_scores[last_indices] + transitions[:, OUTSIDE]).argmax(
        axis=1
    )
    for indices in reversed(timesteps[1:]):
        tags[indices - 1] = backpointers[indices, tags[indices]]
    return tags


def _iter_timestep_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield token indices per timestep: the first token of every sequence, then the second, and so on."""
    ends = np.cumsum(lengths)
    indices = ends - lengths
    while (is_active := indices < ends).any():
        indices = indices[is_active]
        ends = ends[is_active]
        yield indices
        indices = indices + 1


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
