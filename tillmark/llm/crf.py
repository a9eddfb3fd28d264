"""Batched inference for a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Tokens are concatenated and scored by `emissions[token, label]` and `transitions[label, next label]`.
A mask marks the active tokens, whose labels are inferred. All other tokens, which must include the
first and last, are fixed to label 0. Each contiguous run of active tokens is an independent chain,
and each timestep is vectorized across all chains.
"""

from functools import reduce

import numpy as np

OUTSIDE = 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each contiguous run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def _get_timestep_indices(is_active: np.ndarray) -> list[np.ndarray]:
    """Group token indices by timestep: the first token of every chain, then the second, and so on."""
    timesteps = []
    indices = find_true_runs(is_active)[0]
    while len(indices):
        timesteps.append(indices)
        indices = indices[is_active[indices + 1]] + 1
    return timesteps


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, is_active: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    exp_emissions[~is_active] = np.arange(len(transitions)) == OUTSIDE
    forward = exp_emissions.copy()
    backward = exp_emissions.copy()
    timesteps = _get_timestep_indices(is_active)
    for indices in timesteps:
        unnormalized = forward[indices - 1] @ exp_transitions * exp_emissions[indices]
        forward[indices] = unnormalized / unnormalized.sum(axis=1, keepdims=True)
    for indices in reversed(timesteps):
        unnormalized = (
            backward[indices + 1] @ exp_transitions.T * exp_emissions[indices]
        )
        backward[indices] = unnormalized / unnormalized.sum(axis=1, keepdims=True)

    joint = forward[:-1] @ exp_transitions * backward[1:]
    totals = joint.sum(axis=1, keepdims=True)
    return np.vstack([exp_emissions[:1], joint / totals]), exp_transitions * (
        forward[:-1].T @ (backward[1:] / totals)
    )


def _find_span_candidates(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens in any span where other labels could outscore labeling the whole span 0.

    A token's score gain is bounded above by that of its best label plus the best transition into that
    label. Prefix sums of these bounds give the maximum-sum span containing each token.
    """
    transition_gains = transitions - transitions[OUTSIDE, OUTSIDE]
    best_non_outside = reduce(
        np.maximum, (emissions + transition_gains.max(axis=0)).T[OUTSIDE + 1 :]
    )
    prefix_sums = np.concatenate(
        [[0], np.cumsum(best_non_outside - emissions[:, OUTSIDE], dtype=float)]
    )
    max_span_gains = np.maximum.accumulate(prefix_sums[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(prefix_sums[:-1])
    return max_span_gains + transition_gains[:, OUTSIDE].max() > 0


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, is_active: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring label sequence.

    Tokens that must have label 0 on the best path are pruned first. This does not change the result
    and keeps the chains short regardless of text length.
    """
    timesteps = (
        _get_timestep_indices(is_active & _find_span_candidates(emissions, transitions))
        if len(transitions) > 1
        else []
    )
    best_scores = np.empty_like(emissions)
    for step, indices in enumerate(timesteps):
        incoming = (
            (best_scores[indices - 1, :, None] + transitions).max(axis=1)
            if step
            else transitions[OUTSIDE]
        )
        scores = incoming + emissions[indices]
        best_scores[indices] = scores - scores.max(axis=1, keepdims=True)

    labels = np.full(len(emissions), OUTSIDE)
    for indices in reversed(timesteps):
        labels[indices] = (
            best_scores[indices] + transitions[:, labels[indices + 1]].T
        ).argmax(axis=1)
    return labels
