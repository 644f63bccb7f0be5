"""Batched Viterbi and forward-backward algorithms for a linear-chain model.

``emissions`` has one row per token and one column per tag. Sequence ``i`` holds the tokens from
``offsets[i]`` to ``offsets[i + 1]``, and ``transitions[a, b]`` scores tag ``b`` after tag ``a``. Each timestep
is vectorised over all sequences that are long enough, so no padding is needed.
"""

import numpy as np


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Return token indices grouped by timestep, starting at each sequence's second token."""
    lengths = np.diff(offsets)
    sorted_starts = offsets[np.argsort(-lengths, kind="stable")]
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))
    return [
        sorted_starts[:n] + step for step, n in enumerate(n_active[1:-1].tolist(), 1)
    ]


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each token's tag on the highest-scoring path through its sequence."""
    timesteps = _indices_by_timestep(offsets)
    path_scores = emissions.copy()
    for indices in timesteps:
        prev_scores = np.ascontiguousarray(path_scores[indices - 1].T)
        path_scores[indices] += (
            (prev_scores[:, None, :] + transitions[:, :, None]).max(axis=0).T
        )
    tags = path_scores.argmax(axis=1)
    incoming_transitions = np.ascontiguousarray(transitions.T)
    for indices in reversed(timesteps):
        tags[indices - 1] = (
            path_scores[indices - 1] + incoming_transitions[tags[indices]]
        ).argmax(axis=1)
    return tags


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal tag probabilities per token and the expected transition counts."""
    timesteps = _indices_by_timestep(offsets)
    exp_transitions = np.exp(transitions.astype(float))
    exp_emissions = np.exp(
        emissions - emissions.max(axis=1, keepdims=True), dtype=float
    )
    forward = exp_emissions / exp_emissions.sum(axis=1, keepdims=True)
    scale = np.ones((len(exp_emissions), 1))
    for indices in timesteps:
        unnormalised = forward[indices - 1] @ exp_transitions * exp_emissions[indices]
        scale[indices] = unnormalised.sum(axis=1, keepdims=True)
        forward[indices] = unnormalised / scale[indices]
    backward = np.ones_like(exp_emissions)
    pairwise_sums = np.zeros_like(exp_transitions)
    for indices in reversed(timesteps):
        weighted_backward = backward[indices] * exp_emissions[indices] / scale[indices]
        backward[indices - 1] = weighted_backward @ exp_transitions.T
        pairwise_sums += forward[indices - 1].T @ weighted_backward
    return forward * backward, pairwise_sums * exp_transitions
