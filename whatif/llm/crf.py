"""A linear-chain conditional random field (CRF), vectorized over a batch of sequences.

Arrays have one row per token, with sequences concatenated, and one column per label.
"""

import numpy as np

from whatif.llm.tasks import lengths_to_offsets

# Clip log potentials so that no label has zero probability and scaled messages do not underflow.
_MIN_LOG_POTENTIAL = -30.0


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return each token's row index in time-major order, and the offset of each time step.

    Sequences are sorted longest first, so those active at a step are a prefix of the previous step's.
    """
    rank = np.empty(len(lengths), np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    position = np.arange(lengths.sum()) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    offsets = lengths_to_offsets(np.bincount(position))
    return offsets[position] + np.repeat(rank, lengths), offsets.tolist()


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the exact label marginals for each token and the expected transition counts.

    ``emissions`` and ``transitions`` (from row to column) are log potentials.
    """
    packed_indices, offsets = _pack_sequences(lengths)
    potentials = np.empty_like(emissions)
    potentials[packed_indices] = emissions - emissions.max(axis=1, keepdims=True)
    np.exp(np.maximum(potentials, _MIN_LOG_POTENTIAL, out=potentials), out=potentials)
    transition_potentials = np.exp(transitions - transitions.max()).astype(
        emissions.dtype
    )
    ones = np.ones((len(transition_potentials), 1), emissions.dtype)
    steps = list(zip([0, *offsets], offsets, offsets[1:]))

    # Normalize each step to sum to 1, absorbing the scaling factor into its potentials.
    forward = np.ones_like(potentials)
    for prev_start, start, end in steps:
        step_forward = forward[start:end]
        step_potentials = potentials[start:end]
        if start:
            np.matmul(
                forward[prev_start : prev_start + end - start],
                transition_potentials,
                out=step_forward,
            )
        step_potentials /= (step_forward * step_potentials) @ ones
        step_forward *= step_potentials

    backward = np.ones_like(potentials)
    expected_counts = np.zeros(transition_potentials.shape)
    for prev_start, start, end in reversed(steps[1:]):
        weighted_backward = potentials[start:end] * backward[start:end]
        prev_rows = slice(prev_start, prev_start + end - start)
        np.matmul(weighted_backward, transition_potentials.T, out=backward[prev_rows])
        expected_counts += forward[prev_rows].T @ weighted_backward
    forward *= backward
    return forward[packed_indices], expected_counts * transition_potentials


def loss_gradients(
    emissions: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the emission and transition gradients of the negative log-likelihood of ``labels``."""
    emission_grad, transition_grad = forward_backward(emissions, transitions, lengths)
    emission_grad[np.arange(len(labels)), labels] -= 1
    non_start_indices = np.setdiff1d(
        np.arange(len(labels)), lengths_to_offsets(lengths)
    )
    np.subtract.at(
        transition_grad, (labels[non_start_indices - 1], labels[non_start_indices]), 1
    )
    return emission_grad, transition_grad
