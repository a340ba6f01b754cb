"""Forward-backward algorithm for linear-chain CRFs, over sequences concatenated in one array.

`potentials` has shape (labels, positions), and `transitions[a, b]` is the potential of label b
following label a. All potentials are positive. `start_mask` marks each sequence's first position.
"""

from __future__ import annotations

import numpy as np

_LANE_STEPS = 128


def compute_marginals(
    potentials: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each label at each position, given its full sequence."""
    alpha, beta = _forward_backward(potentials, transitions, start_mask)
    joint = alpha * potentials * beta
    return joint / joint.sum(axis=0)


def compute_expectations(
    potentials: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals and the expected transition counts."""
    alpha, beta = _forward_backward(potentials, transitions, start_mask)
    prefix_scores = alpha * potentials
    suffix_scores = potentials * beta
    left = prefix_scores[:, :-1]
    right = suffix_scores[:, 1:]
    weight = ~start_mask[1:] / (left * (transitions @ right)).sum(axis=0)
    joint = prefix_scores * beta
    return joint / joint.sum(axis=0), transitions * ((left * weight) @ right.T)


def _forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    end_mask = np.roll(start_mask, -1)
    backward = _forward_messages(potentials[:, ::-1], transitions, end_mask[::-1])
    return _forward_messages(potentials, transitions.T, start_mask), backward[:, ::-1]


def _forward_messages(
    potentials: np.ndarray, step_matrix: np.ndarray, start_mask: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position, excluding its own potential.

    Positions are split into fixed-length lanes for vectorization. Each sweep initializes a lane
    with the final message of the previous lane, until these boundary messages converge. The result
    matches a sequential pass. Dependence on distant positions decays quickly, so two sweeps are
    usually enough.
    """
    n_labels, n_positions = potentials.shape
    padding = -n_positions % _LANE_STEPS
    padded = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    step_potentials = np.ascontiguousarray(
        padded.reshape(n_labels, -1, _LANE_STEPS).transpose(2, 0, 1)
    )
    reset_masks = np.pad(start_mask, (0, padding)).reshape(-1, _LANE_STEPS).T.copy()

    messages = np.empty_like(step_potentials)
    initial_messages = np.ones_like(step_potentials[0])
    for _ in range(initial_messages.shape[1]):
        message = initial_messages
        for step, (potential, reset_mask) in enumerate(
            zip(step_potentials, reset_masks)
        ):
            messages[step] = np.where(reset_mask, 1, message)
            message = step_matrix @ (messages[step] * potential)
            message /= message.sum(axis=0)
        if np.allclose(message[:, :-1], initial_messages[:, 1:], rtol=1e-5, atol=0):
            break
        initial_messages[:, 1:] = message[:, :-1]
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]
