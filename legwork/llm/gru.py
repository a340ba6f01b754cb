"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (steps, features, windows). The two directions are stacked on a separate axis and
computed in one pass.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

# Maps the loss gradient with respect to the logits to the weight and input gradients.
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights and zero biases. Gate rows are ordered reset, update, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    biases = {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {
        name: values.astype(np.float32) for name, values in (weights | biases).items()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result *= 0.5
    result += 0.5
    return result


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Return each window's logit and the backward function. `mask` is false at padding steps."""
    n_steps, _, n_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)

    def compute_gates(step: int) -> tuple[np.ndarray, ...]:
        x_proj = weights["input"] @ bidir_inputs[step]
        x_proj += weights["gate_bias"]
        h_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        recurrent_term = h_proj[:, 2 * hidden_size :]
        return (
            reset,
            update,
            recurrent_term,
            np.tanh(x_proj[:, 2 * hidden_size :] + reset * recurrent_term),
        )

    states = np.zeros((n_steps + 1, 2, hidden_size, n_windows), inputs.dtype)
    for step in range(n_steps):
        _, update, _, candidate = compute_gates(step)
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention_scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ outputs
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = (attention * d_logits)[:, None]
        d_attention_scores = d_step_logits * (step_logits - pooled)[:, None]
        d_outputs = weights["output"][:, None] * d_step_logits
        d_outputs += weights["attention"][:, None] * d_attention_scores
        d_states = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )

        d_x_proj, d_h_proj = np.empty(
            (2, n_steps, 2, 3 * hidden_size, n_windows), inputs.dtype
        )
        d_carry = 0
        for step in reversed(range(n_steps)):
            reset, update, recurrent_term, candidate = compute_gates(step)
            d_state = d_states[step] + d_carry
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            d_x_proj[step] = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_h_proj[step] = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            d_carry = (
                d_state * update + _transpose(weights["recurrent"]) @ d_h_proj[step]
            )

        gradients = {
            "input": (d_x_proj @ _transpose(bidir_inputs)).sum(axis=0),
            "recurrent": (d_h_proj @ _transpose(states[:-1])).sum(axis=0),
            "gate_bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "attention": (outputs * d_attention_scores).sum(axis=(0, 2)),
            "output": (outputs * d_step_logits).sum(axis=(0, 2)),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_bidir_inputs = _transpose(weights["input"]) @ d_x_proj
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


class Adam:
    """Adam optimizer (Kingma and Ba) with the default decay rates. Updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected update to the weights."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(-1, -2)
