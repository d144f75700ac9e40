"""Forward and backward passes of a bidirectional GRU with attention pooling.

Arrays are laid out as (step, direction, unit, window), so that each step works on contiguous
blocks and both directions are computed in one matrix multiplication.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_units: int, rng: np.random.Generator) -> Weights:
    """Initialize weights for the reset gate, update gate, candidate state, attention and output."""
    shapes = {
        "input": (2, 3 * n_units, n_inputs),
        "state": (2, 3 * n_units, n_units),
        "head": (2, 2 * n_units),
    }
    matrices = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    biases = {"gate_bias": np.zeros((2, 3 * n_units, 1)), "bias": np.zeros(1)}
    return {
        name: values.astype(np.float32) for name, values in (matrices | biases).items()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, inputs: np.ndarray, word_mask: np.ndarray, learning: bool = False
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Compute a logit per window of `inputs` (step, input, window), masking padding in attention.

    Also returns a backward function, valid only if `learning` is true, that maps the gradient of
    the loss with respect to the logits to its gradients with respect to the weights and inputs.
    """
    n_steps, _, n_windows = inputs.shape
    n = weights["state"].shape[-1]
    states = np.zeros((n_steps + 1, 2, n, n_windows), inputs.dtype)
    tape = []
    for step in range(n_steps):
        step_inputs, prev_state = np.stack([inputs[step], inputs[~step]]), states[step]
        input_proj = weights["input"] @ step_inputs
        input_proj += weights["gate_bias"]
        state_proj = weights["state"] @ prev_state
        gates = sigmoid(input_proj[:, : 2 * n] + state_proj[:, : 2 * n])
        candidate = np.tanh(
            input_proj[:, 2 * n :] + gates[:, :n] * state_proj[:, 2 * n :]
        )
        states[step + 1] = candidate + gates[:, n:] * (prev_state - candidate)
        if learning:
            tape.append((step_inputs, gates, candidate, state_proj[:, 2 * n :]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention_scores, step_logits = (weights["head"] @ outputs).transpose(1, 0, 2)
    attention = (
        np.exp(
            attention_scores
            - np.where(word_mask, attention_scores, -np.inf).max(axis=0)
        )
        * word_mask
    )
    attention /= attention.sum(axis=0)
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_head = np.stack(
            [d_step_logits * (step_logits - pooled), d_step_logits], axis=1
        )
        d_outputs = weights["head"].T @ d_head
        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "state", "gate_bias")
        }
        grads["head"] = np.tensordot(d_head, outputs, axes=([0, 2], [0, 2]))
        grads["bias"] = d_logits.sum(keepdims=True)

        d_inputs, d_state = np.zeros_like(inputs), 0
        for step, (step_inputs, gates, candidate, candidate_state_proj) in reversed(
            list(enumerate(tape))
        ):
            d_state = d_state + np.stack([d_outputs[step, :n], d_outputs[~step, n:]])
            d_candidate = d_state * (1 - gates[:, n:]) * (1 - candidate**2)
            d_gate_outputs = [
                d_candidate * candidate_state_proj,
                d_state * (states[step] - candidate),
            ]
            d_gates = np.concatenate(d_gate_outputs, axis=1) * gates * (1 - gates)
            d_input_proj = np.concatenate([d_gates, d_candidate], axis=1)
            d_state_proj = np.concatenate([d_gates, d_candidate * gates[:, :n]], axis=1)
            grads["input"] += d_input_proj @ step_inputs.mT
            grads["state"] += d_state_proj @ states[step].mT
            grads["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_forward_input, d_reverse_input = weights["input"].mT @ d_input_proj
            d_inputs[step] += d_forward_input
            d_inputs[~step] += d_reverse_input
            d_state = d_state * gates[:, n:] + weights["state"].mT @ d_state_proj
        return grads, d_inputs

    return pooled + weights["bias"], backward


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self.weights, self.n_steps = weights, 0
        self.moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, grads: Weights, learning_rate: float) -> None:
        self.n_steps += 1
        learning_rate *= (1 - 0.99**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        for name, (mean, mean_square) in self.moments.items():
            mean += 0.1 * (grads[name] - mean)
            mean_square += 0.01 * (grads[name] ** 2 - mean_square)
            self.weights[name] -= learning_rate * mean / (np.sqrt(mean_square) + 1e-8)
