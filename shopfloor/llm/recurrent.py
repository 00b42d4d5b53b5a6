"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (step, feature, window), so each gate is a contiguous block. Both directions are
computed together, stacked on an extra axis after the step axis.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]

_ATTENTION_UNITS = 8
_MASK_VALUE = np.float32(-1e4)


def initial_weights(num_features: int, units: int, rng: np.random.Generator) -> Weights:
    """Return randomly initialised weights for ``units`` hidden units per direction."""

    def init_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": init_normal(2, 3 * units, num_features),
        "recurrent": init_normal(2, 3 * units, units) / 2,
        "gate_bias": np.zeros((2, 3 * units, 1), np.float32),
        "attention": init_normal(_ATTENTION_UNITS, 2 * units),
        "query": init_normal(_ATTENTION_UNITS),
        "output": init_normal(2 * units),
        "bias": np.zeros(1, np.float32),
    }


def clip_spectral_norm(weights: Weights) -> None:
    """Rescale each gate's recurrent matrix to a spectral norm <= 1 (Miller and Hardt, 2019).

    Without clipping, training makes the network unstable, so weak inputs can saturate the output.
    This is rare in any single window, but shows up across the thousands of windows in a long text.
    """
    units = weights["recurrent"].shape[2]
    gates = weights["recurrent"].reshape(-1, units, units)
    gates /= np.maximum(np.linalg.norm(gates, 2, axis=(1, 2), keepdims=True), 1)


class ForwardPass:
    """A forward pass over a batch of windows, exposing ``logits`` and on-demand gradients.

    ``mask`` has shape (step, window) and is true for non-padding inputs.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        num_steps, _, num_windows = inputs.shape
        units = weights["recurrent"].shape[2]
        self._weights, self._units = weights, units
        self._inputs = np.stack((inputs, inputs[::-1]), axis=1)
        self._states = np.zeros((num_steps + 1, 2, units, num_windows), inputs.dtype)
        for step in range(num_steps):
            _, update, candidate, _ = self._gates(step)
            self._states[step + 1] = candidate + update * (
                self._states[step] - candidate
            )

        self._both = np.concatenate(
            (self._states[1:, 0], self._states[:0:-1, 1]), axis=1
        )
        self._keys = np.tanh(weights["attention"] @ self._both)
        attn_scores = np.where(mask, weights["query"] @ self._keys, _MASK_VALUE)
        self._shares = np.exp(attn_scores - attn_scores.max(axis=0))
        self._shares /= self._shares.sum(axis=0)
        # The output layer is linear, so it can be applied before pooling.
        self._votes = weights["output"] @ self._both
        self.logits = (self._shares * self._votes).sum(axis=0) + weights["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients for the weights and inputs."""
        weights, units = self._weights, self._units
        d_step_logits = self._shares * d_logits
        d_attn_scores = d_step_logits * (self._votes - (self.logits - weights["bias"]))
        d_keys = (
            weights["query"][:, None] * d_attn_scores[:, None] * (1 - self._keys**2)
        )
        d_outputs = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"].T @ d_keys
        )
        d_states = np.stack((d_outputs[:, :units], d_outputs[::-1, units:]), axis=1)

        num_steps, _, _, num_windows = d_states.shape
        d_input_proj, d_hidden_proj = np.empty(
            (2, num_steps, 2, 3 * units, num_windows), d_states.dtype
        )
        d_carry = 0
        for step in reversed(range(num_steps)):
            reset, update, candidate, hidden_proj = self._gates(step)
            d_state = d_states[step] + d_carry
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_update = (
                d_state * (self._states[step] - candidate) * update * (1 - update)
            )
            d_input_proj[step] = np.concatenate(
                (d_reset, d_update, d_candidate), axis=1
            )
            d_hidden_proj[step] = np.concatenate(
                (d_reset, d_update, d_candidate * reset), axis=1
            )
            d_carry = (
                d_state * update
                + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj[step]
            )

        d_weights = {
            "input": (d_input_proj @ self._inputs.swapaxes(2, 3)).sum(axis=0),
            "recurrent": (d_hidden_proj @ self._states[:-1].swapaxes(2, 3)).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": (d_keys @ self._both.swapaxes(1, 2)).sum(axis=0),
            "query": np.einsum("skw,sw->k", self._keys, d_attn_scores),
            "output": np.einsum("suw,sw->u", self._both, d_step_logits),
            "bias": d_logits.sum(keepdims=True),
        }
        d_inputs = weights["input"].swapaxes(1, 2) @ d_input_proj
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]

    def _gates(
        self, step: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the reset and update gates, the candidate and its pre-reset hidden projection."""
        units = self._units
        input_proj = self._weights["input"] @ self._inputs[step]
        input_proj += self._weights["gate_bias"]
        hidden_proj = self._weights["recurrent"] @ self._states[step]
        gates = _logistic(input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units])
        reset = gates[:, :units]
        update = gates[:, units:]
        hidden_proj = hidden_proj[:, 2 * units :]
        return (
            reset,
            update,
            np.tanh(input_proj[:, 2 * units :] + reset * hidden_proj),
            hidden_proj,
        )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *array.shape)) for name, array in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denom
            )


def _logistic(values: np.ndarray) -> np.ndarray:
    """Apply the logistic sigmoid in place."""
    with np.errstate(over="ignore"):
        np.exp(np.negative(values, out=values), out=values)
    values += 1
    return np.reciprocal(values, out=values)
