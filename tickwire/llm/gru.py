"""Training and inference for a bidirectional GRU that classifies every byte of a window.

Arrays are laid out as (gate, direction, window, unit) to vectorize over both directions and a batch of windows.
The gates are update, reset and candidate (Cho et al., 2014). Sigmoids are computed as (1 + tanh) / 2 for speed.
"""

from typing import NamedTuple

import numpy as np

PADDING = 256
_SYMBOLS = 257
# Saturates the update gate to exactly 1, so padding leaves the state unchanged and adds no weight gradient.
_SATURATED = 100.0


class Weights(NamedTuple):
    """Per-byte gate embeddings (forward direction, then backward) and dense layer parameters."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray


def initial_weights(
    units: int, num_classes: int, rng: np.random.Generator, dtype: type = np.float32
) -> Weights:
    inputs = rng.normal(0, 0.3, (3, 2 * _SYMBOLS, units))
    # Vary the update gate bias so that units start with a range of short to long memory timescales.
    inputs[0] += np.linspace(-1, 1.5, units)
    inputs[0, PADDING::_SYMBOLS] = _SATURATED
    recurrent = rng.normal(0, 0.5 / np.sqrt(units), (3, 2, units, units))
    readout = rng.normal(0, 0.1, (2, num_classes, units))
    return Weights(
        *(
            array.astype(dtype)
            for array in (inputs, recurrent, readout, np.zeros((num_classes, 1)))
        )
    )


def cut_windows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into `width`-byte windows, padding the last. Return the windows and the count per text."""
    lengths = np.diff(offsets)
    counts = -(-lengths // width)
    padded = np.insert(
        data.astype(np.int16), np.repeat(offsets[1:], counts * width - lengths), PADDING
    )
    return padded.reshape(-1, width), counts


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the row index into `Weights.inputs` for each step, direction and window."""
    return np.stack([windows.T, windows.T[::-1] + _SYMBOLS], axis=1).astype(
        np.intp, order="C"
    )


def _hidden_states(
    weights: Weights, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return hidden states by direction, position and window. `cache` collects activations for backpropagation."""
    steps, _, batch_size = symbols.shape
    state = np.zeros(
        (2, batch_size, weights.recurrent.shape[-1]), weights.recurrent.dtype
    )
    states = np.empty((2, steps, *state.shape[1:]), state.dtype)
    for step in range(steps):
        gates = weights.inputs.take(symbols[step], axis=1)
        hidden_proj = state @ weights.recurrent
        sigmoid_gates, candidate = gates[:2], gates[2]
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += sigmoid_gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        if cache is not None:
            cache.append((state, gates, hidden_proj[2]))
        state = candidate + sigmoid_gates[0] * (state - candidate)
        states[0, step], states[1, -1 - step] = state
    return states.reshape(2, steps * batch_size, -1)


def _softmax(weights: Weights, states: np.ndarray) -> np.ndarray:
    logits = (
        weights.readout[0] @ states[0].T
        + weights.readout[1] @ states[1].T
        + weights.bias
    )
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def predict_position_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities with shape (class, position, window). Padded positions are zero."""
    probabilities = _softmax(
        weights, _hidden_states(weights, _bidirectional_indices(windows))
    )
    return probabilities.reshape(-1, *windows.T.shape) * (windows.T != PADDING)


def gradients(weights: Weights, windows: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute the gradient of the mean cross-entropy over non-padding positions by backpropagation through time."""
    (batch_size, steps), symbols, cache = (
        windows.shape,
        _bidirectional_indices(windows),
        [],
    )
    states = _hidden_states(weights, symbols, cache)
    valid_mask = (windows.T != PADDING).ravel()
    grad_logits = _softmax(weights, states)
    grad_logits[np.tile(labels, steps), np.arange(steps * batch_size)] -= 1
    grad_logits *= valid_mask / valid_mask.sum()
    grad_outputs = (grad_logits.T @ weights.readout).reshape(2, steps, batch_size, -1)
    grad_outputs[1] = grad_outputs[1, ::-1].copy()

    grad_gates = np.empty((3, steps, *cache[0][0].shape), states.dtype)
    grad_recurrent = np.zeros_like(weights.recurrent)
    grad_state = 0
    for step in reversed(range(steps)):
        prev_state, (update, reset, candidate), hidden_proj = cache[step]
        grad_state = grad_state + grad_outputs[:, step]
        grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
        grad_update = grad_state * (prev_state - candidate) * 2 * update * (1 - update)
        grad_reset = grad_candidate * hidden_proj * 2 * reset * (1 - reset)
        grad_gates[:, step] = grad_update, grad_reset, grad_candidate
        grad_hidden_proj = np.stack([grad_update, grad_reset, grad_candidate * reset])
        grad_recurrent += prev_state.swapaxes(-1, -2) @ grad_hidden_proj
        grad_state = grad_state * update + (
            grad_hidden_proj @ weights.recurrent.swapaxes(-1, -2)
        ).sum(axis=0)

    units = states.shape[-1]
    flat_indices = (symbols.reshape(-1, 1) * units + np.arange(units)).ravel()
    grad_inputs = np.stack(
        [
            np.bincount(flat_indices, grad.ravel(), 2 * _SYMBOLS * units)
            for grad in grad_gates
        ]
    )
    grad_inputs = grad_inputs.reshape(weights.inputs.shape).astype(states.dtype)
    return Weights(
        grad_inputs,
        grad_recurrent,
        grad_logits @ states,
        grad_logits.sum(axis=1, keepdims=True),
    )


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    batch_size: int = 64,
    lr: float = 0.03,
    seed: int = 0,
) -> Weights:
    """Train with Adam and learning rate decay. Sampling is class-balanced to avoid bias towards frequent classes."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    weights = initial_weights(units, len(class_counts), rng)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    batches = rng.choice(
        len(labels),
        (steps, batch_size),
        p=1 / (class_counts[labels] * len(class_counts)),
    )
    for step, batch in enumerate(batches, 1):
        step_size = (
            lr
            * min(1, 2 * (1 - (step - 1) / steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, (mean, mean_sq) in zip(
            weights, gradients(weights, windows[batch], labels[batch]), moments
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            param -= step_size * mean / (np.sqrt(mean_sq) + 1e-6)
    return weights
