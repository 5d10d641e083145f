"""A NumPy bidirectional gated recurrent unit (GRU) network that labels each byte of a window.

The cell follows Cho et al. (2014), with the reset gate applied after the recurrent projection:

    reset, update = (1 + softsign(input[byte] + state @ recurrent)) / 2
    candidate = softsign(input[byte] + reset * (state @ recurrent))
    state = candidate + update * (state - candidate)

The softsign activation, ``x / (1 + |x|)``, is six times as fast as ``tanh``.
``_KEEP`` is the index of the update gate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Right-pads a window without changing the hidden state. This byte never occurs in UTF-8.
PAD = 0xFF

_RESET, _KEEP, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for Adam on per-position cross-entropy, with learning rate decay to zero.

    ``hidden`` is the hidden size per direction. It defaults to ``max(8, 2 * n_labels)``.
    """

    hidden: int | None = None
    steps: int = 300
    batch_size: int = 64
    rate: float = 0.06
    seed: int = 0


@dataclass(frozen=True)
class ByteGru:
    """Byte-level bidirectional GRU. Cell weights are indexed by direction, then by gate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, n_labels: int, hidden: int, rng: np.random.Generator) -> "ByteGru":
        shapes = [
            (2, 3, 256, hidden),
            (2, 3, hidden, hidden),
            (2, n_labels, hidden),
            (n_labels, 1),
        ]
        scales = [0.1, 0.5 * hidden**-0.5, 0.5 * hidden**-0.5, 0]
        weights = (
            rng.normal(0, s, shape) for s, shape in zip(scales, shapes, strict=True)
        )
        model = cls(*(w.astype(np.float32) for w in weights))
        # Bias the update gates to different time scales. Padding permanently saturates the gate.
        model.inputs[:, _KEEP] += np.linspace(-1, 8, hidden, dtype=np.float32)
        model.inputs[:, _KEEP, PAD] = 1e20
        return model

    @classmethod
    def fit(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        n_labels: int,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ByteGru":
        """Train a model to predict each window's label at every byte position."""
        rng = np.random.default_rng(config.seed)
        model = cls.random(n_labels, config.hidden or max(8, 2 * n_labels), rng)
        params = list(vars(model).values())
        moments = [np.zeros((2, *p.shape), p.dtype) for p in params]
        for step in range(1, config.steps + 1):
            batch_indices = rng.integers(len(labels), size=config.batch_size)
            grads = model.gradients(windows[batch_indices], labels[batch_indices])
            clip_divisor = max(1, np.sqrt(sum((g**2).sum() for g in grads)))
            learning_rate = config.rate * min(1, 2 * (1 - step / (config.steps + 1)))
            learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for param, grad, (first_moment, second_moment) in zip(
                params, grads, moments
            ):
                first_moment += 0.1 * (grad / clip_divisor - first_moment)
                second_moment += 0.01 * ((grad / clip_divisor) ** 2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
        return model

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by (position, label, window), all zero for padding."""
        sequence = np.ascontiguousarray(windows.T)
        logits = np.tile(self.bias, (len(sequence), 1, len(windows)))
        for direction, order in enumerate(_DIRECTIONS):
            steps = self._steps(direction, sequence[order])
            for step_logits, (state, _, _) in zip(logits[order], steps, strict=True):
                step_logits += self.readout[direction] @ state.T
        return _softmax(logits, sequence)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute parameter gradients of the mean cross-entropy by backpropagation through time."""
        sequence = np.ascontiguousarray(windows.T)
        caches = [
            [
                np.stack(part)
                for part in zip(*self._steps(direction, sequence[order]), strict=True)
            ]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        states = np.stack(
            [cache[0][order] for cache, order in zip(caches, _DIRECTIONS, strict=True)]
        )
        logits = (self.readout[:, None] @ states.swapaxes(2, 3)).sum(axis=0) + self.bias
        d_logits = _softmax(logits, sequence)
        d_logits[:, labels, np.arange(len(labels))] -= sequence != PAD
        d_logits /= np.count_nonzero(sequence != PAD)

        d_states = d_logits.swapaxes(1, 2) @ self.readout[:, None]
        cell_grads = [
            self._through_time(
                direction,
                sequence[order],
                d_states[direction][order],
                *caches[direction]
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
        d_inputs, d_recurrent = map(np.stack, zip(*cell_grads, strict=True))
        return [
            d_inputs,
            d_recurrent,
            (d_logits @ states).sum(axis=1),
            d_logits.sum((0, 2))[:, None],
        ]

    def _steps(
        self, direction: int, sequence: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each time step's hidden state, three gates and candidate recurrent projection."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((sequence.shape[1], inputs.shape[2]), inputs.dtype)
        for step_bytes in sequence:
            gates = inputs.take(step_bytes, axis=1)
            projection = state @ recurrent
            reset_update = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            reset_update += projection[:_CANDIDATE]
            _softsign_inplace(reset_update)
            reset_update *= 0.5
            reset_update += 0.5
            candidate += gates[_RESET] * projection[_CANDIDATE]
            _softsign_inplace(candidate)
            state = state - candidate
            state *= gates[_KEEP]
            state += candidate
            yield state, gates, projection[_CANDIDATE]

    def _through_time(
        self,
        direction: int,
        sequence: np.ndarray,
        d_states: np.ndarray,
        states: np.ndarray,
        gates: np.ndarray,
        candidate_projection: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the gradients of the input and recurrent weights for one direction."""
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        reset, update, candidate = gates.swapaxes(0, 1)
        d_candidate = (1 - update) * _softsign_derivative(candidate)
        d_reset = (
            d_candidate * candidate_projection * _softsign_derivative(2 * reset - 1) / 2
        )
        d_update = (prev_states - candidate) * _softsign_derivative(2 * update - 1) / 2
        d_projection = np.stack([d_reset, d_update, d_candidate * reset])

        transposed = self.recurrent[direction].swapaxes(1, 2)
        d_next = 0
        for t in reversed(range(len(sequence))):
            d_states[t] += d_next
            d_projection[:, t] *= d_states[t]
            d_next = d_states[t] * update[t] + (d_projection[:, t] @ transposed).sum(
                axis=0
            )

        d_flat = d_projection.reshape(3, sequence.size, -1)
        d_recurrent = prev_states.reshape(sequence.size, -1).T @ d_flat
        d_projection[_CANDIDATE] = d_candidate * d_states
        order = np.argsort(sequence.ravel(), kind="stable")
        unique_bytes, group_starts = np.unique(
            sequence.ravel()[order], return_index=True
        )
        d_inputs = np.zeros_like(self.inputs[direction])
        d_inputs[:, unique_bytes] = np.add.reduceat(
            d_flat[:, order], group_starts, axis=1
        )
        return d_inputs, d_recurrent


def _softsign_inplace(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activations)) ** 2


def _softmax(logits: np.ndarray, sequence: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= (sequence != PAD)[:, None] / logits.sum(axis=1, keepdims=True)
    return logits
