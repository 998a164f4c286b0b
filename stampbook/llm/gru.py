"""A gated recurrent unit (GRU) network over a symbol stream, with a class-factored softmax.

A stream is a concatenation of documents, each terminated by `END_SYMBOL`. It is split into
parallel lanes (the batch dimension) and processed one window of time steps at a time. Each lane's
hidden state carries over between windows and resets after each `END_SYMBOL`. Backpropagation
through time is truncated at the start of each window.

The next symbol's probability is P(class) * P(symbol | class). Classes are contiguous symbol
ranges, so prediction cost scales roughly with the square root of the vocabulary size.
"""

import math
from typing import NamedTuple

import numpy as np

from stampbook.llm.words import run_starts, sum_runs

END_SYMBOL = 0
WINDOW = 16
MIN_LANES, MAX_LANES = 8, 512
# Short streams use fewer lanes so that they still yield this many updates.
MIN_UPDATES = 128
# Adam's first and second moment decay rates, and the epsilon that prevents division by zero.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.99
EPSILON = 1e-5


class ForwardCache(NamedTuple):
    """A window's activations, cached for the backward pass; arrays are step x unit x lane."""

    embedded: np.ndarray
    previous: np.ndarray
    recurrent: np.ndarray
    gates: np.ndarray
    states: np.ndarray


class Gru:
    """A GRU with `units` hidden units and symbol classes delimited by `bounds`.

    `bounds` holds the first symbol of each class, followed by the vocabulary size. All weight
    matrices are views of the flat `parameters` vector, with any biases in the last column.
    """

    def __init__(
        self, bounds: np.ndarray, units: int, parameters: np.ndarray | None = None
    ):
        self.bounds, self.units = bounds, units
        num_symbols = int(bounds[-1])
        num_classes = len(bounds) - 1
        shapes = [(num_symbols, units), (3 * units, units)]
        shapes += [(rows, units + 1) for rows in (3 * units, num_classes, num_symbols)]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.parameters = (
            np.zeros(ends[-1], np.float32) if parameters is None else parameters
        )
        (
            self.embedding,
            self.from_state,
            self.from_input,
            self.to_class,
            self.to_symbol,
        ) = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.parameters, ends), shapes)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, units: int, seed: int) -> "Gru":
        """Initialize a network as a unigram model from symbol counts in descending order.

        Classes are balanced by the square roots of the counts, so frequent symbols get small ones.
        """
        counts = counts + 1.0
        roots = np.sqrt(counts)
        class_ids = (
            (np.cumsum(roots) - roots) / roots.sum() * math.sqrt(len(counts) / 2)
        ) // 1
        bounds = np.append(np.unique(class_ids, return_index=True)[1], len(counts))
        network = cls(bounds, units)
        rng = np.random.default_rng(seed)
        network.parameters[:] = rng.normal(
            0, 0.5 / math.sqrt(units), len(network.parameters)
        )
        network.to_symbol[:] = 0
        network.to_symbol[:, -1] = np.log(counts)
        network.to_class[:, -1] = np.log(np.add.reduceat(counts, bounds[:-1]))
        # Spread the update gate biases across time scales so some units retain long-term state.
        network.from_input[:units, -1] = np.linspace(1, -3, units)
        return network

    def train(self, stream: np.ndarray, lr: float) -> None:
        """Train for one epoch with Adam, decaying the learning rate `lr` linearly to zero."""
        num_lanes = np.clip(len(stream) // (WINDOW * MIN_UPDATES), MIN_LANES, MAX_LANES)
        lane_bounds = np.linspace(0, len(stream), num_lanes + 1).astype(np.int64)
        num_updates = math.ceil(np.diff(lane_bounds).max() / WINDOW)
        state = np.zeros((self.units, num_lanes), self.parameters.dtype)
        m = np.zeros_like(self.parameters)
        v = np.zeros_like(self.parameters)
        for update in range(num_updates):
            indices = (
                lane_bounds[:-1]
                + np.arange(update * WINDOW, (update + 1) * WINDOW)[:, None]
            )
            inputs, targets = (
                stream.take(idx, mode="wrap") for idx in (indices - 1, indices)
            )
            gradient, state = self.gradient(
                inputs, targets, indices < lane_bounds[1:], state
            )
            m += (1 - MEAN_DECAY) * (gradient - m)
            v += max(1 - SQUARE_DECAY, 1 / (update + 1)) * (gradient * gradient - v)
            self.parameters -= (
                lr * (1 - update / num_updates) * m / (np.sqrt(v) + EPSILON)
            )

    def log_likelihoods(self, stream: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each document's natural log probability. Documents never span lanes."""
        doc_starts = run_starts(lengths)
        lane_ids = doc_starts * MAX_LANES // len(stream)
        starts = doc_starts[np.unique(lane_ids, return_index=True)[1]]
        ends = np.append(starts[1:], len(stream))
        state = np.zeros((self.units, len(starts)), self.parameters.dtype)
        log_probs = np.zeros(len(stream), self.parameters.dtype)
        while len(starts):
            steps = min(WINDOW * MAX_LANES // len(starts), (ends - starts).max())
            indices = starts + np.arange(steps)[:, None]
            states = self._forward(stream.take(indices - 1, mode="wrap"), state).states
            order, targets = _sort_by_target(
                stream.take(indices, mode="wrap"), indices < ends
            )
            log_probs[indices.ravel()[order]] = self._predict(
                _rows(states)[order], targets
            )
            active = starts + steps < ends
            starts = starts[active] + steps
            ends = ends[active]
            state = states[-1][:, active]
        return sum_runs(log_probs, lengths)

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's mean loss where `mask` is true, and its final state."""
        grads = Gru(self.bounds, self.units, np.zeros_like(self.parameters))
        cache = self._forward(inputs, state)
        order, targets = _sort_by_target(targets, mask)
        hidden = _rows(cache.states)
        d_states = np.zeros_like(hidden)
        d_states[order] = self._correct(hidden[order], targets, grads)
        d_states = (
            d_states[:, :-1].reshape(*inputs.shape, self.units).transpose(0, 2, 1)
        )
        self._backward(inputs, cache, np.ascontiguousarray(d_states), grads)
        return grads.parameters / len(order), cache.states[-1]

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> ForwardCache:
        units = self.units
        embedded = self.embedding.take(inputs, axis=0)
        gates = self.from_input[:, :-1] @ embedded.transpose(0, 2, 1)
        gates += self.from_input[:, -1:]
        recurrent = np.empty_like(gates)
        previous, states = np.empty((2, len(inputs), *state.shape), state.dtype)
        for step, carry_mask in enumerate((inputs != END_SYMBOL).astype(state.dtype)):
            state = np.multiply(state, carry_mask, out=previous[step])
            state_proj = np.matmul(self.from_state, state, out=recurrent[step])
            update_reset = gates[step, : 2 * units]
            candidate = gates[step, 2 * units :]
            update_reset += state_proj[: 2 * units]
            _sigmoid_in_place(update_reset)
            candidate += update_reset[units:] * state_proj[2 * units :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                state, update_reset[:units] * (candidate - state), out=states[step]
            )
        return ForwardCache(embedded, previous, recurrent, gates, states)

    def _backward(
        self,
        inputs: np.ndarray,
        cache: ForwardCache,
        d_states: np.ndarray,
        grads: "Gru",
    ) -> None:
        """Backpropagate `d_states` through the window, writing parameter gradients to `grads`."""
        gate_shape = (3, self.units, -1)
        d_gates = np.empty_like(cache.gates)
        d_recurrent = np.empty_like(cache.gates)
        d_next = 0
        for step in reversed(range(len(inputs))):
            d_state = d_states[step] + d_next
            update, reset, candidate = cache.gates[step].reshape(gate_shape)
            d_update, d_reset, d_candidate = d_gates[step].reshape(gate_shape)
            d_tanh = d_state * update
            d_carry = d_state - d_tanh
            np.multiply(d_tanh, 1 - candidate * candidate, out=d_candidate)
            np.multiply(
                d_carry * update, candidate - cache.previous[step], out=d_update
            )
            d_proj = np.multiply(
                d_candidate, reset, out=d_recurrent[step, 2 * self.units :]
            )
            np.multiply(
                d_proj * (1 - reset),
                cache.recurrent[step, 2 * self.units :],
                out=d_reset,
            )
            d_recurrent[step, : 2 * self.units] = d_gates[step, : 2 * self.units]
            d_next = (d_carry + self.from_state.T @ d_recurrent[step]) * (
                inputs[step] != END_SYMBOL
            )
        grads.from_state[:] = (d_recurrent @ cache.previous.transpose(0, 2, 1)).sum(
            axis=0
        )
        grads.from_input[:, :-1] = (d_gates @ cache.embedded).sum(axis=0)
        grads.from_input[:, -1] = d_gates.sum(axis=0).sum(axis=1)
        d_embedded = self.from_input[:, :-1].T @ d_gates
        symbols = inputs.ravel().astype(np.intp)
        for unit, column in enumerate(grads.embedding.T):
            column[:] = np.bincount(symbols, d_embedded[:, unit].ravel(), len(column))

    def _choices(
        self, targets: np.ndarray
    ) -> list[tuple[slice | None, slice, np.ndarray]]:
        """Return each softmax's symbols (None for classes), rows and labels for sorted targets."""
        splits = np.searchsorted(targets, self.bounds)
        groups = [
            (None, slice(None), np.repeat(np.arange(len(splits) - 1), np.diff(splits)))
        ]
        for low, high, start, stop in zip(
            self.bounds, self.bounds[1:], splits, splits[1:]
        ):
            if stop > start and high > low + 1:
                groups.append(
                    (slice(low, high), slice(start, stop), targets[start:stop] - low)
                )
        return groups

    def _output(self, symbols: slice | None) -> np.ndarray:
        return self.to_class if symbols is None else self.to_symbol[symbols]

    def _predict(self, hidden: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log probability of each target given its hidden state."""
        log_probs = np.zeros(len(hidden), hidden.dtype)
        for symbols, rows, labels in self._choices(targets):
            logits = _logits(self._output(symbols), hidden[rows])
            log_probs[rows] += logits[labels, np.arange(len(labels))]
            log_probs[rows] -= np.log(np.exp(logits, out=logits).sum(axis=0))
        return log_probs

    def _correct(
        self, hidden: np.ndarray, targets: np.ndarray, grads: "Gru"
    ) -> np.ndarray:
        """Write the output layer gradients to `grads` and return the hidden state gradients."""
        d_hidden = np.zeros_like(hidden)
        for symbols, rows, labels in self._choices(targets):
            d_logits = _logits(self._output(symbols), hidden[rows])
            d_logits *= 1 / np.exp(d_logits, out=d_logits).sum(axis=0)
            d_logits[labels, np.arange(len(labels))] -= 1
            grads._output(symbols)[:] = d_logits @ hidden[rows]
            d_hidden[rows] += d_logits.T @ self._output(symbols)
        return d_hidden


def _sort_by_target(
    targets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat indices and targets in `mask`, sorted by target to group them by class."""
    indices = np.flatnonzero(mask)
    order = indices[np.argsort(targets.ravel()[indices], kind="stable")]
    return order, targets.ravel()[order]


def _rows(states: np.ndarray) -> np.ndarray:
    """Flatten states to one row per step and lane, appending a 1 for the bias."""
    steps, units, lanes = states.shape
    rows = np.ones((steps, lanes, units + 1), states.dtype)
    rows[:, :, :-1] = states.transpose(0, 2, 1)
    return rows.reshape(-1, units + 1)


def _logits(weights: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    logits = weights @ hidden.T
    logits -= logits.max(axis=0)
    return logits


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
