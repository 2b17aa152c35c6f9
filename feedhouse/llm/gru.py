"""A NumPy implementation of a GRU language model with a class-factored softmax.

See Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014), and Mikolov et al., "Extensions
of Recurrent Neural Network Language Model" (2011).

Each text is a sequence of token ids terminated by ``END``. Sequences are processed in windows of shape
``(steps, batch_size)``, with the hidden state carried from one window to the next. Matrices hold one token per column.
"""

from collections.abc import Iterable
from itertools import pairwise
from math import prod

import numpy as np

from feedhouse.llm.arrays import lengths_to_offsets

# Also used as the start-of-sequence input, where it resets the hidden state.
END = 0
PADDING = -1

_PARALLEL_SEQUENCES = 512
_WINDOW_TOKENS = 8192
_MIN_UPDATES = 64

Weights = dict[str, np.ndarray]


def frequency_classes(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Return the boundaries of up to ``n_classes`` token id ranges with roughly equal sums of ``sqrt(counts)``."""
    cumulative_mass = np.cumsum(np.sqrt(counts))
    split_points = (
        np.searchsorted(
            cumulative_mass, np.linspace(0, cumulative_mass[-1], n_classes + 1)[1:-1]
        )
        + 1
    )
    return np.unique([0, *split_points, len(counts)])


def _softmax(
    weights: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    grad: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the target log probabilities and, if ``grad`` is given, the loss gradient with respect to ``states``.

    The weight gradient is accumulated into ``grad`` in place.
    """
    target_indices = targets, np.arange(len(targets))
    logits = weights @ states
    logits -= logits.max(axis=0)
    target_logits = logits[target_indices]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if grad is None:
        return target_logits - np.log(sum_exp), None
    d_logits = np.multiply(logits, 1 / sum_exp, out=logits)
    d_logits[target_indices] -= 1
    grad += d_logits @ states.T
    return target_logits - np.log(sum_exp), weights.T @ d_logits


class Network:
    """The model architecture. Weights are stored in one flat vector, so they are easy to average across tasks.

    The input and output projection matrices have an extra column for the bias.
    """

    def __init__(self, counts: np.ndarray, hidden: int, n_classes: int):
        self._counts, self.hidden = counts, hidden
        self._class_bounds = frequency_classes(counts, n_classes)
        class_sizes = np.diff(self._class_bounds)
        self._class_of = np.repeat(
            np.arange(len(class_sizes) + 1, dtype=np.int16), [*class_sizes, 1]
        )
        self._shapes = {
            "embedding": (hidden, len(counts)),
            "input": (3 * hidden, hidden + 1),
            "recurrent": (3 * hidden, hidden),
            "classes": (len(class_sizes), hidden + 1),
            "symbols": (len(counts), hidden + 1),
        }
        self.n_weights = sum(map(prod, self._shapes.values()))

    def unpack(self, vector: np.ndarray) -> Weights:
        """Split a flat vector into named matrices that are views of it."""
        parts = np.split(
            vector, np.cumsum([prod(shape) for shape in self._shapes.values()])[:-1]
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self._shapes.items(), parts, strict=True)
        }

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random weights, with the output layers initialized to predict the unigram distribution."""
        params = (
            np.random.default_rng(seed)
            .normal(0, self.hidden**-0.5, self.n_weights)
            .astype(np.float32)
        )
        weights = self.unpack(params)
        class_counts = np.add.reduceat(self._counts, self._class_bounds[:-1])
        for name, counts in (("classes", class_counts), ("symbols", self._counts)):
            weights[name][:, :-1], weights[name][:, -1] = 0, np.log(
                counts / self._counts.sum()
            )
        # Spread the update gate biases so that initial memory timescales range from one token to a few dozen.
        weights["input"][: self.hidden, -1] = np.linspace(0, -4, self.hidden)
        return params

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return log P(class) + log P(token | class) per target and the state gradients. Both are zero for padding."""
        classes = self._class_of[targets]
        order = np.argsort(classes, kind="stable")
        token_offsets = lengths_to_offsets(
            np.bincount(classes, minlength=len(self._class_bounds))[:-1]
        ).tolist()
        valid = order[: token_offsets[-1]]
        inputs = states.take(valid, axis=1)
        labels = targets.take(valid)

        log_probs, d_states = _softmax(
            weights["classes"], inputs, classes.take(valid), grads and grads["classes"]
        )
        class_ranges = pairwise(self._class_bounds.tolist())
        for (start, stop), (low, high) in zip(
            pairwise(token_offsets), class_ranges, strict=True
        ):
            if start < stop and high - low > 1:
                rows, cols = slice(low, high), slice(start, stop)
                grad = grads and grads["symbols"][rows]
                token_log_probs, d_state = _softmax(
                    weights["symbols"][rows], inputs[:, cols], labels[cols] - low, grad
                )
                log_probs[cols] += token_log_probs
                if grads:
                    d_states[:, cols] += d_state

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        is_valid = inverse_order < len(valid)
        target_log_probs = log_probs.take(inverse_order, mode="clip") * is_valid
        return target_log_probs, (
            d_states[:-1].take(inverse_order, axis=1, mode="clip") * is_valid
            if grads
            else None
        )

    def read_window(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass over a window and return each target's natural log probability and the final state.

        If ``grads`` is given, the loss gradients are accumulated into it. Backpropagation is truncated at the start
        of the window.
        """
        (steps, batch_size), hidden = inputs.shape, self.hidden
        embedded = np.ones((hidden + 1, steps * batch_size), state.dtype)
        weights["embedding"].take(
            inputs.ravel(), axis=1, out=embedded[:hidden], mode="clip"
        )
        input_proj = (weights["input"] @ embedded).reshape(-1, steps, batch_size)
        mask = (inputs != END).astype(state.dtype)

        states = np.ones((hidden + 1, steps, batch_size), state.dtype)
        cache = []
        for step in range(steps):
            prev_state = state * mask[step]
            recurrent_proj = weights["recurrent"] @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[: 2 * hidden, step] + recurrent_proj[: 2 * hidden])
            )
            candidate = np.tanh(
                input_proj[2 * hidden :, step]
                + gates[hidden:] * recurrent_proj[2 * hidden :]
            )
            states[:hidden, step] = state = prev_state + gates[:hidden] * (
                candidate - prev_state
            )
            if grads:
                cache.append(
                    (prev_state, gates, candidate, recurrent_proj[2 * hidden :])
                )

        log_probs, d_states = self._predict(
            weights, states.reshape(hidden + 1, -1), targets.ravel(), grads
        )
        if grads:
            d_input_proj = self._backpropagate(
                weights, cache, d_states.reshape(hidden, steps, batch_size), mask, grads
            )
            grads["input"] += d_input_proj @ embedded.T
            token_ids = np.maximum(inputs.ravel(), END).astype(np.intp)
            for row, d_embedded in zip(
                grads["embedding"],
                weights["input"][:, :hidden].T @ d_input_proj,
                strict=True,
            ):
                row += np.bincount(token_ids, d_embedded, len(row))
        return log_probs.reshape(steps, batch_size), state

    def _backpropagate(
        self,
        weights: Weights,
        cache: list[tuple],
        d_states: np.ndarray,
        mask: np.ndarray,
        grads: Weights,
    ) -> np.ndarray:
        """Backpropagate the state gradients through time and return the gradients of the input projections."""
        hidden, steps, batch_size = d_states.shape
        d_input_proj = np.empty((3 * hidden, steps, batch_size), d_states.dtype)
        d_prev_state = 0
        d_gates = np.empty((3 * hidden, batch_size), d_states.dtype)
        d_update, d_reset, d_candidate = np.split(d_gates, 3)
        for step in reversed(range(steps)):
            prev_state, gates, candidate, recurrent_proj = cache[step]
            d_state = d_states[:, step] + d_prev_state
            gated_d_state = d_state * gates[:hidden]
            np.multiply(gated_d_state, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_state, candidate - prev_state, out=d_update)
            np.multiply(d_candidate, recurrent_proj, out=d_reset)
            d_gates[: 2 * hidden] *= gates * (1 - gates)
            d_input_proj[:, step] = d_gates
            d_candidate *= gates[hidden:]
            grads["recurrent"] += d_gates @ prev_state.T
            d_prev_state = (
                d_state - gated_d_state + weights["recurrent"].T @ d_gates
            ) * mask[step]
        return d_input_proj.reshape(3 * hidden, -1)

    def train(
        self,
        params: np.ndarray,
        streams: Iterable[np.ndarray],
        steps: int,
        learning_rate: float,
    ) -> tuple[np.ndarray, int]:
        """Train for one epoch with Adam on streams of complete texts. Return the new weights and the token count."""
        params, n_tokens, n_updates = params.copy(), 0, 0
        flat_grad, first_moment, second_moment = np.zeros(
            (3, len(params)), params.dtype
        )
        weights = self.unpack(params)
        grads = self.unpack(flat_grad)
        for stream in streams:
            batch_size = int(
                np.clip(len(stream) // (steps * _MIN_UPDATES), 1, _PARALLEL_SEQUENCES)
            )
            padded = np.concatenate(
                [[END], stream, np.full(-len(stream) % batch_size, PADDING)]
            )
            inputs, targets = (
                np.ascontiguousarray(ids.reshape(batch_size, -1).T)
                for ids in (padded[:-1], padded[1:])
            )
            state = np.zeros((self.hidden, batch_size), params.dtype)
            for start in range(0, len(inputs), steps):
                window = slice(start, start + steps)
                flat_grad[:] = 0
                _, state = self.read_window(
                    weights, inputs[window], targets[window], state, grads
                )
                flat_grad /= steps * batch_size
                n_updates += 1
                first_moment += 0.1 * (flat_grad - first_moment)
                second_moment += 0.01 * (flat_grad * flat_grad - second_moment)
                step_size = (
                    learning_rate * (1 - 0.99**n_updates) ** 0.5 / (1 - 0.9**n_updates)
                )
                params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
            n_tokens += len(stream)
        return params, n_tokens

    def log_likelihoods(
        self, params: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each sequence. Sequences of similar length are batched together."""
        weights = self.unpack(params)
        totals = np.zeros(len(offsets) - 1)
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        for batch_start in range(0, len(totals), _PARALLEL_SEQUENCES):
            batch_indices = longest_first[
                batch_start : batch_start + _PARALLEL_SEQUENCES
            ]
            starts = offsets[batch_indices]
            lengths = np.diff(offsets)[batch_indices]
            state = np.zeros((self.hidden, len(batch_indices)), params.dtype)
            window_start = 0
            while batch_size := np.count_nonzero(lengths > window_start):
                steps = np.arange(
                    window_start,
                    min(window_start + _WINDOW_TOKENS // batch_size, lengths[0]),
                )[:, None]
                positions = starts[:batch_size] + steps
                inputs = np.where(
                    steps > 0, token_ids.take(positions - 1, mode="clip"), END
                )
                targets = np.where(
                    steps < lengths[:batch_size],
                    token_ids.take(positions, mode="clip"),
                    PADDING,
                )
                log_probs, state = self.read_window(
                    weights, inputs, targets, state[:, :batch_size]
                )
                totals[batch_indices[:batch_size]] += log_probs.sum(
                    axis=0, dtype=np.float64
                )
                window_start += len(steps)
        return totals
