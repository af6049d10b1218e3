"""A NumPy GRU language model with a class-factored softmax.

A token's probability is that of its frequency class times its probability within the class, so a
step costs about the square root of the vocabulary size. Documents are packed into parallel lanes
(the batch dimension). Lanes are the last array axis, which makes every gate and every softmax a
contiguous vector operation.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from afterglow.llm.neural import (
    Shapes,
    named_views,
    init_weight_vector,
    sigmoid_in_place,
)
from afterglow.llm.words import (
    counts_to_bounds,
    bounds_to_group_ids,
    positions_in_groups,
)

END_TOKEN = 0
EMBEDDING, HIDDEN = 12, 16
# Backpropagation is truncated to this many tokens. The hidden state spans the whole document.
BPTT_STEPS = 16
# Tokens per scoring window across all lanes. Scoring stores no gradients, so windows can be longer.
SCORING_CELLS = 1 << 15


def _weight_shapes(class_bounds: np.ndarray) -> Shapes:
    """Return the weight shapes. The last column of the input and output matrices is the bias."""
    return {
        "embedding": (class_bounds[-1], EMBEDDING),
        "input": (3 * HIDDEN, EMBEDDING + 1),
        "recurrent": (3 * HIDDEN, HIDDEN),
        "classes": (len(class_bounds) - 1, HIDDEN + 1),
        "tokens": (class_bounds[-1], HIDDEN + 1),
    }


def init_unigram_weights(
    frequencies: np.ndarray, class_bounds: np.ndarray, seed: int
) -> np.ndarray:
    """Initialize weights that ignore the context and predict tokens by their ``frequencies``."""
    vector = init_weight_vector(_weight_shapes(class_bounds), 0.2, seed)
    weights = named_views(vector, _weight_shapes(class_bounds))
    class_freqs = np.add.reduceat(frequencies, class_bounds[:-1])
    weights["classes"][:], weights["tokens"][:] = 0, 0
    weights["classes"][:, -1] = np.log(class_freqs / class_freqs.sum())
    weights["tokens"][:, -1] = np.log(
        frequencies / class_freqs[bounds_to_group_ids(class_bounds)]
    )
    weights["input"][:HIDDEN, -1] = 1.5
    return vector


class Gru:
    """A GRU backed by a flat weight ``vector``. Class c starts at token ``class_bounds[c]``."""

    def __init__(self, vector: np.ndarray, class_bounds: np.ndarray):
        self.vector = vector
        self.class_bounds = class_bounds
        self.weights = named_views(vector, _weight_shapes(class_bounds))
        self.class_of = bounds_to_group_ids(class_bounds).astype(np.int16)

    def log_likelihoods(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document. Each must end with ``END_TOKEN``."""
        lengths = np.diff(bounds)
        n_lanes = int(np.clip(len(tokens) // lengths.max(), 1, 512))
        lane, start = _pack_sequences(lengths, n_lanes)
        flat_idx = (
            np.repeat(start * n_lanes + lane, lengths)
            + positions_in_groups(lengths) * n_lanes
        )
        packed = np.full(
            ((start + lengths).max() + 1, n_lanes), END_TOKEN, tokens.dtype
        )
        packed[1:].reshape(-1)[flat_idx] = tokens
        state = np.zeros((HIDDEN, n_lanes), np.float32)
        log_probs = []
        for window in _iter_windows(packed, max(BPTT_STEPS, SCORING_CELLS // n_lanes)):
            states, _ = self._forward(window[:-1], state)
            log_probs.append(self._predict(states, window[1:], None)[0])
            state = states[-1]
        return np.add.reduceat(
            np.concatenate(log_probs)[flat_idx], bounds[:-1], dtype=np.float64
        )

    def gradients(self, tokens: np.ndarray, n_lanes: int) -> Iterator[np.ndarray]:
        """Run truncated backpropagation over a token stream, yielding a mean gradient per window."""
        n_lanes = min(n_lanes, len(tokens))
        steps = -(-len(tokens) // n_lanes)
        packed = tokens.take(
            np.arange(-1, steps)[:, None] + np.arange(n_lanes) * steps, mode="wrap"
        )
        state = np.zeros((HIDDEN, n_lanes), self.vector.dtype)
        for window in _iter_windows(packed, BPTT_STEPS):
            gradient = np.zeros_like(self.vector)
            grads = named_views(gradient, _weight_shapes(self.class_bounds))
            states, cache = self._forward(window[:-1], state)
            self._backward(
                window[:-1], cache, self._predict(states, window[1:], grads)[1], grads
            )
            state = states[-1]
            gradient /= window[1:].size
            yield gradient

    def _forward(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Return the hidden state after each input, and a cache for the backward pass.

        An ``END_TOKEN`` input resets the state for the next document.
        """
        embedded = np.ones((*inputs.shape, EMBEDDING + 1), state.dtype)
        embedded[..., :-1] = self.weights["embedding"].take(inputs, axis=0)
        gates = self.weights["input"] @ embedded.transpose(0, 2, 1)
        state_masks = (inputs != END_TOKEN).astype(state.dtype)
        states = np.empty((len(inputs), *state.shape), state.dtype)
        step_cache = []
        for step_gates, mask, next_state in zip(
            gates, state_masks, states, strict=True
        ):
            state = state * mask
            hidden_proj = self.weights["recurrent"] @ state
            update_reset = step_gates[: 2 * HIDDEN]
            candidate = step_gates[2 * HIDDEN :]
            update_reset += hidden_proj[: 2 * HIDDEN]
            sigmoid_in_place(update_reset)
            candidate += update_reset[HIDDEN:] * hidden_proj[2 * HIDDEN :]
            np.tanh(candidate, out=candidate)
            step_cache.append((state, hidden_proj[2 * HIDDEN :], mask))
            state = np.add(
                candidate, update_reset[:HIDDEN] * (state - candidate), out=next_state
            )
        return states, (embedded, gates, step_cache)

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: dict | None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the target log probabilities and the state gradients (None without ``grads``).

        If ``grads`` is given, the output layer's gradients are accumulated into it.
        """
        classes = self.class_of[targets.reshape(-1)]
        order = np.argsort(classes, kind="stable")
        features = np.ones((*targets.shape, HIDDEN + 1), states.dtype)
        features[..., :-1] = states.transpose(0, 2, 1)
        features = features.reshape(-1, HIDDEN + 1).take(order, axis=0)
        tokens = targets.reshape(-1)[order]
        log_probs = np.zeros(targets.size, states.dtype)
        feature_grads = np.zeros_like(features) if grads else None

        def apply_softmax(
            name: str, first: int, end: int, rows: slice, labels: np.ndarray
        ) -> None:
            matrix = self.weights[name][first:end]
            scores = matrix @ features[rows].T
            scores -= scores.max(axis=0)
            target_idx = (labels - first) * len(labels) + np.arange(len(labels))
            target_logits = scores.take(target_idx)
            normalizers = np.exp(scores, out=scores).sum(axis=0)
            log_probs[rows] += target_logits - np.log(normalizers)
            if grads:
                scores *= 1 / normalizers
                scores.reshape(-1)[target_idx] -= 1
                grads[name][first:end] += scores @ features[rows]
                feature_grads[rows] += scores.T @ matrix

        n_classes = len(self.class_bounds) - 1
        for start in range(0, targets.size, 2048):
            rows = slice(start, start + 2048)
            apply_softmax(
                "classes", 0, n_classes, rows, classes[order[rows]].astype(np.int64)
            )
        row_bounds = counts_to_bounds(
            np.bincount(classes, minlength=n_classes)
        ).tolist()
        ranges = zip(pairwise(self.class_bounds), pairwise(row_bounds), strict=True)
        for (first, end), rows in ranges:
            if end - first > 1 and rows[1] > rows[0]:
                apply_softmax("tokens", first, end, slice(*rows), tokens[slice(*rows)])

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        if not grads:
            return log_probs[inverse_order], None
        position_grads = feature_grads.take(inverse_order, axis=0).reshape(
            *targets.shape, -1
        )
        return log_probs[inverse_order], position_grads[..., :-1].transpose(0, 2, 1)

    def _backward(
        self, inputs: np.ndarray, cache: tuple, upstream_grads: np.ndarray, grads: dict
    ) -> None:
        embedded, gates, step_cache = cache
        gate_grads = np.empty_like(gates)
        state_grad = np.zeros_like(step_cache[0][0])
        for step in reversed(range(len(inputs))):
            prev_state, hidden_proj, mask = step_cache[step]
            update, reset, candidate = gates[step].reshape(3, HIDDEN, -1)
            update_grad, reset_grad, candidate_grad = gate_grads[step].reshape(
                3, HIDDEN, -1
            )
            state_grad += upstream_grads[step]
            gated_grad = state_grad * (1 - update)
            np.multiply(gated_grad, 1 - candidate * candidate, out=candidate_grad)
            np.multiply(gated_grad * update, prev_state - candidate, out=update_grad)
            hidden_proj_grad = candidate_grad * reset
            np.multiply(hidden_proj_grad * hidden_proj, 1 - reset, out=reset_grad)
            recurrent_grad = np.concatenate([update_grad, reset_grad, hidden_proj_grad])
            grads["recurrent"] += recurrent_grad @ prev_state.T
            state_grad = (
                state_grad * update + self.weights["recurrent"].T @ recurrent_grad
            ) * mask
        grads["input"] += (gate_grads @ embedded).sum(axis=0)
        embedded_grads = self.weights["input"][:, :-1].T @ gate_grads
        for dim, column in enumerate(grads["embedding"].T):
            column += np.bincount(
                inputs.ravel(), embedded_grads[:, dim].ravel(), len(column)
            )


def _iter_windows(packed: np.ndarray, steps: int) -> Iterator[np.ndarray]:
    """Yield consecutive windows of ``steps`` targets, each prefixed with the preceding token."""
    return (
        packed[start : start + steps + 1] for start in range(0, len(packed) - 1, steps)
    )


def _pack_sequences(lengths: np.ndarray, n_lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack documents, longest first, into the least loaded lane; return lanes and start offsets."""
    heap = [(0, lane) for lane in range(n_lanes)]
    placements = np.empty((len(lengths), 2), np.int64)
    for doc_idx in np.argsort(-lengths, kind="stable").tolist():
        start, lane = placements[doc_idx] = heap[0]
        heapq.heapreplace(heap, (start + int(lengths[doc_idx]), lane))
    return placements[:, 1], placements[:, 0]
