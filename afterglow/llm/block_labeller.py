"""A bidirectional LSTM that classifies each leaf block of a page as main content or boilerplate.

Each block is encoded as a vector of its tag path, hashed words and length. Two LSTMs read the
blocks forwards and backwards, so each prediction has full-page context (Leonhardt et al.,
"Boilerplate Removal using a Neural Sequence Labeling Model", 2020).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from afterglow.llm.html_blocks import PATH_FEATURES, Block
from afterglow.llm.neural import Adam, named_views, init_weight_vector, sigmoid_in_place
from afterglow.llm.words import (
    counts_to_bounds,
    find_words,
    hash_words,
    iter_text_chunks,
    bounds_to_group_ids,
)

WORD_BUCKETS = 128
DENSE, HIDDEN = 32, 16

_PATH_BYTES = -(-len(PATH_FEATURES) // 8)
_NUM_FEATURES = WORD_BUCKETS + len(PATH_FEATURES) + 4
WEIGHT_SHAPES = {
    "dense": (_NUM_FEATURES, DENSE),
    "input": (2, DENSE, 4 * HIDDEN),
    "recurrent": (2, HIDDEN, 4 * HIDDEN),
    "bias": (2, 4 * HIDDEN),
    "output": (2, HIDDEN),
    "direct": (DENSE,),
}
_PAGES_PER_BATCH = 16


def featurize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Build one feature vector per block.

    Features are hashed word frequencies, tag path flags, log word count, link density, whether the
    text ends in a full stop, and a bias term.
    """
    (texts,) = iter_text_chunks(
        pa.array([block.text for block in blocks], pa.large_binary()), np.inf
    )
    words = find_words(texts)
    buckets = (hash_words(texts, words) % np.uint64(WORD_BUCKETS)).view(np.int64)
    flat_indices = bounds_to_group_ids(words.bounds) * WORD_BUCKETS + buckets
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(len(blocks), -1)
    n_words = np.diff(words.bounds)
    packed_paths = b"".join(
        block.path.to_bytes(_PATH_BYTES, "little") for block in blocks
    )
    packed_paths = np.frombuffer(packed_paths, np.uint8).reshape(len(blocks), -1)
    columns = [
        bucket_counts / (n_words[:, None] + 3),
        np.unpackbits(
            packed_paths, axis=1, count=len(PATH_FEATURES), bitorder="little"
        ),
        np.log1p(n_words)[:, None] - 2,
        [(block.link_share, block.text.endswith(b"."), 1) for block in blocks],
    ]
    return np.concatenate(columns, axis=1, dtype=np.float32)


def label_pages(
    params: np.ndarray, pages: Sequence[Sequence[Block]]
) -> list[np.ndarray]:
    """Predict a mask of main-content blocks for each page, using the weight vector ``params``."""
    lengths = np.array([len(page) for page in pages])
    if not lengths.any():
        return [np.zeros(0, bool) for _ in pages]
    inputs = featurize_blocks([block for page in pages for block in page])
    logits, _ = forward(named_views(params, WEIGHT_SHAPES), inputs, lengths)
    return np.split(logits > 0, counts_to_bounds(lengths)[1:-1])


def fit(
    labelled_pages: Sequence[tuple[list[Block], list[bool]]], steps: int, seed: int
) -> np.ndarray:
    """Train on pages with one label per block and return the flat weight vector."""
    params = init_weight_vector(WEIGHT_SHAPES, 0.1, seed)
    rng = np.random.default_rng(seed)
    examples = [
        (featurize_blocks(blocks), np.array(labels))
        for blocks, labels in labelled_pages
        if blocks
    ]
    optimizer = Adam(params)
    for step in range(steps):
        inputs, labels = zip(
            *(examples[i] for i in rng.integers(len(examples), size=_PAGES_PER_BATCH)),
            strict=True,
        )
        lengths = np.array(list(map(len, labels)))
        inputs = np.concatenate(inputs)
        # Apply per-block dropout to word features to avoid overfitting the training vocabulary.
        inputs[rng.random(len(inputs)) < 0.3, :WORD_BUCKETS] = 0
        learning_rate = 0.02 * (1 - step / steps)
        optimizer.step(
            compute_gradient(params, inputs, lengths, np.concatenate(labels)),
            learning_rate,
        )
        params *= 1 - 0.05 * learning_rate
    return params


def forward(
    weights: dict, inputs: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, tuple]:
    """Return block logits and cached activations for concatenated pages of these ``lengths``."""
    dense = np.tanh(inputs @ weights["dense"])
    input_proj = dense @ weights["input"] + weights["bias"][:, None]
    outputs = np.empty((2, len(inputs), HIDDEN), dense.dtype)
    hidden = cell = np.zeros((2, len(lengths), HIDDEN), dense.dtype)
    step_cache = []
    for indices in _bidirectional_step_indices(lengths):
        # Pages are sorted longest first, so the active ones are a prefix of the batch.
        hidden = hidden[:, : indices[1].shape[1]]
        cell = cell[:, : indices[1].shape[1]]
        gate_inputs = input_proj[indices] + hidden @ weights["recurrent"]
        gates = sigmoid_in_place(gate_inputs[..., HIDDEN:].copy())
        candidate = np.tanh(gate_inputs[..., :HIDDEN])
        input_gate, forget_gate, output_gate = _split_gates(gates)
        next_cell = forget_gate * cell + input_gate * candidate
        cell_tanh = np.tanh(next_cell)
        step_cache.append((indices, hidden, cell, gates, candidate, cell_tanh))
        hidden, cell = output_gate * cell_tanh, next_cell
        outputs[indices] = hidden
    logits = (
        np.einsum("dnh,dh->n", outputs, weights["output"]) + dense @ weights["direct"]
    )
    return logits, (dense, outputs, step_cache)


def compute_gradient(
    params: np.ndarray, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean cross-entropy by backpropagating through whole pages."""
    weights = named_views(params, WEIGHT_SHAPES)
    flat_grad = np.zeros_like(params)
    grads = named_views(flat_grad, WEIGHT_SHAPES)
    logits, (dense, outputs, step_cache) = forward(weights, inputs, lengths)
    logit_grads = (sigmoid_in_place(logits) - labels) / len(labels)
    output_grads = logit_grads[:, None] * weights["output"][:, None]
    gate_grads = np.empty((2, len(inputs), 4 * HIDDEN), dense.dtype)
    hidden_grads, cell_grads = np.zeros((2, 2, len(lengths), HIDDEN), dense.dtype)
    for indices, hidden, cell, gates, candidate, cell_tanh in reversed(step_cache):
        active = np.s_[:, : hidden.shape[1]]
        input_gate, forget_gate, output_gate = _split_gates(gates)
        d_hidden = hidden_grads[active] + output_grads[indices]
        d_cell = cell_grads[active] + d_hidden * output_gate * (
            1 - cell_tanh * cell_tanh
        )
        d_gates = np.concatenate(
            [d_cell * candidate, d_cell * cell, d_hidden * cell_tanh], axis=2
        )
        d_gate_inputs = [
            d_cell * input_gate * (1 - candidate * candidate),
            d_gates * gates * (1 - gates),
        ]
        gate_grads[indices] = d_gate_inputs = np.concatenate(d_gate_inputs, axis=2)
        grads["recurrent"] += hidden.mT @ d_gate_inputs
        hidden_grads[active] = d_gate_inputs @ weights["recurrent"].mT
        cell_grads[active] = d_cell * forget_gate
    grads["output"] += logit_grads @ outputs
    grads["direct"] += logit_grads @ dense
    grads["input"] += dense.T @ gate_grads
    grads["bias"] += gate_grads.sum(axis=1)
    dense_grads = (gate_grads @ weights["input"].mT).sum(axis=0)
    dense_grads += logit_grads[:, None] * weights["direct"]
    grads["dense"] += inputs.T @ (dense_grads * (1 - dense * dense))
    return flat_grad


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        gates[..., :HIDDEN],
        gates[..., HIDDEN : 2 * HIDDEN],
        gates[..., 2 * HIDDEN :],
    )


def _bidirectional_step_indices(
    lengths: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the (direction, block) indices of the active pages at each time step."""
    order = np.argsort(-lengths, kind="stable")
    bounds = counts_to_bounds(lengths)
    endpoints = np.stack([bounds[:-1][order], bounds[1:][order] - 1])
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    direction = np.array([[0], [1]])
    stride = np.array([[1], [-1]])
    return [
        (direction, endpoints[:, :count] + step * stride)
        for step, count in enumerate(active_counts)
    ]
