"""A character-level sequence tagger: a bidirectional LSTM with a linear-chain CRF output layer (BiLSTM-CRF).

Tag 0 means "outside any span". Arrays are time-major with the batch axis last, so that every step works on
contiguous memory. Both directions are stacked on one axis and computed together.
"""

import string
from itertools import pairwise

import numpy as np

from shelfrank.functions.arrays import (
    offsets,
    concat_ranges,
    parent_row_indices,
    run_starts,
)
from shelfrank.llm.frames import code_points

Weights = dict[str, np.ndarray]

# Characters are encoded by class, with a separate class for each punctuation mark. Symbol 0 is padding.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\t\n\r\v\f",
    *string.punctuation,
]
_OTHER_SYMBOL = len(_CHAR_CLASSES) + 1
_SYMBOL_TABLE = np.uint8(
    [
        next(
            (n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(code) in chars),
            _OTHER_SYMBOL,
        )
        for code in range(129)
    ]
)
_EMBEDDING_DIM = 6

# Each window tags `_CORE` characters and reads `_MARGIN` more on each side as context, which adjacent windows tag.
_CORE, _MARGIN = 384, 32
_WINDOWS_PER_BATCH = 768
BATCH, _STEP_SIZE = 64, 0.03


def encode_symbols(text: str) -> np.ndarray:
    """Map each character to its input symbol."""
    return _SYMBOL_TABLE.take(code_points(text), mode="clip")


def init_weights(tag_count: int, hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights. The columns of `gates` are the embedding, the bias and the previous hidden state."""
    weights = {
        "embedding": rng.normal(0, 1, (_EMBEDDING_DIM, _OTHER_SYMBOL + 1)),
        "gates": rng.normal(0, 0.2, (2, 4 * hidden, _EMBEDDING_DIM + 1 + hidden)),
        "output": rng.normal(0, 0.2, (2, tag_count, 1 + hidden)),
        "transitions": np.zeros((tag_count, tag_count)),
    }
    weights["gates"][:, hidden : 2 * hidden, _EMBEDDING_DIM] = 1
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _emission_scores(
    weights: Weights, windows: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Compute emission scores (time, tag, batch) for `windows` (time, batch). `cache` collects per-step activations."""
    gates = weights["gates"]
    output = weights["output"]
    hidden, (steps, batch_size) = gates.shape[1] // 4, windows.shape
    inputs = np.zeros((2, gates.shape[2], batch_size), gates.dtype)
    cell = np.zeros((2, hidden, batch_size), gates.dtype)
    inputs[:, _EMBEDDING_DIM] = 1
    scores = np.zeros((steps, output.shape[1], batch_size), gates.dtype)
    symbols = np.ascontiguousarray(windows)
    for step in range(steps):
        for direction, position in enumerate((step, -1 - step)):
            weights["embedding"].take(
                symbols[position],
                axis=1,
                out=inputs[direction, :_EMBEDDING_DIM],
                mode="clip",
            )
        activations = gates @ inputs
        step_inputs = None if cache is None else inputs.copy()
        np.tanh(activations, out=activations)
        # A scaled and shifted tanh is a sigmoid, so one call covers all three gates and the candidate state.
        sigmoids = activations[:, : 3 * hidden]
        sigmoids *= 0.5
        sigmoids += 0.5
        input_gate, forget_gate, output_gate, candidate = activations.reshape(
            2, 4, hidden, batch_size
        ).swapaxes(0, 1)
        prev_cell, cell = cell, forget_gate * cell
        cell += input_gate * candidate
        tanh_cell = np.tanh(cell)
        np.multiply(output_gate, tanh_cell, out=inputs[:, -hidden:])
        forward_scores, backward_scores = output @ inputs[:, _EMBEDDING_DIM:]
        scores[step] += forward_scores
        scores[-1 - step] += backward_scores
        if cache is not None:
            cache.append(
                (
                    step_inputs,
                    inputs[:, _EMBEDDING_DIM:].copy(),
                    input_gate,
                    forget_gate,
                    output_gate,
                    candidate,
                    prev_cell,
                    tanh_cell,
                )
            )
    return scores


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log likelihood of `tags` and its score and transition gradients using forward-backward."""
    scores = scores.astype(np.float64) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for step in range(len(exp_scores)):
        unscaled = exp_scores[step] * (
            exp_transitions.T @ forward[step - 1] if step else 1
        )
        scales[step] = unscaled.sum(axis=0)
        forward[step] = unscaled / scales[step]
    exp_scores /= scales
    for step in range(len(exp_scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])
    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (scores * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    return loss, forward * backward - one_hot, expected_counts - observed_counts


def loss_and_gradients(
    weights: Weights, windows: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the CRF loss for `windows` and `tags`, both (time, batch), and backpropagate it through time."""
    cache = []
    gates = weights["gates"]
    hidden = weights["gates"].shape[1] // 4
    loss, d_scores, d_transitions = _crf_loss(
        _emission_scores(weights, windows, cache), weights["transitions"], tags
    )
    d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(gates.dtype)
    d_output = weights["output"][:, :, 1:].swapaxes(1, 2) @ d_scores

    (
        step_inputs,
        projection_inputs,
        input_gate,
        forget_gate,
        output_gate,
        candidate,
        prev_cell,
        tanh_cell,
    ) = map(np.array, zip(*cache, strict=True))
    gate_derivatives = [
        candidate * 2 * input_gate * (1 - input_gate),
        prev_cell * 2 * forget_gate * (1 - forget_gate),
        tanh_cell * 2 * output_gate * (1 - output_gate),
    ]
    d_gates = np.stack([*gate_derivatives, input_gate * (1 - candidate**2)], axis=2)
    cell_derivative = output_gate * (1 - tanh_cell**2)
    recurrent_weights = gates[:, :, -hidden:].swapaxes(1, 2)
    d_cell = d_hidden_next = 0
    for step in reversed(range(len(windows))):
        d_hidden = d_output[step] + d_hidden_next
        d_cell = d_cell + d_hidden * cell_derivative[step]
        d_gates[step] *= np.stack([d_cell, d_cell, d_hidden, d_cell], axis=1)
        d_hidden_next = recurrent_weights @ d_gates[step].reshape(2, 4 * hidden, -1)
        d_cell = d_cell * forget_gate[step]

    d_gates = d_gates.reshape(len(windows), 2, 4 * hidden, -1)
    d_inputs = gates[:, :, :_EMBEDDING_DIM].swapaxes(1, 2) @ d_gates
    d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
    return loss, {
        "embedding": np.array(
            [
                np.bincount(windows.ravel(), row.ravel(), _OTHER_SYMBOL + 1)
                for row in d_embedded
            ]
        ),
        "gates": (d_gates @ step_inputs.swapaxes(2, 3)).sum(axis=0),
        "output": (d_scores @ projection_inputs.swapaxes(2, 3)).sum(axis=0),
        "transitions": d_transitions,
    }


def train(
    windows: np.ndarray, tags: np.ndarray, tag_count: int, hidden: int, steps: int
) -> Weights:
    """Fit weights to `windows` and their `tags`, one example per row, using Adam with gradient clipping."""
    rng = np.random.default_rng(0)
    weights = init_weights(tag_count, hidden, rng)
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=BATCH)
        _, gradients = loss_and_gradients(
            weights, windows[batch_indices].T, tags[batch_indices].T
        )
        clip_divisor = max(
            np.sqrt(sum((gradient**2).sum() for gradient in gradients.values())), BATCH
        )
        learning_rate = _STEP_SIZE * min(1, 2 * (1 - step / (steps + 1)))
        for name, gradient in gradients.items():
            first_moments[name] += 0.1 * (gradient / clip_divisor - first_moments[name])
            second_moments[name] += 0.01 * (
                (gradient / clip_divisor) ** 2 - second_moments[name]
            )
            rms = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= learning_rate * first_moments[name] / (1 - 0.9**step) / rms
    return weights


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode the best tag sequence for each segment of `scores` (character, tag), assuming tag 0 on both sides."""
    order = np.argsort(-lengths)
    starts, lengths = starts[order], lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    backpointers = np.empty(scores.shape, dtype=np.uint8)
    tags = np.empty(len(scores), dtype=np.uint8)
    for step, count in enumerate(active_counts):
        path_scores = best_scores[:count, :, None] + transitions
        positions = starts[:count] + step
        backpointers[positions], best_scores[:count] = (
            path_scores.argmax(axis=1),
            path_scores.max(axis=1) + scores[positions],
        )
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        positions = starts[:count] + step
        tags[positions] = current_tags[:count]
        current_tags[:count] = backpointers[positions, current_tags[:count]]
    return tags


def _has_span(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return whether the best path of each window in `scores` (character, tag, window) contains a nonzero tag."""
    best_scores = scores[0]
    outside_score = scores[0, 0]
    transition_scores = transitions[:, :, None]
    for emissions in scores[1:]:
        best_scores = (best_scores[:, None] + transition_scores).max(axis=0) + emissions
        outside_score = outside_score + transitions[0, 0] + emissions[0]
    return best_scores.max(axis=0) > outside_score


def _find_candidate_positions(
    weights: Weights, sequence: np.ndarray, core_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the core positions and emission scores of the windows in a padded `sequence` that contain a span."""
    windows = np.lib.stride_tricks.sliding_window_view(sequence, _CORE + 2 * _MARGIN)
    positions, candidate_scores = [], []
    for starts in np.array_split(
        core_starts, 1 + len(core_starts) // _WINDOWS_PER_BATCH
    ):
        scores = _emission_scores(weights, windows[starts - _MARGIN].T)
        span_windows = np.flatnonzero(_has_span(scores, weights["transitions"]))
        rows, steps = np.nonzero(
            windows[starts[span_windows] - _MARGIN, _MARGIN:-_MARGIN]
        )
        positions.append(starts[span_windows[rows]] + steps)
        candidate_scores.append(scores[_MARGIN + steps, :, span_windows[rows]])
    return np.concatenate(positions), np.concatenate(candidate_scores)


def tag_spans(weights: Weights, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """Return each text's (tag, start, stop) spans, one per run of characters with the same nonzero tag.

    Each window is first decoded independently. Windows that contain a span are then merged: each character uses
    the scores of the window whose core contains it, and a single best path is decoded across adjacent cores.
    A span can therefore cross any number of windows. Texts are tagged independently of each other.
    """
    lengths = np.array([len(text) for text in texts], dtype=np.int64)
    window_counts = -(-lengths // _CORE)
    text_starts = offsets(window_counts * _CORE + _MARGIN) + _MARGIN
    sequence = np.zeros(text_starts[-1] + _CORE + _MARGIN, dtype=np.uint8)
    symbols = encode_symbols("".join(texts))
    for text_start, (start, stop) in zip(
        text_starts, pairwise(offsets(lengths)), strict=False
    ):
        sequence[text_start : text_start + stop - start] = symbols[start:stop]
    core_starts = text_starts[
        parent_row_indices(window_counts)
    ] + _CORE * concat_ranges(np.zeros_like(window_counts), window_counts)

    positions, scores = _find_candidate_positions(weights, sequence, core_starts)
    starts = run_starts(positions - np.arange(len(positions)))
    tags = np.zeros(len(sequence), dtype=np.uint8)
    tags[positions] = viterbi(
        scores, weights["transitions"], starts, np.diff(starts, append=len(positions))
    )
    spans = [[] for _ in texts]
    for start, stop in pairwise(run_starts(tags).tolist()):
        if tags[start]:
            text_index = np.searchsorted(text_starts, start, side="right") - 1
            spans[text_index].append(
                (
                    int(tags[start]),
                    start - int(text_starts[text_index]),
                    stop - int(text_starts[text_index]),
                )
            )
    return spans
