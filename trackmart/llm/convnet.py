"""A small convolutional text classifier in NumPy.

Based on Kim, "Convolutional neural networks for sentence classification". Words are hashed to rows of an embedding
table, and filters of several widths are convolved over a text's embeddings. Max pooling keeps each filter's strongest
activation, while mean pooling distinguishes an isolated match from many. Both feed a logistic output unit.

A word's embedding concatenates its own row with the rows of its stems, so an inflection unseen in training still
benefits from words with the same stems. Sharing only the shortest stem has little effect.

With random embeddings and few labels, the network would overfit to rare words long before learning the predictive ones.
One channel is therefore frozen to each word's log odds ratio for the positive class. During training this is computed
leave-one-out, so a text's own label does not leak into its features, just as at inference time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from trackmart.llm.arrays import lengths_to_bounds, changes, bounds_to_parent_indices
from trackmart.llm.words import HashedWords, hash_words_and_stems

BUCKETS = 1 << 19
CHANNELS = 3
STEM_LENGTHS = (4, 6)
FILTER_WIDTHS = np.repeat([1, 2, 3], 6)

_SPAN = int(FILTER_WIDTHS.max())
_FORMS = 1 + len(STEM_LENGTHS)
_INPUTS = _FORMS * CHANNELS
# All filters are zero-padded to the maximum width.
_WITHIN_WIDTH = np.arange(_SPAN * _INPUTS) < _INPUTS * FILTER_WIDTHS[:, None]
# Index of the all-zero embedding row, used for padding and out-of-vocabulary words.
_BLANK = BUCKETS
# Smoothing pseudo-count, in texts, that shrinks a word's log odds ratio towards zero.
_PRIOR_TEXTS = 8
# Mean activations are expressed per this many words, which puts them on the same scale as the max activations.
_MEAN_PER_WORDS = 50
_WINDOWS_AT_ONCE = 1 << 12
_BATCH_TEXTS = 32
_RATE, _EMBEDDING_RATE, _DECAY = 0.04, 0.02, 1e-3


@dataclass
class TextCnn:
    """Model weights. `tenants` stores the word or stem hash assigned to each embedding row, to reject collisions."""

    tenants: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the embedding row index for each hash."""
        rows = (hashes & (BUCKETS - 1)).astype(np.int32)
        return np.where(self.tenants[rows] == hashes, rows, _BLANK)

    def embedded(self, rows: np.ndarray) -> np.ndarray:
        """Build each word's embedding by concatenating the rows for the word and its stems."""
        return self.embeddings.take(rows, axis=0).reshape(-1, _INPUTS)

    def scores(self, words: HashedWords) -> np.ndarray:
        """Return the positive-class probability of each text, given the output of `extract_word_features`."""
        rows, bounds = pad_between_texts(self.rows_of(words.hashes), words.bounds)
        text_ids, (maxima, totals) = bounds_to_parent_indices(bounds), np.zeros(
            (2, len(self.filters), len(bounds) - 1)
        )
        for start in range(0, len(text_ids), _WINDOWS_AT_ONCE):
            stop = start + _WINDOWS_AT_ONCE
            activations = self._responses(
                _sliding_windows(self.embedded(rows[start : stop + _SPAN - 1]))
            )
            text_starts = np.flatnonzero(changes(text_ids[start:stop]))
            batch_ids = text_ids[start + text_starts]
            maxima[:, batch_ids] = np.maximum(
                maxima[:, batch_ids],
                np.maximum.reduceat(activations, text_starts, axis=1),
            )
            totals[:, batch_ids] += np.add.reduceat(activations, text_starts, axis=1)
        return self._head(maxima, totals * _MEAN_PER_WORDS / np.diff(bounds))[1]

    def gradients(
        self, inputs: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the mean log loss gradients for the filters, filter bias, output weights, output bias and `inputs`."""
        windows = _sliding_windows(inputs)
        lengths = np.diff(bounds)
        activations = self._responses(windows)
        filter_idx = np.arange(len(self.filters))[:, None]
        max_idx = np.stack(
            [
                start + activations[:, start:stop].argmax(1)
                for start, stop in zip(bounds, bounds[1:])
            ],
            1,
        )
        means = (
            np.add.reduceat(activations, bounds[:-1], axis=1)
            * _MEAN_PER_WORDS
            / lengths
        )
        features, scores = self._head(activations[filter_idx, max_idx], means)

        errors = (scores - labels) / len(labels)
        grad_maxima, grad_means = np.split(np.outer(self.output, errors), 2)
        grad_activations = np.repeat(
            (grad_means * _MEAN_PER_WORDS / lengths / (1 + means)).astype(inputs.dtype),
            lengths,
            1,
        )
        grad_activations[filter_idx, max_idx] += grad_maxima
        grad_activations *= activations > 0
        grad_inputs = np.zeros_like(inputs)
        for offset, filter_slice in enumerate(np.split(self.filters, _SPAN, axis=1)):
            grad_inputs[offset : offset + len(windows)] += (
                grad_activations.T @ filter_slice
            )
        grad_filters = grad_activations @ windows * _WITHIN_WIDTH
        return [
            grad_filters,
            grad_activations.sum(axis=1),
            features @ errors,
            errors.sum(keepdims=True),
            grad_inputs,
        ]

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        return np.maximum(self.filters @ windows.T + self.filter_bias[:, None], 0)

    def _head(
        self, maxima: np.ndarray, means: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        features = np.concatenate([maxima, np.log1p(means)])
        return features, 0.5 + 0.5 * np.tanh(
            (self.output @ features + self.output_bias) / 2
        )


def extract_word_features(texts: pa.Array) -> HashedWords:
    """Return the model input for `texts`: one row per word, with 32-bit hashes of the word and its stems."""
    hashes, bounds = hash_words_and_stems(texts, STEM_LENGTHS)
    return HashedWords(hashes.astype(np.uint32), bounds)


def fit(
    texts: list[np.ndarray],
    labels: np.ndarray,
    positive_rate: float,
    steps: int = 400,
    seed: int = 0,
) -> TextCnn:
    """Train on labelled texts encoded by `extract_word_features`. Training is deterministic.

    Batches are class-balanced, and the output bias is then corrected for the class prior `positive_rate`. If either
    class has no examples, every text scores `positive_rate`.
    """
    rng = np.random.default_rng(seed)
    bucket_hashes, counts = _count_words(texts, labels)
    model = _init_network(bucket_hashes, _log_odds_ratios(counts, [0, 0]), rng)
    leave_one_out_odds = np.stack(
        [_log_odds_ratios(counts, held_out) for held_out in ([1, 0], [0, 1])]
    )
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        model.output[:], steps = 0, 0

    weights = [model.filters, model.filter_bias, model.output, model.output_bias]
    mean_squares = [np.zeros_like(weight) for weight in weights]
    for step in range(steps):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_TEXTS // 2) for indices in class_indices]
        )
        batch_texts = [texts[index] for index in batch]
        rows, bounds = pad_between_texts(
            model.rows_of(np.concatenate(batch_texts)),
            lengths_to_bounds(list(map(len, batch_texts))),
        )
        inputs = model.embedded(rows)
        word_labels = np.repeat(labels[batch], np.diff(bounds))
        inputs[: bounds[-1], ::CHANNELS] = leave_one_out_odds[
            word_labels[:, None], rows[: bounds[-1]]
        ]
        *grad_weights, grad_inputs = model.gradients(inputs, bounds, labels[batch])

        # Use RMSProp for the shared weights and plain SGD for the embeddings, so that rare words are updated least.
        lr_scale = 1 - step / steps
        for weight, mean_square, gradient in zip(weights, mean_squares, grad_weights):
            mean_square += (gradient**2 - mean_square) / min(step + 1, 100)
            weight -= lr_scale * (
                _RATE * gradient / (np.sqrt(mean_square) + 1e-3) + _DECAY * weight
            )
        updates = lr_scale * _EMBEDDING_RATE * grad_inputs.reshape(-1, CHANNELS)
        for channel in range(1, CHANNELS):
            np.subtract.at(
                model.embeddings[:, channel], rows.ravel(), updates[:, channel]
            )
        model.embeddings[_BLANK] = 0
    model.output_bias += np.log(positive_rate / (1 - positive_rate))
    return model


def pad_between_texts(
    rows: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad before each text and after the last, so that no window spans two texts and every text has a window."""
    padded = np.full((len(rows) + _SPAN * len(bounds) - 1, _FORMS), _BLANK)
    padded[np.arange(len(rows)) + _SPAN * (bounds_to_parent_indices(bounds) + 1)] = rows
    return padded, bounds + _SPAN * np.arange(len(bounds))


def _sliding_windows(inputs: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        sliding_window_view(inputs.ravel(), _SPAN * _INPUTS)[::_INPUTS]
    )


def _init_network(
    bucket_hashes: np.ndarray, log_odds: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    embeddings = np.zeros((BUCKETS + 1, CHANNELS), np.float32)
    embeddings[:, 0] = log_odds
    filters = rng.normal(0, 0.1, _WITHIN_WIDTH.shape).astype(np.float32)
    # Initialize the filters to activate on the log odds channel, each at a different threshold.
    filters[:, ::CHANNELS] += 1 / np.sqrt(_FORMS * FILTER_WIDTHS[:, None])
    bias = -rng.uniform(0, 2, len(filters)).astype(np.float32)
    output = np.full(2 * len(filters), 0.05, np.float32)
    return TextCnn(
        bucket_hashes,
        embeddings,
        filters * _WITHIN_WIDTH,
        bias,
        output,
        np.zeros(1, np.float32),
    )


def _count_words(
    texts: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's word hash and its document frequency in the negative and positive classes.

    On a collision, the bucket is assigned to the word that occurs in the most positive texts.
    """
    class_counts = []
    for label in (0, 1):
        sorted_texts = (
            np.sort(text, axis=None)
            for text, text_label in zip(texts, labels)
            if text_label == label
        )
        occurrences = np.concatenate(
            [np.empty(0, np.uint32), *(text[changes(text)] for text in sorted_texts)]
        )
        words, counts = np.unique(occurrences, return_counts=True)
        class_counts.append((words, words & (BUCKETS - 1), counts))
    bucket_hashes = np.zeros(BUCKETS, np.uint32)
    doc_freqs = np.zeros((BUCKETS + 1, 2))
    for words, rows, counts in class_counts:
        order = np.lexsort([-counts, rows])
        most_frequent = order[changes(rows[order])]
        bucket_hashes[rows[most_frequent]] = words[most_frequent]
    for label, (words, rows, counts) in enumerate(class_counts):
        in_vocab = bucket_hashes[rows] == words
        doc_freqs[rows[in_vocab], label] = counts[in_vocab]
    return bucket_hashes, doc_freqs


def _log_odds_ratios(counts: np.ndarray, held_out: list[int]) -> np.ndarray:
    """Return each word's smoothed log odds ratio, clipped at 0, after subtracting `held_out` from its class counts."""
    class_priors = (counts.sum(axis=0) + 1) / (counts.sum() + 2)
    log_negative, log_positive = np.log1p(
        (counts - held_out).clip(min=0) / (_PRIOR_TEXTS * class_priors)
    ).T
    return (log_positive - log_negative).clip(min=0).astype(np.float32)
