"""A convolutional text classifier in NumPy, based on Kim (2014).

Hashed words are embedded, convolved with filters of several widths, max-pooled over the full text and
passed to a logistic output layer. Because of max pooling, a single toxic word has the same effect in a
long text as in a short one.

Max pooling only propagates gradients to the argmax window, so a randomly initialized model rarely finds
the few discriminative words. The first dimension of each embedding is therefore a static channel:
the log odds of the label among the training texts that contain the word.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress, pairwise

import numpy as np
import pandas as pd

from remitlake.llm.words import hash_words

_POSITIONS_PER_CHUNK = 8192
_BATCH_SIZE = 32
# Small samples are trained for extra epochs, up to this many steps or this many words.
_ENOUGH_STEPS, _ENOUGH_WORDS = 400, 10_000_000
_FILTER_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3
_PRIOR_PSEUDOCOUNT = 1.0


@dataclass(frozen=True)
class TextCnnConfig:
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    seed: int = 0


def hash_words_to_buckets(text: str) -> np.ndarray:
    """Hash each word to one of 2**32 buckets, enough that a benign word almost never collides with a toxic one."""
    return hash_words(text).astype(np.uint32)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass
class TextCnn:
    """Text CNN. Only buckets seen in training have an embedding; row 0 is zero, for unseen buckets and padding."""

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each text, given as an array of word buckets."""
        token_ids, offsets = self.lay_out(texts)
        pooled = np.full((len(texts), len(self.output)), -np.inf)
        for start in range(0, offsets[-1], _POSITIONS_PER_CHUNK):
            bounds = np.unique(np.clip(offsets, start, start + _POSITIONS_PER_CHUNK))
            feature_maps = self.convolve(
                self.embeddings.take(
                    token_ids[start : bounds[-1] + self._reach], axis=0
                )
            )
            text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
            pooled[text_indices] = np.maximum(
                pooled[text_indices],
                np.maximum.reduceat(feature_maps, bounds[:-1] - start, axis=1).T,
            )
        return sigmoid(self.activate(pooled) @ self.output + self.output_bias)

    def lay_out(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pad and concatenate the texts into one array of embedding indices, and return it with the text offsets."""
        offsets = np.cumsum([0, *(len(text) + self._reach + 1 for text in texts)])
        token_ids = np.zeros(offsets[-1] + self._reach, np.int64)
        lengths = [len(text) for text in texts]
        pad_offsets = np.repeat(
            self._reach + (self._reach + 1) * np.arange(len(texts)), lengths
        )
        token_ids[np.arange(len(pad_offsets)) + pad_offsets] = (
            self._index.get_indexer(np.concatenate(texts)) + 1
        )
        return token_ids, offsets

    def convolve(self, embedded: np.ndarray) -> np.ndarray:
        """Return the feature maps, with one row per filter and one column per window start position."""
        num_positions = len(embedded) - self._reach
        feature_maps = (
            sum(tap @ embedded[i : i + num_positions].T for i, tap in enumerate(kernel))
            for kernel in self.filters
        )
        return np.vstack(list(feature_maps))

    def activate(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_bias, 0)

    @property
    def _reach(self) -> int:
        return max(len(kernel) for kernel in self.filters) - 1

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.buckets)


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    config: TextCnnConfig = TextCnnConfig(),
) -> TextCnn:
    """Train with mini-batch gradient descent: Adam for the filters and output layer, plain SGD for the embeddings.

    Unless both labels are present, the model predicts a constant: the fraction of examples with
    label 1, or 0 if there are no examples.
    """
    rng = np.random.default_rng(config.seed)
    buckets, counts = _count_document_frequencies(texts, labels)
    model = _init_model(buckets, config, rng)
    if len(set(labels)) < 2:
        model.output[:] = 0
        model.output_bias[:] = np.inf if labels.any() else -np.inf
        return model

    # Use leave-one-out counts so that a training text's own label does not leak into the static channel.
    prior = (counts[1].sum() + 1) / (counts.sum() + 2)
    loo_log_odds = np.stack(
        [
            _log_odds(np.maximum(counts - one_hot[:, None], 0), prior)
            for one_hot in np.eye(2, dtype="f4")
        ]
    )
    optimizer = _Adam(
        [*model.filters, model.filter_bias, model.output, model.output_bias]
    )
    batches = _make_batches(texts, config.epochs, rng)
    for step, batch in enumerate(batches):
        token_ids, offsets = model.lay_out([texts[i] for i in batch])
        embedded = model.embeddings[token_ids]
        embedded[: offsets[-1], 0] = loo_log_odds[
            np.repeat(labels[batch], np.diff(offsets)), token_ids[: offsets[-1]]
        ]
        dense_grads, grad_embedded = compute_gradients(
            model, embedded, offsets, labels[batch]
        )
        lr_scale = 1 - step / len(batches)
        optimizer.step(dense_grads, _FILTER_LEARNING_RATE * lr_scale)
        active = np.flatnonzero(grad_embedded[:, 0].astype(bool) & (token_ids > 0))
        np.subtract.at(
            model.embeddings,
            token_ids[active],
            _EMBEDDING_LEARNING_RATE * lr_scale * grad_embedded[active],
        )
    model.embeddings[:, 0] = _log_odds(counts, prior)
    return model


def compute_gradients(
    model: TextCnn, embedded: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the mean log loss gradients for the parameters (filters, filter bias, output, output bias) and `embedded`."""
    feature_maps = model.convolve(embedded)
    max_indices = np.array(
        [
            start + feature_maps[:, start:end].argmax(axis=1)
            for start, end in pairwise(offsets)
        ]
    )
    hidden = model.activate(feature_maps[np.arange(len(feature_maps)), max_indices])
    grad_logits = (sigmoid(hidden @ model.output + model.output_bias) - labels) / len(
        labels
    )
    grad_pooled = np.outer(grad_logits, model.output) * (hidden > 0)

    grad_filters = []
    grad_embedded = np.zeros_like(embedded)
    num_kernels = len(model.filters)
    for kernel, starts, grad in zip(
        model.filters,
        np.hsplit(max_indices, num_kernels),
        np.hsplit(grad_pooled, num_kernels),
        strict=True,
    ):
        windows = starts + np.arange(len(kernel))[:, None, None]
        grad_filters.append(np.einsum("tf,wtfd->wfd", grad, embedded[windows]))
        np.add.at(grad_embedded, windows, np.einsum("tf,wfd->wtfd", grad, kernel))
    return [
        *grad_filters,
        grad_pooled.sum(axis=0),
        grad_logits @ hidden,
        grad_logits.sum(keepdims=True),
    ], grad_embedded


def _make_batches(
    texts: Sequence[np.ndarray], epochs: int, rng: np.random.Generator
) -> list[np.ndarray]:
    steps_per_epoch = -(-len(texts) // _BATCH_SIZE)
    epochs = max(
        epochs,
        min(
            _ENOUGH_STEPS // steps_per_epoch,
            _ENOUGH_WORDS // (1 + sum(map(len, texts))),
        ),
    )
    return [
        batch
        for _ in range(epochs)
        for batch in np.array_split(rng.permutation(len(texts)), steps_per_epoch)
    ]


def _count_document_frequencies(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed buckets and the per-label document frequency of each embedding row."""

    def count_for_label(label: int) -> tuple[np.ndarray, np.ndarray]:
        unique_buckets = map(np.unique, compress(texts, labels == label))
        return np.unique(
            np.concatenate([np.empty(0, np.uint32), *unique_buckets]),
            return_counts=True,
        )

    (neg_buckets, neg_counts), (pos_buckets, pos_counts) = count_for_label(
        0
    ), count_for_label(1)
    buckets = pd.unique(np.concatenate([neg_buckets, pos_buckets]))
    counts = np.zeros((2, len(buckets) + 1), np.float32)
    index = pd.Index(buckets)
    (
        counts[0, index.get_indexer(neg_buckets) + 1],
        counts[1, index.get_indexer(pos_buckets) + 1],
    ) = (neg_counts, pos_counts)
    return buckets, counts


def _log_odds(counts: np.ndarray, prior: float) -> np.ndarray:
    """Return log odds smoothed toward 0, the value for an unseen word."""
    return np.log1p(counts[1] / (_PRIOR_PSEUDOCOUNT * prior)) - np.log1p(
        counts[0] / (_PRIOR_PSEUDOCOUNT * (1 - prior))
    )


def _init_model(
    buckets: np.ndarray, config: TextCnnConfig, rng: np.random.Generator
) -> TextCnn:
    def init_weights(*shape: int) -> np.ndarray:
        return 0.1 * rng.standard_normal(shape, np.float32)

    embeddings = init_weights(len(buckets) + 1, config.dimensions)
    embeddings[0] = 0
    filters = [
        init_weights(width, config.filters_per_width, config.dimensions)
        for width in config.widths
    ]
    for kernel in filters:
        kernel[:, ::2, 0] += 1 / len(kernel)
    num_filters = len(filters) * config.filters_per_width
    return TextCnn(
        buckets,
        embeddings,
        filters,
        init_weights(num_filters),
        init_weights(num_filters),
        init_weights(1),
    )


class _Adam:
    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, grads: list[np.ndarray], lr: float) -> None:
        self._steps += 1
        for (param, exp_avg, exp_avg_sq), grad in zip(self._state, grads, strict=True):
            grad = grad + _WEIGHT_DECAY * param * (param.ndim > 1)
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**self._steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-8)
            )
