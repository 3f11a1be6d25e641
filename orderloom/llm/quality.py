"""A quality classifier that reads raw bytes: a small convolutional network, in numpy.

A text is covered with overlapping chunks. Bytes are embedded, learned filters slide over each chunk, and each
filter's strongest response in the chunk is kept. Over the chunks, both the mean and the maximum of these are taken:
the mean tells what a text is like throughout, and the maximum what occurs anywhere in it. A logistic layer turns the
two into one probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from orderloom.llm.arrays import sizes_to_offsets, offsets_to_segment_ids
from orderloom.llm.texts import flatten_texts, apply_text_udf
from orderloom.llm.training import (
    Adam,
    BinarySample,
    SampleLimit,
    collect_binary_sample,
    sigmoid,
)

THRESHOLD = 0.5
SAMPLE_LIMIT = SampleLimit(texts=2000, bytes=8 << 20)

# The symbol that fills the chunk of a short text, after the 256 bytes.
PAD_TOKEN_ID = 256
EMBEDDING_SIZE = 8
FILTER_WIDTH = 8
NUM_FILTERS = 32

# Chunks overlap by more than a filter's width, so each stretch of that width lies whole in one of them.
CHUNK_LENGTH = 256
STRIDE = 240
CHUNKS_PER_BATCH = 16

TRAINING_STEPS = 500
TEXTS_PER_BATCH = 24
LEARNING_RATE = 0.02
WEIGHT_DECAY = 1e-4


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all chunks, and each text's first chunk. A text's last chunk ends where the text does."""
    data, offsets = flatten_texts(texts)
    sizes = np.diff(offsets)
    last_start = np.maximum(sizes - CHUNK_LENGTH, 0)
    first = sizes_to_offsets(-(-last_start // STRIDE) + 1)
    text = offsets_to_segment_ids(first)
    starts = offsets[text] + np.minimum(
        (np.arange(len(text)) - first[text]) * STRIDE, last_start[text]
    )
    symbols = sliding_window_view(np.pad(data, (0, CHUNK_LENGTH)), CHUNK_LENGTH)[
        starts
    ].astype(np.uint16)
    symbols[np.arange(CHUNK_LENGTH) >= sizes[text, None]] = PAD_TOKEN_ID
    return symbols, first


def _mean_max_pool(responses: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the mean and then the maximum of each filter's response over its chunks."""
    means = np.add.reduceat(responses, first[:-1]) / np.diff(first)[:, None]
    return np.hstack((means, np.maximum.reduceat(responses, first[:-1])))


@dataclass(frozen=True)
class QualityModel:
    """The network's parameters, about 17 KB."""

    embedding: np.ndarray
    filters: np.ndarray
    thresholds: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """The probability that a whole text is of good quality. A null or empty text is one chunk of padding."""
        return apply_text_udf(self.probabilities, "double", text)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """The scores of some texts, inside a task."""
        symbols, first = _chunk_texts(texts)
        responses, _ = self._responses(symbols)
        return pa.array(
            sigmoid(_mean_max_pool(responses, first) @ self.output + self.bias)
        )

    def _responses(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By chunk and filter, the strongest response above the filter's threshold, and where it begins."""
        strongest = np.empty((len(symbols), NUM_FILTERS))
        places = np.empty((len(symbols), NUM_FILTERS), np.int64)
        for start in range(0, len(symbols), CHUNKS_PER_BATCH):
            part = slice(start, start + CHUNKS_PER_BATCH)
            embedded = self.embedding.take(symbols[part], axis=0).reshape(
                -1, CHUNK_LENGTH * EMBEDDING_SIZE
            )
            windows = sliding_window_view(
                embedded, FILTER_WIDTH * EMBEDDING_SIZE, axis=1
            )[:, ::EMBEDDING_SIZE]
            sums = (
                self.filters
                @ np.ascontiguousarray(windows).reshape(-1, windows.shape[2]).T
            ).reshape(NUM_FILTERS, len(embedded), -1)
            best = sums.argmax(axis=2)
            strongest[part], places[part] = (
                np.take_along_axis(sums, best[..., None], axis=2)[..., 0].T,
                best.T,
            )
        return np.maximum(strongest - self.thresholds, 0), places

    def gradients(
        self, texts: pa.Array, labels: np.ndarray, weights: np.ndarray
    ) -> list[np.ndarray]:
        """The gradient of the weighted cross-entropy by each parameter, in the order of the fields."""
        symbols, first = _chunk_texts(texts)
        responses, places = self._responses(symbols)
        combined = _mean_max_pool(responses, first)
        text = offsets_to_segment_ids(first)
        errors = weights * (sigmoid(combined @ self.output + self.bias) - labels)

        # Chunks that tie for a maximum share its slope.
        is_top = responses == combined[text, NUM_FILTERS:]
        top_share = is_top / np.add.reduceat(is_top, first[:-1], dtype=np.int64)[text]
        slopes = (
            self.output[:NUM_FILTERS] / np.diff(first)[text, None]
            + self.output[NUM_FILTERS:] * top_share
        )
        slopes *= errors[text, None] * (responses > 0)

        # Only the window with the strongest response takes part; add up the slopes by filter, place in it and symbol.
        seen = sliding_window_view(symbols, FILTER_WIDTH, axis=1)[
            np.arange(len(symbols))[:, None], places
        ]
        taps = np.arange(NUM_FILTERS * FILTER_WIDTH).reshape(NUM_FILTERS, FILTER_WIDTH)
        cells = (taps * len(self.embedding) + seen).ravel()
        by_tap = np.bincount(
            cells, np.repeat(slopes, FILTER_WIDTH), taps.size * len(self.embedding)
        )
        by_tap = by_tap.reshape(taps.size, -1)
        return [
            by_tap.T @ self.filters.reshape(taps.size, -1),
            (by_tap @ self.embedding).reshape(NUM_FILTERS, -1),
            -slopes.sum(axis=0),
            errors @ combined,
            errors.sum(keepdims=True),
        ]


def init_model(random: np.random.Generator, bias: float = 0.0) -> QualityModel:
    """Random filters with no say yet: every text scores the sigmoid of ``bias``."""
    inputs = FILTER_WIDTH * EMBEDDING_SIZE
    embedding = random.normal(0, 0.5, (PAD_TOKEN_ID + 1, EMBEDDING_SIZE)).astype(
        np.float32
    )
    filters = random.normal(0, inputs**-0.5, (NUM_FILTERS, inputs)).astype(np.float32)
    return QualityModel(
        embedding,
        filters,
        np.zeros(NUM_FILTERS),
        np.zeros(2 * NUM_FILTERS),
        np.array([bias]),
    )


def _fit(sample: BinarySample, steps: int) -> QualityModel:
    random = np.random.default_rng(0)
    model = init_model(random, sample.prior_logit())
    classes = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
    if not all(map(len, classes)):
        return model

    # Each batch holds both classes equally, which the bias makes up for in the end.
    parameters = list(vars(model).values())
    weights = np.full(TEXTS_PER_BATCH, 1 / TEXTS_PER_BATCH)
    optimizer, model.bias[0] = Adam(parameters), 0
    for step in range(steps):
        batch = np.concatenate(
            [random.choice(rows, TEXTS_PER_BATCH // 2) for rows in classes]
        )
        gradients = model.gradients(
            sample.texts.take(batch), sample.labels[batch], weights
        )
        decayed = [
            gradient + WEIGHT_DECAY * values
            for gradient, values in zip(gradients, parameters, strict=True)
        ]
        optimizer.step(decayed, LEARNING_RATE * (1 - step / steps))
    model.bias[0] += sample.prior_logit()
    return model


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimit = SAMPLE_LIMIT,
    steps: int = TRAINING_STEPS,
) -> QualityModel:
    """Learn ``labels.quality``, 0 or 1 by ``doc_id``, from a sample of each class that stays within ``bound``.

    Null labels teach nothing. Unless both classes have examples, every text gets the same score: their smoothed share.
    """
    return _fit(collect_binary_sample(docs, labels, "quality", bound), steps)
