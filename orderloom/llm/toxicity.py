"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

See Garg et al., "Counterfactual Fairness in Text Classification through Robustness" (2019).

The model is a logistic regression over words and word prefixes, which serve as language-agnostic stems. A text's
score is the maximum over its passages, and weights are non-negative, so long or friendly text cannot dilute abuse.
Identity terms are frequent in abusive text, and an unconstrained fit would learn them as toxic. Labelled sentences
that mention a group are therefore also scored with another group substituted, and the squared logit difference is
added to the loss (counterfactual logit pairing).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from orderloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
    hash_uint64,
)
from orderloom.llm.identity_terms import IDENTITY_TERMS, generate_counterfactual_pairs
from orderloom.llm.texts import (
    ALPHANUMERIC,
    GRAM_BYTES,
    byte_grams,
    flatten_texts,
    leading_bytes,
    split_words,
    apply_text_udf,
    text_slices,
)
from orderloom.llm.training import (
    Adam,
    BinarySample,
    SampleLimit,
    collect_binary_sample,
    sigmoid,
)

THRESHOLD = 0.3
SAMPLE_LIMIT = SampleLimit(texts=4000)
MAX_PAIRS = 20_000
FAIRNESS_WEIGHT = 1.0

PASSAGE_WORDS = 256
STEM_BYTES = range(3, GRAM_BYTES + 1)

# Cap on a word's term frequency within one passage.
MAX_REPEATS = 2

MAX_FEATURES = 4096
SPARSITY_PENALTY = 0.3
TRAINING_STEPS = 400
LEARNING_RATE = 0.2

# Default logit when there are no labels: texts are assumed to be non-toxic.
UNTRAINED_LOGIT = -3.0


def _extract_word_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a feature row per distinct word (0 where it is too short), each word's row index, and per-text word offsets."""
    words = split_words(texts, ALPHANUMERIC)
    encoded = words.array().dictionary_encode()
    data, offsets = flatten_texts(encoded.dictionary)
    grams, sizes = byte_grams(data), np.diff(offsets)
    gram_sizes = np.minimum(sizes, GRAM_BYTES)
    head = grams[offsets[:-1]]
    tail = grams[offsets[1:] - gram_sizes]
    word_hashes = hash_uint64(
        hash_uint64(leading_bytes(head, gram_sizes)) + sizes.astype(np.uint64)
    ) + leading_bytes(tail, gram_sizes)
    stems = [leading_bytes(head, size) * (sizes >= size) for size in STEM_BYTES]
    return (
        np.column_stack([word_hashes, *stems]),
        encoded.indices.to_numpy(),
        words.first,
    )


class _PassageMatrix(NamedTuple):
    """A sparse passage-by-feature matrix. The passages of text ``t`` start at ``first[t]``; each text has at least one."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    first: np.ndarray

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum passage score (weighted feature sum) and the first passage with that score."""
        scores = np.bincount(
            self.rows, weights[self.columns] * self.values, self.first[-1]
        )
        text_ids = offsets_to_segment_ids(self.first)
        max_scores = np.maximum.reduceat(scores, self.first[:-1])
        passages = np.flatnonzero(scores == max_scores[text_ids])
        return max_scores, passages[run_start_mask(text_ids[passages])]

    def gradient(
        self, passages: np.ndarray, score_gradients: np.ndarray, num_features: int
    ) -> np.ndarray:
        """Backpropagate the loss gradient from the scores of the given passages to the weights."""
        passage_gradients = np.bincount(passages, score_gradients, self.first[-1])
        return np.bincount(
            self.columns, passage_gradients[self.rows] * self.values, num_features
        )


def _build_passage_matrix(texts: pa.Array, features: np.ndarray) -> _PassageMatrix:
    """Split each text into evenly sized passages and count the given features in each."""
    entries = [np.empty((3, 0), np.int64)]
    offset_chunks = [np.zeros(1, np.int64)]
    for chunk_slice in text_slices(texts):
        hashes, word_ids, word_offsets = _extract_word_features(texts[chunk_slice])
        columns = (
            pc.index_in(hashes.ravel(), pa.array(features))
            .fill_null(-1)
            .to_numpy()
            .reshape(hashes.shape)
        )
        word_counts = np.diff(word_offsets)
        offsets = offset_chunks[-1][-1] + sizes_to_offsets(
            word_counts // PASSAGE_WORDS + 1
        )

        positions = np.flatnonzero((columns >= 0).any(axis=1)[word_ids])
        text_ids = np.searchsorted(word_offsets, positions, "right") - 1
        passages = (
            offsets[text_ids]
            + (positions - word_offsets[text_ids])
            * np.diff(offsets)[text_ids]
            // word_counts[text_ids]
        )
        pairs, repeats = np.unique(
            passages << 32 | word_ids[positions], return_counts=True
        )
        columns = columns[pairs & 0xFFFFFFFF]
        pair_ids, feature_slots = np.nonzero(columns >= 0)
        entries.append(
            np.stack(
                (
                    pairs[pair_ids] >> 32,
                    columns[pair_ids, feature_slots],
                    np.minimum(repeats, MAX_REPEATS)[pair_ids],
                )
            )
        )
        offset_chunks.append(offsets[1:])
    return _PassageMatrix(*np.hstack(entries), np.concatenate(offset_chunks))


def _count_features(texts: pa.Array) -> pa.Table:
    """Count the distinct words with each ``feature`` per text, and sum the counts over all texts as ``count_sum``."""
    totals = pa.table(
        {"feature": np.empty(0, np.uint64), "count_sum": np.empty(0, np.int64)}
    )
    for chunk_slice in text_slices(texts):
        hashes, word_ids, word_offsets = _extract_word_features(texts[chunk_slice])
        pairs = np.sort(offsets_to_segment_ids(word_offsets) << 32 | word_ids)
        counts = np.bincount(
            pairs[run_start_mask(pairs)] & 0xFFFFFFFF, minlength=len(hashes)
        )
        chunk_counts = pa.table(
            [hashes[hashes != 0], np.repeat(counts, (hashes != 0).sum(axis=1))],
            totals.column_names,
        )
        merged = pa.concat_tables([totals, chunk_counts]).rename_columns(
            ["feature", "count"]
        )
        totals = merged.group_by("feature", use_threads=False).aggregate(
            [("count", "sum")]
        )
    return totals


def _select_features(sample: BinarySample) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most overrepresented in toxic texts, with their log ratios of observed to expected count."""
    toxic, clean = (
        _count_features(sample.texts.filter(sample.labels == label)) for label in (1, 0)
    )
    features = toxic["feature"].to_numpy()
    toxic_counts = toxic["count_sum"].to_numpy()
    all_clean_counts = clean["count_sum"]
    clean_counts = (
        all_clean_counts.take(pc.index_in(toxic["feature"], clean["feature"]))
        .fill_null(0)
        .to_numpy()
    )
    expected_counts = (
        (clean_counts + 1)
        * (toxic_counts.sum() + 1)
        / (all_clean_counts.to_numpy().sum() + 1)
    )
    log_ratios = np.log((toxic_counts + 1) / (expected_counts + 1))
    top_indices = np.lexsort((features, -log_ratios))[:MAX_FEATURES]
    top_indices = top_indices[log_ratios[top_indices] > 0]
    return features[top_indices], log_ratios[top_indices]


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with ``weights`` for at most ``MAX_FEATURES`` hashed ``features``, and ``bias`` as its intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text is toxic. Null and empty texts get the lowest possible score."""
        return apply_text_udf(self.probabilities, "double", text)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity probabilities for one chunk of texts."""
        return pa.array(
            sigmoid(
                _build_passage_matrix(texts, self.features).worst(self.weights)[0]
                + self.bias
            )
        )


def _fit(
    sample: BinarySample, identity_terms: Sequence[Sequence[str]], fairness: float
) -> ToxicityModel:
    features, log_ratios = _select_features(sample)
    train_matrix = _build_passage_matrix(sample.texts, features)
    num_features = len(features)
    pairs = islice(
        generate_counterfactual_pairs(
            (text.as_py() for text in sample.texts), identity_terms
        ),
        MAX_PAIRS,
    )
    pair_matrix = _build_passage_matrix(
        pa.array([sentence for pair in pairs for sentence in pair], pa.string()),
        features,
    )

    weights = np.zeros(num_features)
    bias = np.array([sample.prior_logit() if sample.labels.any() else UNTRAINED_LOGIT])
    optimizer = Adam([weights, bias])
    for step in range(TRAINING_STEPS):
        logits, passages = train_matrix.worst(weights)
        errors = sample.weights * (sigmoid(logits + bias) - sample.labels)
        # Adaptive L1 regularization: features with weaker evidence are penalized more.
        gradient = (
            train_matrix.gradient(passages, errors, num_features)
            + SPARSITY_PENALTY / log_ratios**2
        )

        logits, passages = pair_matrix.worst(weights)
        logit_diffs = logits - logits.reshape(-1, 2)[:, ::-1].ravel()
        gradient += pair_matrix.gradient(
            passages, 2 * fairness * logit_diffs, num_features
        )

        optimizer.step(
            [gradient, errors.sum(keepdims=True)],
            LEARNING_RATE * (1 - step / TRAINING_STEPS),
        )
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(features[weights > 0], weights[weights > 0], float(bias[0]))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = FAIRNESS_WEIGHT,
    sample_limit: SampleLimit = SAMPLE_LIMIT,
) -> ToxicityModel:
    """Fit a model to ``labels.toxic`` (0 or 1, keyed by ``doc_id``) on a per-class sample capped by ``sample_limit``.

    ``fairness`` weights the counterfactual penalty, computed on up to ``MAX_PAIRS`` sampled sentences with their
    ``identity_terms`` swapped. Null labels are ignored, and without toxic examples every text scores low.
    """
    return _fit(
        collect_binary_sample(docs, labels, "toxic", sample_limit),
        identity_terms,
        fairness,
    )


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, unmodified."""
    return docs.filter(model.score("text") < threshold)
