"""Two-stage language identification: predict the family, then the language within it.

Each stage is a one-vs-one classifier with a linear support vector machine (SVM) for every pair of classes. An SVM
for two similar languages is trained only on those two, so its weights focus on what distinguishes them. The
features are the square roots of the relative frequencies of hashed byte n-grams over the whole text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import GOLDEN_RATIO_64, offsets_to_segment_ids, expand_ranges
from orderloom.llm.texts import (
    ALPHANUMERIC,
    byte_grams,
    flatten_texts,
    leading_bytes,
    apply_text_udf,
    text_slices,
    translate_bytes,
)
from orderloom.llm.training import SampleLimit, sample_per_class, sigmoid
from orderloom.runtime import create_small_df

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "dravidian": "kn ml ta te".split(),
    "finnic": "et fi".split(),
    "germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "indo-aryan": "bn gu hi mr ne pa si ur".split(),
    "iranian": "fa ku ps tg".split(),
    "malayo-polynesian": "id jv ms su tl".split(),
    "romance": "ca es fr gl it oc pt ro".split(),
    "semitic": "am ar he mt".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "turkic": "az kk ky tk tr tt uz".split(),
}

SAMPLE_LIMIT = SampleLimit(texts=1000, bytes=4 << 20)
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 15
CHUNK_BYTES = 1 << 17

# Limits the model sent to the executors to 128 MiB.
MAX_SVMS = 1024

# Training data is augmented with an excerpt of this length from each text, to improve accuracy on short texts.
EXCERPT_CHARACTERS = 40

SVM_COST = 4.0
MAX_EPOCHS = 30
TOLERANCE = 0.01

# Maps a margin of 1 to a confidence of about 98%.
MARGIN_SCALE = 4.0


class _SparseFeatures(NamedTuple):
    """L2-normalized rows in CSR format. Row ``t`` spans ``offsets[t]:offsets[t + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def _extract_features(texts: pa.Array) -> _SparseFeatures:
    data, offsets = flatten_texts(texts, b" ", b" " * (MAX_NGRAM_LENGTH - 1))
    starts = expand_ranges(offsets[:-1], offsets[1:] - (MAX_NGRAM_LENGTH - 1))
    ngrams = byte_grams(translate_bytes(data, ALPHANUMERIC))[starts]
    rows = (offsets_to_segment_ids(offsets)[starts] << FEATURE_BITS).astype(np.uint32)
    hashes = (
        leading_bytes(ngrams, size) * GOLDEN_RATIO_64 >> 64 - FEATURE_BITS
        for size in range(1, MAX_NGRAM_LENGTH + 1)
    )
    flat_indices, counts = np.unique(
        np.concatenate([rows | buckets.astype(np.uint32) for buckets in hashes]),
        return_counts=True,
    )

    offsets = np.searchsorted(
        flat_indices >> FEATURE_BITS, np.arange(len(offsets), dtype=np.uint32)
    )
    frequencies = counts / np.repeat(
        np.add.reduceat(counts, offsets[:-1]), np.diff(offsets)
    )
    return _SparseFeatures(
        (flat_indices & (1 << FEATURE_BITS) - 1).astype(np.uint16),
        np.sqrt(frequencies, dtype=np.float32),
        offsets,
    )


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit the weights of one hinge-loss SVM by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("rank", "ascending"), ("label", "ascending")])
    full_texts = examples["text"].combine_chunks()
    excerpts = [
        text[len(text) // 2 :][:EXCERPT_CHARACTERS] for text in full_texts.to_pylist()
    ]
    texts = pa.concat_arrays([full_texts, pa.array(excerpts, full_texts.type)])
    targets = examples["side"].to_pylist() * 2
    rows = []
    for chunk in text_slices(texts, CHUNK_BYTES):
        columns, values, offsets = _extract_features(texts[chunk])
        rows += zip(
            np.split(columns, offsets[1:-1]),
            np.split(values, offsets[1:-1]),
            strict=True,
        )

    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        largest_step = 0.0
        for row in rng.permutation(len(rows)).tolist():
            columns, values = rows[row]
            residual = 1 - targets[row] * float(weights.take(columns) @ values)
            if step := min(max(duals[row] + residual, 0), SVM_COST) - duals[row]:
                weights[columns] += step * targets[row] * values
                duals[row] += step
                largest_step = max(largest_step, abs(step))
        if largest_step < TOLERANCE:
            break
    return pa.table({"machine": examples["machine"][:1], "weights": [weights]})


class _OneVsOneClassifier(NamedTuple):
    """Class ``names`` and the SVM ``weights`` for every pair of classes. A positive margin favors the first of a pair."""

    names: list[str]
    weights: list[np.ndarray]

    def play(self, features: _SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted class and a confidence based on its smallest margin. Confidence breaks ties."""
        n_classes = len(self.names)
        n_rows = len(features.offsets) - 1
        margins = np.full((n_classes, n_classes, n_rows), np.inf)
        for (i, j), weights in zip(
            combinations(range(n_classes), 2), self.weights, strict=True
        ):
            margin = np.add.reduceat(
                weights.take(features.columns) * features.values, features.offsets[:-1]
            )
            margins[i, j], margins[j, i] = margin, -margin
        confidence = sigmoid(MARGIN_SCALE * margins.min(axis=1))
        predictions = ((margins > 0).sum(axis=1) + confidence / 2).argmax(axis=0)
        return predictions, confidence[predictions, np.arange(n_rows)]


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over language ``families``, plus one classifier for the languages ``within`` each family."""

    families: _OneVsOneClassifier
    within: list[_OneVsOneClassifier]

    def predict(self, text: Column | str) -> Column:
        """Return a struct column with the predicted ``lang`` and a ``score`` from 0 to 1.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        return apply_text_udf(
            self._predict, "lang string, score double", text, CHUNK_BYTES
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if self.within and len(valid_indices):
            features = _extract_features(texts.take(valid_indices))
            families, family_scores = self.families.play(features)
            for family in np.unique(families):
                in_family = families == family
                predictions, language_scores = self.within[family].play(features)
                languages[valid_indices[in_family]] = np.array(
                    self.within[family].names, object
                )[predictions[in_family]]
                scores[valid_indices[in_family]] = (family_scores * language_scores)[
                    in_family
                ]
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_limit: SampleLimit = SAMPLE_LIMIT,
) -> LanguageModel:
    """Fit a model that predicts ``lang``, sampling each language up to ``sample_limit``. Nulls are ignored.

    Each SVM is fitted in its own task. For family-level SVMs, the sample quota is split among the family's languages.
    """
    sample, sizes = sample_per_class(
        docs, docs.selectExpr("doc_id", "string(lang) AS label"), sample_limit
    )
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(sizes):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)

    # Each class is a list of languages.
    class_sets = [
        list(languages_by_family.values()),
        *(
            [[language] for language in family]
            for family in languages_by_family.values()
        ),
    ]
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    if len(class_pairs) > MAX_SVMS:
        raise ValueError(
            f"These languages need {len(class_pairs)} machines; group them into families more evenly."
        )
    assignments = [
        (svm_id, target, language, -(-sample_limit.texts // len(class_languages)))
        for svm_id, pair in enumerate(class_pairs)
        for target, class_languages in zip((1, -1), pair, strict=True)
        for language in class_languages
    ]
    assignments_df = create_small_df(
        docs.sparkSession, assignments, "machine int, side int, label string, share int"
    )
    examples = sample.join(F.broadcast(assignments_df), "label").filter("rank <= share")
    fitted = (
        examples.groupBy("machine")
        .applyInArrow(_fit_svm, "machine int, weights array<float>")
        .toArrow()
    )

    weights = np.zeros((len(class_pairs), 1 << FEATURE_BITS), np.float32)
    weights[fitted["machine"].to_numpy()] = (
        pc.list_flatten(fitted["weights"]).to_numpy().reshape(-1, weights.shape[1])
    )
    weights_iter = iter(weights)
    family_classifier, *language_classifiers = (
        _OneVsOneClassifier(names, [next(weights_iter) for _ in combinations(names, 2)])
        for names in (list(languages_by_family), *languages_by_family.values())
    )
    return LanguageModel(family_classifier, language_classifiers)
