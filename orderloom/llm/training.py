"""Training utilities shared by the classifiers: bounded sampling of labelled texts and an Adam optimizer."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_CLASSES = 512


class SampleLimit(NamedTuple):
    """Per-class training sample limits: the maximum number of ``texts``, and the ``bytes`` after which no more are added."""

    texts: int
    bytes: int = 16 << 20


def sample_per_class(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit
) -> tuple[DataFrame, dict]:
    """Return a stratified sample (``label``, 1-based ``rank``, full ``text``) and the label count of each class.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null in either, or with no matching document, are not sampled,
    and duplicate rows count once. Sampling uses a hash of the id, so it is independent of partitioning and row order.
    """
    labels = labels.select("doc_id", "label").dropna().distinct()
    class_sizes = dict(labels.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"There are more than {MAX_CLASSES} classes.")

    # Downsample each class to slightly above its limit, so the window that applies the exact limit sees few rows.
    target_size = 1.25 * sample_limit.texts + 50
    fractions = F.map_from_arrays(
        F.lit(list(class_sizes)),
        F.lit([target_size / size for size in class_sizes.values()]),
    )
    hashed_labels = labels.withColumn("lot", F.xxhash64("doc_id") / 2.0**64 + 0.5)
    hashed_labels = hashed_labels.filter(
        F.col("lot") <= fractions[F.col("label")] if class_sizes else F.lit(False)
    )
    candidates = F.broadcast(
        hashed_labels.orderBy("lot").limit(int(2 * target_size * len(class_sizes)))
    )
    texts = (
        docs.selectExpr("doc_id", "coalesce(text, '') AS text")
        .join(candidates, "doc_id")
        .distinct()
    )

    class_window = Window.partitionBy("label").orderBy("lot", "text")
    preceding_bytes = F.sum(F.octet_length("text")).over(class_window) - F.octet_length(
        "text"
    )
    ranked = texts.withColumns(
        {"rank": F.row_number().over(class_window), "before": preceding_bytes}
    )
    is_within_limit = (F.col("rank") <= sample_limit.texts) & (
        F.col("before") < sample_limit.bytes
    )
    return ranked.filter(is_within_limit).select("label", "rank", "text"), class_sizes


class BinarySample(NamedTuple):
    """Texts with labels of 0 or 1. The sample ``weights`` average 1 and restore the original class proportions."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def prior_logit(self) -> float:
        """Return the smoothed prior log-odds of label 1, which is always finite and is 0 for an empty sample."""
        return float(
            np.log(
                (self.weights @ self.labels + 0.5)
                / (self.weights @ (1 - self.labels) + 0.5)
            )
        )


def collect_binary_sample(
    docs: DataFrame, labels: DataFrame, label_column: str, sample_limit: SampleLimit
) -> BinarySample:
    """Collect the result of ``sample_per_class`` for a 0/1 label column. Other label values are ignored."""
    labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    sample, class_sizes = sample_per_class(docs, labels, sample_limit)
    table = sample.toArrow().sort_by([("rank", "ascending"), ("label", "ascending")])
    label_values = table["label"].to_numpy()
    weights = (
        np.array([class_sizes.get(0, 0), class_sizes.get(1, 0)])[label_values]
        / np.bincount(label_values, minlength=2)[label_values]
    )
    return BinarySample(
        table["text"].combine_chunks(),
        label_values,
        weights * len(label_values) / max(weights.sum(), 1),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Updates parameters in place. See Kingma and Ba, "Adam: A Method for Stochastic Optimization" (2015)."""

    def __init__(
        self, parameters: Sequence[np.ndarray], beta1: float = 0.9, beta2: float = 0.99
    ) -> None:
        self._parameters = parameters
        self._decay = beta1
        self._square_decay = beta2
        self._steps = 0
        self._moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Run one optimization step, changing each parameter by at most roughly ``learning_rate``."""
        self._steps += 1
        learning_rate *= np.sqrt(1 - self._square_decay**self._steps) / (
            1 - self._decay**self._steps
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            self._parameters, gradients, self._moments, strict=True
        ):
            first_moment += (1 - self._decay) * (gradient - first_moment)
            second_moment += (1 - self._square_decay) * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
