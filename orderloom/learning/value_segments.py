"""Segment orders into Low, Medium and High using k-means (k=3) on log order value.

In one dimension, optimal clusters are contiguous intervals. So instead of using random initialization, an exhaustive
search finds the best two split points of a fine-grained histogram. Lloyd iterations over the orders then only refine
the assignments within the boundary bins.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import measures
from orderloom.reports.orders import SEGMENTS
from orderloom.runtime import create_small_df
from orderloom.sources.namespace import publish_table

MODEL = "value_segment_model"

# Bounds on the logarithm of a positive decimal(38,6), and the initial histogram bin width.
LOG_RANGE = (-14, 75)
BIN_WIDTH = 2**-7
SUB_BINS_PER_SPLIT = 16

# If the within-bin sum of squared errors (SSE) is at most this fraction of the within-cluster SSE, the best split of
# the bins is within 4% of the optimum.
MAX_BIN_VARIANCE_FRACTION = 1 / 4000

CENTER_TOLERANCE = 1e-3


def order_values(lines: DataFrame) -> DataFrame:
    """Sum net revenue into ``order_value`` for each non-null order id, keeping only positive totals."""
    orders = (
        lines.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.sum(measures.net_revenue()).alias("order_value"))
    )
    return orders.filter("order_value > 0")


def _find_optimal_three_way_split(
    counts: np.ndarray, means: np.ndarray
) -> tuple[list[float], float]:
    """Split sorted bins into the three contiguous clusters that minimize SSE. Return their centers and the SSE."""
    centered_means = means - np.average(means, weights=counts)
    prefix_counts = np.cumsum([0, *counts])
    prefix_sums = np.cumsum([0, *(counts * centered_means)])
    num_bins = len(counts)

    def compute_gain(start: int | np.ndarray, stop: int | np.ndarray) -> np.ndarray:
        return (prefix_sums[stop] - prefix_sums[start]) ** 2 / (
            prefix_counts[stop] - prefix_counts[start]
        )

    def find_best_second_split(first_split: int) -> tuple[float, int, int]:
        second_splits = np.arange(first_split + 1, num_bins)
        gains = (
            compute_gain(0, first_split)
            + compute_gain(first_split, second_splits)
            + compute_gain(second_splits, num_bins)
        )
        return gains.max(), first_split, second_splits[gains.argmax()]

    _, *split_points = max(map(find_best_second_split, range(1, num_bins - 1)))
    cluster_slices = [
        slice(start, stop) for start, stop in pairwise([0, *split_points, num_bins])
    ]
    centers = [
        float(np.average(means[bins], weights=counts[bins])) for bins in cluster_slices
    ]
    cluster_sse = sum(
        counts[bins] @ (means[bins] - center) ** 2
        for bins, center in zip(cluster_slices, centers, strict=True)
    )
    return centers, cluster_sse


def _compute_initial_centers(log_values: DataFrame) -> list[float]:
    """Compute near-optimal centers from a histogram, subdividing high-SSE bins until binning error is within tolerance."""
    edges = np.arange(*LOG_RANGE, BIN_WIDTH)
    while True:
        binned = (
            Bucketizer(splits=edges.tolist(), inputCol="x", outputCol="bin")
            .transform(log_values)
            .groupBy("bin")
        )
        bin_stats = sorted(
            binned.agg(
                F.count("*"), F.avg("x"), F.var_pop("x"), F.min("x"), F.max("x")
            ).collect()
        )
        _, counts, means, variances, minima, maxima = (
            np.array(bin_stats, dtype=float).reshape(-1, 6).T
        )
        centers, cluster_sse = (
            _find_optimal_three_way_split(counts, means)
            if len(bin_stats) >= len(SEGMENTS)
            else ([], 0.0)
        )
        bin_sse = counts * variances * (minima < maxima)
        if bin_sse.sum() <= MAX_BIN_VARIANCE_FRACTION * cluster_sse:
            return centers
        needs_split = bin_sse >= min(bin_sse.mean(), bin_sse.max())
        edges = np.union1d(
            edges,
            np.linspace(
                minima[needs_split], maxima[needs_split], SUB_BINS_PER_SPLIT + 1
            ),
        )


def _nearest_center_index(x: Column, centers: Sequence[float]) -> Column:
    """Return the index of the center nearest to ``x``."""
    return sum(
        (x > (lower + upper) / 2).cast("int") for lower, upper in pairwise(centers)
    )


def fit_centers(orders: DataFrame) -> list[float]:
    """Return the three sorted cluster centers of ``ln(order_value)``, or ``[]`` for fewer than three distinct values."""
    log_values = orders.select(F.ln("order_value").alias("x"))
    centers = _compute_initial_centers(log_values)
    while centers:
        means = [
            mean
            for _, mean in sorted(
                log_values.groupBy(_nearest_center_index(F.col("x"), centers))
                .avg("x")
                .collect()
            )
        ]
        if len(means) < len(centers) or np.allclose(
            means, centers, rtol=0, atol=CENTER_TOLERANCE
        ):
            break
        centers = means
    return centers


def publish_value_segments(orders: DataFrame, target: str) -> DataFrame:
    """Fit segments on materialized ``order_values`` output, and publish their centers and lower bounds."""
    centers = fit_centers(orders)
    lower_bounds = [
        0.0,
        *(math.exp((lower + upper) / 2) for lower, upper in pairwise(centers)),
    ]
    segments = (
        list(zip(SEGMENTS, centers, lower_bounds, strict=True)) if centers else []
    )
    model = create_small_df(
        orders.sparkSession,
        segments,
        "value_segment string, log_center double, lower_bound double",
    )
    return publish_table(model, target, MODEL)


def assign_segments(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Add each order's nearest ``value_segment`` and ``log_center``. Both are null if the model is empty."""
    centers = sorted(row.log_center for row in model.take(len(SEGMENTS)))
    if not centers:
        return orders.selectExpr(
            "*", "string(NULL) AS value_segment", "double(NULL) AS log_center"
        )
    center_index = _nearest_center_index(F.ln("order_value"), centers)
    return orders.withColumns(
        {
            "value_segment": F.lit(list(SEGMENTS))[center_index],
            "log_center": F.lit(centers)[center_index],
        }
    )
