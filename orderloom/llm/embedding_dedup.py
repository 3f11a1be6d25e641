"""Exact near-duplicate search over embeddings, using tiled int8 matrix products with error bounds.

A unit vector u is quantized to s*q, with q in int8 and quantization error e = ||u - s*q||. By the Cauchy-Schwarz
inequality, the cosine similarity of two vectors is at most s*s'*dot(q, q') + e + e' + e*e'. Only pairs whose bound
meets the threshold are recomputed in double precision, since no other pair can meet it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.linking import group_by_block_pairs, union_sets_by_matrix
from orderloom.llm.tables import write_to_scratch
from orderloom.operators.components import with_components
from orderloom.operators.joins import lookup_join

MIN_COSINE = 0.98
INT8_MAX = 127

# Vector components per block (each task holds two blocks), and rows per matrix multiplication batch.
BLOCK_VALUES = 1 << 20
MATMUL_BATCH_ROWS = 512

# Allows for rounding error when the bound itself is computed in single precision.
ROUNDING_TOLERANCE = 1e-5

# If at least this fraction of pairs are candidates, as with near duplicates, compute all cosines in one matrix product.
DENSITY_THRESHOLD = 0.25

# Matrix product rounding depends on shape, so cosines this close to the threshold are rechecked pair by pair.
TIE_TOLERANCE = 1e-10

VALID_VECTOR_SQL = """
    label IS NOT NULL AND exists(vector, value -> value != 0)
    AND forall(vector, value -> value IS NOT NULL AND abs(value) < double('infinity'))
"""


class QuantizedVectors(NamedTuple):
    """Unit vectors approximated as ``scales`` times int8 ``codes``, with their L2 quantization ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantize(unit_vectors: np.ndarray) -> QuantizedVectors:
    """Quantize each unit vector to int8, scaling its largest absolute component to ``INT8_MAX``."""
    scales = np.abs(unit_vectors).max(axis=1) / INT8_MAX
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    return QuantizedVectors(codes, scales.astype(np.float32), errors.astype(np.float32))


def cosine_upper_bounds(
    vectors: QuantizedVectors, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the pairwise cosine similarities of the rows indexed by ``left`` and ``right``."""
    codes, scales, errors = vectors
    # Matrix multiplication is only fast for floats. Use a type that represents every sum of int8 products exactly.
    dtype = np.float32 if codes.shape[1] * INT8_MAX**2 < 1 << 24 else np.float64
    bounds = codes[left].astype(dtype) @ codes[right].astype(dtype).T
    bounds *= np.outer(scales[left], scales[right])
    bounds += np.outer(1 + errors[left], 1 + errors[right]) - (1 - ROUNDING_TOLERANCE)
    return bounds


def _iter_slice_pairs(
    left: np.ndarray, right: np.ndarray | None
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield slices covering each pair once, across two blocks or within one, with a flag for diagonal slices."""
    columns = left if right is None else right
    for row_start in range(0, len(left), MATMUL_BATCH_ROWS):
        for col_start in range(
            row_start if right is None else 0, len(columns), MATMUL_BATCH_ROWS
        ):
            yield left[row_start : row_start + MATMUL_BATCH_ROWS], columns[
                col_start : col_start + MATMUL_BATCH_ROWS
            ], right is None and col_start == row_start


def _verify_candidate_pairs(
    left: np.ndarray, right: np.ndarray, candidates: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return a mask of the candidate pairs whose double-precision cosine similarity is at least ``min_cosine``."""
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    is_match = np.zeros(candidates.shape, bool)
    if np.count_nonzero(candidates) >= DENSITY_THRESHOLD * candidates.size:
        cosines = left @ right.T
        cosines /= norm_products
        is_match = candidates & (cosines > min_cosine + TIE_TOLERANCE)
        candidates = candidates & ~is_match & (cosines >= min_cosine - TIE_TOLERANCE)

    pairs = np.flatnonzero(candidates)
    for batch in np.array_split(pairs, len(pairs) * left.shape[1] // BLOCK_VALUES + 1):
        rows, columns = np.divmod(batch, len(right))
        is_match[rows, columns] = (
            np.vecdot(left[rows], right[columns]) / norm_products[rows, columns]
            >= min_cosine
        )
    return is_match


def _find_tile_edges(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked vector's link count and the lowest node in its connected component, within one tile."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = (
        tile["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(tile), -1)
    )
    # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring extreme components.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    quantized = quantize(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))

    is_low = tile["block"].to_numpy() == tile["low"].to_numpy()
    high_indices = (
        None if tile["low"][0] == tile["high"][0] else np.flatnonzero(~is_low)
    )
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for rows, columns, is_diagonal in _iter_slice_pairs(
        np.flatnonzero(is_low), high_indices
    ):
        candidates = cosine_upper_bounds(quantized, rows, columns) >= min_cosine
        candidates = np.triu(candidates, 1) if is_diagonal else candidates
        if not candidates.any():
            continue
        row_mask = candidates.any(axis=1)
        column_mask = candidates.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        candidates = candidates[row_mask].compress(column_mask, axis=1)
        is_match = _verify_candidate_pairs(
            vectors[rows], vectors[columns], candidates, min_cosine
        )
        link_counts[rows] += (is_match * copies[columns]).sum(axis=1)
        link_counts[columns] += (is_match * copies[rows, None]).sum(axis=0)
        union_sets_by_matrix(roots, rows, columns, is_match)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Link vectors with the same ``label`` whose ``embedding`` cosine similarity is at least ``min_cosine``.

    Returns one row per ``vec_id``: ``n_links`` (the number of directly linked vectors), ``component_id`` (the lowest
    id in its connected component), and ``kept`` (true for the vector with that id).

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a null or non-finite
    value. Vectors of different dimensions are never linked. Rows with a null id are dropped, and duplicate ids keep
    the greatest (label, embedding). ``block_values`` limits memory per task and does not affect the result.
    """
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "struct(label, embedding AS vector) AS content"
    )
    rows = write_to_scratch(
        rows.filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max("content").alias("content"))
    )
    rows = rows.select("vec_id", "content.*")

    # Deduplicate identical vectors so they are compared only once, under their lowest id.
    distinct = rows.filter(VALID_VECTOR_SQL).groupBy(
        "label", "vector", F.size("vector").alias("width")
    )
    distinct = write_to_scratch(
        distinct.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, min_cosine)

    tiles = group_by_block_pairs(
        distinct, ["label", "width"], F.ceil(block_values / F.col("width"))
    )
    edges = write_to_scratch(
        tiles.applyInArrow(find_edges, "node long, root long, links long")
    )
    link_counts = distinct.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    components = with_components(
        link_counts, "node", edges.select("node", "root"), "component"
    )
    return lookup_join(rows, components, ["label", "vector"], "left").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component, vec_id) = vec_id AS kept",
    )
