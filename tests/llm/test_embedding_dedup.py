"""Test quantized similarity search against all-pairs cosine similarity in double precision."""

import numpy as np
import pytest

from orderloom.llm.embedding_dedup import (
    cosine_upper_bounds,
    find_near_duplicate_vectors,
    quantize,
)
from orderloom.llm.linking import union_sets_by_matrix
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import make_documents, reference_connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_cosine_upper_bounds_are_valid_and_usually_tight(width):
    vectors = normalize_vectors(
        np.random.default_rng(width).standard_t(3, (300, width))
    )
    slack = (
        cosine_upper_bounds(quantize(vectors), np.arange(300), np.arange(300))
        - vectors @ vectors.T
    )
    assert slack.min() >= 0
    assert np.median(slack) < 0.07


@pytest.mark.parametrize("block_values", [16 * 200, 1 << 20])
def test_links_near_threshold_match_brute_force(spark, without_broadcast, block_values):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(150, 16))
    vectors = (
        centers[rng.integers(150, size=1200)] + rng.normal(0, 0.16, (1200, 16))
    ).astype(np.float32)
    vectors[::4] = vectors[0]
    labels = (rng.random(1200) < 0.2).astype(int)
    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = reference_connected_components(range(1200), adjacency)
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(1200)
    ]

    embeddings_df = make_documents(
        spark,
        list(zip(range(1200), vectors.tolist(), labels.tolist(), strict=True)),
        SCHEMA,
    )
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df, block_values=block_values).collect(),
        expected,
    )


@pytest.mark.parametrize(
    ("min_cosine", "links"), [(0.96, 5), (np.nextafter(0.96, 1), 2)]
)
def test_cosine_threshold_is_inclusive_and_exact(spark, min_cosine, links):
    vectors = [
        [x * scale, y * scale]
        for x, y in ((3.0, 4.0), (4.0, 3.0))
        for scale in (1, 2, 4)
    ]
    embeddings_df = make_documents(
        spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)], SCHEMA
    )
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(embeddings_df, min_cosine), "n_links"
        )
        == [(links,)] * 6
    )


@pytest.mark.parametrize("share", [0, 0.01, 0.03, 1])
def test_union_by_matrix_matches_connected_components(share):
    rng = np.random.default_rng(0)
    rows, columns = np.split(rng.permutation(200), [80])
    adjacency = np.zeros((200, 200), bool)
    adjacency[np.ix_(rows, columns)] = adjacency_block = rng.random((80, 120)) < share
    roots = np.arange(200)
    union_sets_by_matrix(roots, rows, columns, adjacency_block)
    assert roots.tolist() == reference_connected_components(
        range(200), adjacency | adjacency.T
    )


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [1.0, -float("inf")],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [3e38, -0.0], 1),
        (3, [1e-44, 0.0], 1),
        (4, [1.0, -0.0], 1),
    ]
    rows += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    expected = [(n, 3, 1, n == 1) for n in (1, 2, 3, 4)] + [
        (n, 0, n, True) for n in (5, 6, 7, *range(10, 24))
    ]
    assert_same_rows(
        collect_sorted_rows(
            find_near_duplicate_vectors(make_documents(spark, rows, SCHEMA))
        ),
        expected,
    )
