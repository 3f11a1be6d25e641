"""Test SimHash against a per-bit majority vote, and vantage-point search against an all-pairs comparison."""

import numpy as np
import pytest
import xxhash

from orderloom.llm import vantage_points
from orderloom.llm.simhash import find_near_duplicate_groups, remove_near_duplicates
from orderloom.runtime import create_small_df
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_connected_components,
    whitespace_tokens,
    generate_text,
)


def reference_simhash(text):
    words = whitespace_tokens(text)
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def pairwise_within_distance(fingerprints, max_distance):
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def generate_near_duplicate_fingerprints(count):
    """Generate fingerprints that are either random or within Hamming distance 6 of an earlier one."""
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 1 << 64, count, np.uint64)
    for index in range(count // 4, count):
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(1, 7), replace=False)
        )
        fingerprints[index] = fingerprints[rng.integers(index)] ^ np.uint64(flip_mask)
    return fingerprints


def test_groups_match_all_pairs_reference(spark, without_broadcast):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  b\nC",
        "a b c d",
        "a b c d e",
        "la " * 50,
        generate_text("long", 500_000),
    ]
    texts += [generate_text(n % 5, 400 + n) for n in range(60)] + [
        generate_text("copied")
    ] * 40
    fingerprints = np.array([reference_simhash(text) for text in texts], np.uint64)
    groups = reference_connected_components(
        range(len(texts)), pairwise_within_distance(fingerprints, 4)
    )
    assert len(set(groups)) < len(set(fingerprints.tolist()))
    expected = zip(
        range(len(texts)), fingerprints.view(np.int64).tolist(), groups, strict=True
    )
    assert_same_rows(
        find_near_duplicate_groups(make_documents(spark, texts)).collect(),
        list(expected),
    )


def test_tree_prunes_candidates_without_missing_close_pairs():
    fingerprints = generate_near_duplicate_fingerprints(3000)
    tree = vantage_points.build_tree(fingerprints, range(128))
    is_candidate = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for _, indices, is_primary in vantage_points.route_to_leaves(
        tree, fingerprints, np.ones(len(fingerprints), bool), 4
    ):
        is_candidate[np.ix_(indices, indices[is_primary])] = True
    assert (is_candidate | is_candidate.T)[
        pairwise_within_distance(fingerprints, 4)
    ].all()
    assert is_candidate.mean() < 0.2


@pytest.mark.parametrize(
    ("tree_size", "block_rows"), [(10**6, 10**6), (200, 10**6), (10**6, 500)]
)
def test_edges_span_components_with_tree_forest_and_tiled_search(
    spark, monkeypatch, tree_size, block_rows
):
    monkeypatch.setattr(vantage_points, "BLOCK_ROWS", block_rows)
    fingerprints = generate_near_duplicate_fingerprints(2000)
    nodes_df = create_small_df(
        spark,
        list(enumerate(fingerprints.view(np.int64).tolist())),
        "node long, fingerprint long",
    )
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for src, dst in vantage_points.find_spanning_edges(
        nodes_df, 4, tree_size
    ).collect():
        adjacency[src, dst] = adjacency[dst, src] = True
    assert reference_connected_components(
        range(len(fingerprints)), adjacency
    ) == reference_connected_components(
        range(len(fingerprints)), pairwise_within_distance(fingerprints, 4)
    )


def test_keeps_one_document_per_group(spark):
    text_a = generate_text(1, 2000)
    text_b = generate_text(2)
    rows = [
        (5, text_a),
        (3, f"{text_a} more"),
        (3, f"{text_a} more"),
        (None, text_a),
        (None, text_b),
        (8, None),
        (9, ""),
    ]
    docs = make_documents(spark, rows)
    deduplicated = remove_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (3, f"{text_a} more"),
        (8, None),
        (None, text_b),
    ]
