"""An exact Hamming-distance self-join of 64-bit fingerprints, using vantage-point trees.

See Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces" (1993).

The top levels of a tree partition the fingerprints into shards. Each fingerprint is resident in one shard and is
replicated as a query to shards whose boundary is within the search distance. Each shard then builds the lower levels
over its resident fingerprints and searches them.

The fraction of a tree that a search scans shrinks only slowly as the tree grows. A large corpus therefore uses a
forest: similar fingerprints match on some of their bit bands, and those band values determine the tree assignment.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.linking import group_by_block_pairs, union_sets
from orderloom.llm.tables import write_to_scratch

FINGERPRINT_BITS = 64
SHARDS_PER_TREE = 16
LEAF_SIZE = 128
TREE_SIZE = 1 << 16

# A forest replicates every fingerprint, which only pays off if it shrinks the trees by at least this factor.
MIN_FOREST_SIZE = 8

# Sample size for choosing vantage points and radii. These affect only tree balance, never the search results.
SAMPLE_SIZE = 128
VANTAGE_CANDIDATES = 8

# A shard that exceeds this many rows because of a dense cluster is split into block pairs.
BLOCK_ROWS = 1 << 20
PAIRS_PER_BATCH = 1 << 17


class Split(NamedTuple):
    """A tree node: fingerprints within ``radius`` of ``vantage`` go to ``near``, the rest to ``far``. Leaves are integer ids."""

    vantage: np.uint64
    radius: int
    near: "Split | int"
    far: "Split | int"


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right)


def build_tree(points: np.ndarray, leaves: range) -> Split | int:
    """Build a tree that partitions ``points`` roughly evenly across the given leaves."""
    if len(leaves) <= 1 or len(points) <= 1:
        return leaves.start
    sample = points[:: max(1, len(points) // SAMPLE_SIZE)]
    # Pick the candidate with the highest distance variance, so that fewer points lie near the boundary.
    vantage = sample[
        _hamming_distances(sample[:VANTAGE_CANDIDATES, None], sample)
        .var(axis=1)
        .argmax()
    ]
    distances = _hamming_distances(points, vantage)
    radius = int(np.abs(np.bincount(distances).cumsum() - len(points) / 2).argmin())
    is_near = distances <= radius
    split_index = min(max(round(len(leaves) * is_near.mean()), 1), len(leaves) - 1)
    return Split(
        vantage,
        radius,
        build_tree(points[is_near], leaves[:split_index]),
        build_tree(points[~is_near], leaves[split_index:]),
    )


def _find_candidate_leaves(
    tree: Split | int, points: np.ndarray, rows: np.ndarray, max_distance: int
) -> Iterator[tuple]:
    """Yield each leaf with the rows that may be within ``max_distance`` of it, pruning by the triangle inequality."""
    if isinstance(tree, int):
        yield tree, rows
    elif len(rows):
        distances = _hamming_distances(points[rows], tree.vantage)
        yield from _find_candidate_leaves(
            tree.near,
            points,
            rows[distances <= tree.radius + max_distance],
            max_distance,
        )
        yield from _find_candidate_leaves(
            tree.far, points, rows[distances > tree.radius - max_distance], max_distance
        )


def route_to_leaves(
    tree: Split | int, points: np.ndarray, is_resident: np.ndarray, max_distance: int
) -> Iterator[tuple]:
    """Yield each leaf, the rows to compare with its members, and a mask of which of those rows are members.

    Resident points are routed only to their own leaf and later ones, since pairs with an earlier leaf are found from
    the other side.
    """
    assigned_leaf = np.full(len(points), -1)
    for leaf, rows in _find_candidate_leaves(
        tree, points, np.flatnonzero(is_resident), 0
    ):
        assigned_leaf[rows] = leaf
    for leaf, rows in _find_candidate_leaves(
        tree, points, np.arange(len(points)), max_distance
    ):
        rows = rows[assigned_leaf[rows] <= leaf]
        yield leaf, rows, assigned_leaf[rows] == leaf


def _fingerprints_to_numpy(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _find_shard_edges(shard: pa.Table, max_distance: int) -> pa.Table:
    shard = shard.sort_by("node")
    points = _fingerprints_to_numpy(shard)
    is_resident = shard["resident"].to_numpy()
    nodes = shard["node"].to_numpy()
    tree = build_tree(points[is_resident], range(is_resident.sum() // LEAF_SIZE))
    roots = np.arange(len(points))
    for _, rows, is_member in route_to_leaves(tree, points, is_resident, max_distance):
        members = rows[is_member]
        for queries in np.array_split(
            rows, len(rows) * len(members) // PAIRS_PER_BATCH + 1
        ):
            matches = np.flatnonzero(
                _hamming_distances(points[members, None], points[queries])
                <= max_distance
            )
            if len(matches):
                union_sets(
                    roots,
                    members[matches // len(queries)],
                    queries[matches % len(queries)],
                )
    is_non_root = nodes != nodes[roots]
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots][is_non_root]})


def _assign_trees(trees_per_key: int, max_distance: int) -> Column:
    """Return the tree ids for each fingerprint. Any two fingerprints within ``max_distance`` share at least one.

    Such a pair matches on at least n of ``max_distance + n`` bands, so each combination of n bands is a blocking key.
    n is the smallest value whose keys have enough bits to populate all trees.
    """
    if trees_per_key < MIN_FOREST_SIZE:
        return F.array(F.lit(0).cast("long"))
    key_bands = next(
        n
        for n in count(1)
        if FINGERPRINT_BITS * n // (max_distance + n) > trees_per_key.bit_length()
    )
    bands = [
        sum(1 << bit for bit in range(band, FINGERPRINT_BITS, max_distance + key_bands))
        for band in range(max_distance + key_bands)
    ]
    masks = (
        np.array(
            [sum(combination) for combination in combinations(bands, key_bands)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )
    return F.transform(
        F.lit(masks),
        lambda mask, key_index: F.pmod(
            F.xxhash64(mask.bitwiseAND(F.col("fingerprint"))), trees_per_key
        )
        * len(masks)
        + key_index,
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges that span the connected components formed by fingerprints at most ``max_distance`` bits apart.

    ``fingerprints`` is a materialized table of ``node`` and ``fingerprint``, both non-null longs. Every matching pair
    is found, but a shard emits at most one edge per node, regardless of cluster density.
    """
    sample = (
        fingerprints.select("fingerprint")
        .orderBy(F.xxhash64("fingerprint"))
        .limit(SAMPLE_SIZE)
    )
    routing_tree = build_tree(
        _fingerprints_to_numpy(sample.toArrow()), range(SHARDS_PER_TREE)
    )

    def assign_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, rows, is_member in route_to_leaves(
                routing_tree,
                _fingerprints_to_numpy(batch),
                np.ones(len(batch), bool),
                max_distance,
            ):
                shard_batch = batch.take(rows).append_column(
                    "shard", pa.array(np.full(len(rows), shard))
                )
                yield shard_batch.append_column("resident", pa.array(is_member))

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_shard_edges(shard, max_distance)

    tree_ids = _assign_trees(fingerprints.count() // tree_size, max_distance)
    exploded = fingerprints.select(
        "node", "fingerprint", F.explode(tree_ids).alias("tree")
    )
    sharded = write_to_scratch(
        exploded.mapInArrow(
            assign_shards,
            "node long, fingerprint long, tree long, shard long, resident boolean",
        )
    )
    return group_by_block_pairs(sharded, ["tree", "shard"], BLOCK_ROWS).applyInArrow(
        search_shard, "node long, root long"
    )
