"""Blocked pairwise comparison with bounded task size, and union-find helpers that avoid materializing every pair."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from orderloom.llm.tables import write_to_scratch
from orderloom.operators.joins import lookup_join


def group_by_block_pairs(
    df: DataFrame, keys: Sequence[str], block_rows: Column | int
) -> GroupedData:
    """Hash-partition each group of a materialized table into blocks by ``node``, and group by each block pair once.

    Each resulting tile contains the rows whose ``block`` equals its ``low`` or ``high``. These are equal in a
    diagonal tile, which compares a block with itself. A small group produces only that one tile.
    """
    block_counts = write_to_scratch(
        df.groupBy(*keys).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    )
    replicated = lookup_join(df, block_counts, keys).selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tiled = replicated.selectExpr(
        *df.columns,
        "block",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )
    return tiled.groupBy(*keys, "low", "high")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of linked nodes in place. On entry and exit, ``roots`` maps each node to the lowest in its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def union_sets_by_matrix(
    roots: np.ndarray, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
) -> None:
    """Apply ``union_sets`` to an adjacency matrix between two node lists, without materializing the edge list.

    In each iteration every node follows one edge to another set, which at least halves the number of sets that
    still have such edges.
    """
    while (unmerged := adjacency & (roots[rows, None] != roots[columns])).any():
        for sources, targets, cross_edges in (
            (rows, columns, unmerged),
            (columns, rows, unmerged.T),
        ):
            has_cross_edge = cross_edges.any(axis=1)
            union_sets(
                roots,
                sources[has_cross_edge],
                targets[cross_edges[has_cross_edge].argmax(axis=1)],
            )
