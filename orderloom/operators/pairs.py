"""Co-occurrence pairs within groups, with large groups split into blocks and distributed across the cluster.

Groups are represented as *member lists*: rows of the group columns, ``block_count``, ``block`` and the sorted, distinct
``members`` that hash to that block. Only groups larger than two blocks are split, so most are a single row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join
from orderloom.runtime import materialize, shuffle_partitions

BLOCK_SIZE = 256


def regroup_member_lists(
    rows: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Build member lists from rows that already have a sufficient ``block_count``, e.g. from other member lists."""
    blocks = rows.groupBy(
        *group_cols,
        "block_count",
        F.pmod(F.hash(member_col), "block_count").alias("block")
    )
    return blocks.agg(F.sort_array(F.collect_set(member_col)).alias("members"))


def build_member_lists(
    rows: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build the member lists for each group, splitting large groups into blocks.

    Approximate group sizes are sufficient because they affect only how the work is partitioned, not the result.
    """
    hashed = rows.select(
        *group_cols, member_col, F.xxhash64(*group_cols).alias("group_hash")
    )
    group_sizes = hashed.groupBy("group_hash").agg(
        F.approx_count_distinct(member_col, rsd=0.2).alias("size")
    )
    block_count = F.ceil(F.col("size") / block_size).cast("int").alias("block_count")
    large_groups = materialize(
        group_sizes.filter(F.col("size") > 2 * block_size).select(
            "group_hash", block_count
        )
    )
    if large_groups.count() == 0:
        return regroup_member_lists(
            rows.withColumn("block_count", F.lit(1)), group_cols, member_col
        )

    small_group_rows = lookup_join(
        hashed, large_groups, "group_hash", "left_anti"
    ).withColumn("block_count", F.lit(1))
    split_lists = materialize(
        regroup_member_lists(
            lookup_join(hashed, large_groups, "group_hash"), group_cols, member_col
        )
    )
    return regroup_member_lists(small_group_rows, group_cols, member_col).unionByName(
        split_lists
    )


def _pairs_inside_blocks(
    member_lists: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    exploded = member_lists.filter("size(members) > 1").selectExpr(
        *group_cols, "members", "posexplode(members) AS (at, smaller)"
    )
    return exploded.selectExpr(
        *group_cols,
        "smaller",
        "explode(slice(members, at + 2, size(members))) AS greater"
    )


def _pairs_across_blocks(
    member_lists: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Pair members from different blocks of a group, using one intermediate row per pair of blocks."""
    block_pair_keys = [*group_cols, "low_block", "high_block"]
    block_pairs = (
        member_lists.filter("block_count > 1")
        .selectExpr("*", "explode(sequence(0, block_count - 1)) AS partner")
        .filter("block != partner")
        .selectExpr(
            "*",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
        # Use an explicit partition count so AQE does not coalesce these small but expensive rows into a few tasks.
        .repartition(shuffle_partitions(member_lists.sparkSession), *block_pair_keys)
        .groupBy(*block_pair_keys)
        .agg(F.collect_list("members").alias("sides"))
        .filter("size(sides) = 2")
    )
    return (
        block_pairs.selectExpr(
            *group_cols, "get(sides, 1) AS others", "explode(get(sides, 0)) AS one"
        )
        .selectExpr(*group_cols, "one", "explode(others) AS other")
        .selectExpr(
            *group_cols,
            "least(one, other) AS smaller",
            "greatest(one, other) AS greater"
        )
    )


def co_occurrences(member_lists: DataFrame) -> DataFrame:
    """Return one row per group and member pair: the group columns, ``block_count``, ``smaller`` and ``greater``."""
    group_cols = [
        column for column in member_lists.columns if column not in ("block", "members")
    ]
    return _pairs_inside_blocks(member_lists, group_cols).unionByName(
        _pairs_across_blocks(member_lists, group_cols)
    )
