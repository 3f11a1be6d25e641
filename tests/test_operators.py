"""Test the DataFrame operators against brute-force results, with skewed keys and across many partitions."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from orderloom.operators.collation import COLLATION, build_match_keys, with_match_key
from orderloom.operators.components import with_components
from orderloom.operators.joins import lookup_join
from orderloom.operators.numbering import get_max_id, with_descending_rank, with_ids
from orderloom.operators.pairs import co_occurrences, build_member_lists
from orderloom.operators.survivors import get_first_rows, get_first_values
from tests.helpers import line, get_executed_plan, collect_sorted_rows, settings, table


@pytest.fixture
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def labels(spark):
    return spark.range(20_000).selectExpr("id AS key", "-id AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(skewed, labels, without_broadcast, how):
    joined_df = lookup_join(skewed, labels, "key", how)
    assert "_salt" in get_executed_plan(
        joined_df
    ) and "Broadcast" not in get_executed_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(labels, "key", how)
    )


def test_salted_lookup_spreads_hot_and_null_keys_across_partitions(
    skewed, labels, without_broadcast, many_partitions
):
    key_partitions = (
        lookup_join(skewed, labels, "key", "left")
        .select("key", F.spark_partition_id())
        .collect()
    )
    for hot_key in (7, None):
        assert (
            len({partition for key, partition in key_partitions if key == hot_key}) >= 4
        )


def test_salted_lookup_matches_int_and_bigint_keys(skewed, labels, without_broadcast):
    int_key_df = labels.withColumn("key", F.col("key").cast("int"))
    assert (
        lookup_join(skewed, int_key_df, "key").count()
        == skewed.join(labels, "key").count()
    )


@pytest.mark.parametrize(
    ("threshold", "join"), [("100k", "ShuffledHashJoin"), ("1k", "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_for_large_lookup_partitions(
    spark, labels, threshold, join
):
    df = spark.range(300_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    expected = df.join(labels, "key").count()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = lookup_join(df, labels, "key")
        assert join in get_executed_plan(joined_df) and "_salt" in get_executed_plan(
            joined_df
        )
        assert joined_df.count() == expected


def test_small_lookup_table_is_broadcast(skewed, labels):
    plan = get_executed_plan(lookup_join(skewed, labels, "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_ids_are_consecutive_across_partitions_and_duplicate_rows(spark):
    df = (
        spark.range(0, 1000, 1, 7)
        .filter("id % 5 != 0 AND id NOT BETWEEN 100 AND 400")
        .select(F.lit("same"))
    )
    ids = [row.number for row in with_ids(df, "number", after=10).collect()]
    assert sorted(ids) == list(range(11, 11 + df.count()))


@pytest.mark.parametrize("partitions", [1, 5])
def test_ordered_ids_do_not_depend_on_partitioning(spark, many_partitions, partitions):
    df = spark.range(300).selectExpr("nullif(id, 0) AS key").repartition(partitions)
    assert dict(with_ids(df, "number", ["key"]).collect()) == {
        key + 1: key or None for key in range(300)
    }


def test_max_id_is_never_negative(spark):
    assert get_max_id(spark.range(-5, -1)) == get_max_id(spark.range(0)) == 0
    assert get_max_id(spark.range(3), spark.range(9)) == 8


def test_descending_rank_ranks_ties_equally_and_nulls_last(
    spark, many_partitions, without_broadcast
):
    df = spark.range(400).selectExpr("nullif(id * id % 97 - 40, 9) AS units")
    ranked = with_descending_rank(df, "units", "place").collect()
    non_null_units = [units for units, _ in ranked if units is not None]
    assert len(non_null_units) < len(ranked) == 400
    assert all(
        rank == 1 + sum(units is None or other > units for other in non_null_units)
        for units, rank in ranked
    )


def test_get_first_rows_sorts_nulls_last_in_every_column(spark):
    lines = table(
        spark,
        [
            line(None, state="A"),
            line(2, state=None),
            line(2, state="Z"),
            line(3, state="B"),
        ],
    )
    assert collect_sorted_rows(
        get_first_rows(lines, ["city"], ["row_id", "state"], lines=F.count("*"))
    ) == [("Lima", 2, "Z", 4)]


def test_get_first_values_skips_nulls(spark):
    names = [(1, None), (2, "Table"), (3, "Desk"), (4, "Desk")]
    lines = [line(row_id, product_name=name) for row_id, name in names] + [
        line(5, product_id="P2", product_name=None)
    ]
    result_df = get_first_values(table(spark, lines), ["product_id"], "product_name")
    assert collect_sorted_rows(result_df) == [("P1", "Table", 2, 2), ("P2", None, 0, 0)]


@pytest.mark.parametrize("block_size", [4, 1000])
def test_co_occurrences_returns_each_pair_once_per_group(
    spark, without_broadcast, block_size
):
    groups = {
        "large": range(60),
        "medium": range(50, 59),
        "pair": [1, 2],
        "single": [1],
    }
    rows = [(name, member) for name, members in groups.items() for member in members]
    member_lists = build_member_lists(
        spark.createDataFrame(rows * 2, "name string, member int"),
        ["name"],
        "member",
        block_size,
    )
    actual = co_occurrences(member_lists).select("name", "smaller", "greater").collect()
    assert sorted(actual) == sorted(
        (name, *pair) for name in groups for pair in combinations(groups[name], 2)
    )
    assert member_lists.agg(F.max(F.size("members"))).first()[0] <= 4 * block_size


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [*pairwise(chain), *((299, leaf) for leaf in range(100, 299)), (300, 300)]
    actual = dict(
        with_components(
            spark.range(302), "id", spark.createDataFrame(edges), "root"
        ).collect()
    )
    assert actual == {
        node: 0 if node < 100 else 100 if node < 300 else node for node in range(302)
    }


def test_match_keys_are_consistent_with_collation(spark):
    edge_cases = [
        "São",
        "São",
        "SAO",
        "sao ",
        "Straße",
        "STRASSE",
        "Øre",
        "ore",
        "ﬁn",
        "Fin",
        "Ωα",
        "ωΑ",
        "a\x01",
        "\x01",
    ]
    spellings = [*edge_cases, "", *map(chr, range(32, 127))]
    text_df = spark.createDataFrame([(text,) for text in spellings], "text string")
    keyed_df = with_match_key(text_df, "text", "key", build_match_keys(text_df))

    def group_texts_by(key):
        return sorted(
            sorted(row[1])
            for row in keyed_df.groupBy(key).agg(F.collect_list("text")).collect()
        )

    assert group_texts_by("key") == group_texts_by(F.collate("text", COLLATION))
    assert ["STRASSE", "Straße"] in group_texts_by("key")
