"""Tests for sparse lookup joins, which avoid shuffling most unmatched rows."""

import pytest

from orderloom import schemas
from orderloom.modeling import feed
from orderloom.operators import joins
from tests.helpers import (
    line,
    make_message,
    collect_sorted_rows,
    count_shuffled_rows,
    table,
)


@pytest.mark.parametrize("words", [1, 1000])
def test_sparse_lookup_matches_left_join_regardless_of_filter_saturation(
    spark, without_broadcast, monkeypatch, words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 6000, 7).selectExpr(
        "int(nullif(id, 0)) AS key", "-id AS label"
    )
    assert collect_sorted_rows(
        joins.sparse_lookup_join(df, lookup_df, "key")
    ) == collect_sorted_rows(df.join(lookup_df, "key", "left"))


def test_merge_avoids_shuffling_most_unmatched_rows(spark, without_broadcast):
    staged_df = table(spark, [*map(line, range(5000)), line(0), line(None)])
    feed_df = table(
        spark, [make_message(n, n * 100, quantity=2) for n in range(60)], schemas.FEED
    )
    merged_df = feed.apply_feed(staged_df, feed_df)
    action_counts = collect_sorted_rows(
        merged_df.groupBy("merge_action", "quantity").count()
    )
    assert action_counts == [("inserted", 2, 10), ("kept", 1, 4951), ("updated", 2, 50)]
    assert count_shuffled_rows(merged_df) < 1000
