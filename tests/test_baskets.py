"""Test market basket reports against plain self-joins when some orders far exceed the block size."""

import random
from collections import Counter
from itertools import combinations

import pytest

from orderloom.operators.pairs import BLOCK_SIZE
from orderloom.plain_sql import load_query_sql
from orderloom.reports import baskets, queries
from tests.helpers import (
    assert_same_rows,
    line,
    collect_sorted_rows,
    run_sql,
    table,
    write_tables,
)


def make_basket_lines(contents):
    return [
        line(order_id=f"O{n}", product_id=f"P{product:05}")
        for n, basket in enumerate(contents)
        for product in basket
    ]


@pytest.fixture(scope="module")
def wholesale_dir(tmp_path_factory):
    """Write sales with several large baskets that share products with each other and with many small baskets."""
    rng = random.Random(5)
    common_products = range(12)
    other_products = range(12, 6000)
    large_baskets = [
        rng.sample(common_products, 8)
        + rng.sample(other_products, 3 * BLOCK_SIZE - 9 * n)
        for n in range(6)
    ]
    small_baskets = [rng.sample(range(30), rng.randint(1, 5)) for _ in range(150)]
    return write_tables(
        tmp_path_factory.mktemp("wholesale"),
        {"staged_sales": make_basket_lines(large_baskets + small_baskets)},
    )


def test_many_large_baskets_are_not_expanded_into_pairs(spark):
    # Twenty baskets of 20,000 products. Each shares half its products with the next, and two products are in all of them.
    product_id_expr = "format_string('P%06d', if(id % 20000 < 2, id % 20000, id div 20000 * 10000 + id % 20000)) AS product_id"
    lines = spark.range(400_000).selectExpr(
        "string(id div 20000) AS order_id", product_id_expr
    )
    companions = baskets.also_bought(lines).filter("product_id = 'P015000'")
    expected = [("P000000", 2), ("P000001", 2), ("P010002", 2)]
    assert (
        collect_sorted_rows(companions, "companion_id", "times_bought_together")
        == expected
    )
    assert collect_sorted_rows(
        baskets.frequent_itemsets(lines), "product_2", "order_count"
    ) == [("P000001", 20)]
    assert baskets.product_families(lines).filter("family_size > 1").count() == 2


@pytest.mark.parametrize(
    "query", [queries.also_bought, queries.frequent_bundles, queries.product_families]
)
def test_large_basket_handling_matches_reference_sql(spark, wholesale_dir, query):
    _, expected = run_sql(wholesale_dir, load_query_sql(query))
    assert_same_rows(query(spark, wholesale_dir).collect(), expected)


def test_basket_with_billions_of_pairs_is_not_expanded(spark):
    large_basket = spark.range(100_000).selectExpr(
        "'all' AS order_id", "format_string('P%05d', id) AS product_id"
    )
    lines = large_basket.union(
        table(spark, make_basket_lines([[7, 8, 9]] * 4)).select(
            "order_id", "product_id"
        )
    )

    companions = (
        baskets.also_bought(lines)
        .filter("product_id = 'P00008'")
        .orderBy("companion_rank")
    )
    assert [row.companion_id for row in companions.collect()] == [
        "P00007",
        "P00009",
        "P00000",
    ]
    assert collect_sorted_rows(
        baskets.frequent_itemsets(lines), "bundle_size", "order_count"
    ) == [(2, 5)] * 3 + [(3, 5)]
    assert baskets.product_families(lines).filter("family_size = 3").count() == 3
    assert (
        collect_sorted_rows(baskets.approximate_top_pairs(lines), "pair_occurrences")
        == [(100_000 * 99_999 // 2 + 12,)] * 20
    )


def assert_top_pairs_within_bounds(actual, exact_counts):
    total_occurrences = sum(exact_counts.values())
    reported_pairs = [(row.product_a, row.product_b) for row in sorted(actual)]
    assert [row.pair_rank for row in sorted(actual)] == list(
        range(1, min(20, len(exact_counts)) + 1)
    )
    assert [row.estimated_count for row in sorted(actual)] == sorted(
        map(exact_counts.get, set(reported_pairs)), reverse=True
    )
    assert all(row.pair_occurrences == total_occurrences for row in actual)
    if omitted_pairs := exact_counts.keys() - reported_pairs:
        count_gap = max(map(exact_counts.get, omitted_pairs)) - min(
            map(exact_counts.get, reported_pairs)
        )
        assert count_gap <= 2 * total_occurrences / baskets.PAIR_RESOLUTION


def test_approximate_top_pairs_on_large_tables(spark, large_dir):
    _, pairs = run_sql(large_dir, load_query_sql(queries.product_pairs))
    actual = queries.approximate_top_pairs(spark, large_dir).collect()
    assert_top_pairs_within_bounds(
        actual, {(product_a, product_b): count for product_a, product_b, count in pairs}
    )


@pytest.mark.parametrize(
    "contents",
    [[], [[1], [2]], [[1, 2, 3], [1, 2]], [[n, n + 6000] for n in range(6000)]],
    ids=["no lines", "no pairs", "few pairs", "no popular products"],
)
def test_approximate_top_pairs_returns_available_pairs_up_to_limit(spark, contents):
    actual = baskets.approximate_top_pairs(
        table(spark, make_basket_lines(contents))
    ).collect()
    pairs = (
        (f"P{product_a:05}", f"P{product_b:05}")
        for basket in contents
        for product_a, product_b in combinations(basket, 2)
    )
    assert_top_pairs_within_bounds(actual, Counter(pairs))
