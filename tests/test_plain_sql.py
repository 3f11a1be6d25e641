"""Check that each query with a SQL equivalent matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from orderloom.named_queries import QUERIES
from orderloom.plain_sql import load_query_sql
from tests.helpers import (
    NO_BROADCAST,
    assert_same_rows,
    get_executed_plan,
    run_sql,
    settings,
)

SQL_STATEMENTS = {
    name: load_query_sql(query) or load_query_sql(query, without_ids=True)
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name, statement in SQL_STATEMENTS.items() if statement]
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("query_columns.txt").read_text().splitlines()
)
ORDERED_QUERIES = {
    "top_products",
    "monthly_revenue",
    "continent_returns",
    "discount_volume",
    "yearly_revenue",
    "product_pairs",
    "segment_shares",
    "warehouse_top_products",
    "warehouse_monthly_revenue",
    "warehouse_loss_products",
    "warehouse_discount_volume",
    "warehouse_yearly_revenue",
    "warehouse_product_pairs",
}
SURROGATE_KEY_COLUMNS = (
    "transaction_id",
    "location_id",
    "product_fk",
    "category_fk",
    "sub_category_fk",
    "location_fk",
)
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def check(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[name]
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_executed_plan(result_df)
    ]
    if not load_query_sql(QUERIES[name]):
        result_df = result_df.drop(*SURROGATE_KEY_COLUMNS)
    columns, expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected, ordered=name in ORDERED_QUERIES)
    return expected


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Check the selected queries on one dataset concurrently, since a single query leaves most cores idle.

    Automatic broadcast joins are disabled for the messy dataset to simulate large tables.
    """
    fixture_name = request.param
    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["outcomes"] == fixture_name]
    data_dir = request.getfixturevalue(fixture_name)
    with settings(
        spark, NO_BROADCAST if fixture_name == "messy_dir" else {}
    ), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, spark, data_dir, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("outcomes", ["sample_dir", "messy_dir"], indirect=True)
def test_query_matches_sql_on_populated_tables(outcomes, name):
    assert outcomes[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("outcomes", ["empty_dir"], indirect=True)
def test_query_matches_sql_on_empty_tables(outcomes, name):
    outcomes[name].result()
