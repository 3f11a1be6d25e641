"""Test approximate aggregations against exact SQL results."""

from bisect import bisect_left, bisect_right

import pytest

from orderloom.reports import queries
from orderloom.reports.approximate import QUANTILE_PERCENTS
from tests.helpers import run_sql

ORDER_COUNTS_SQL = """
    SELECT customer_segment, month, count(DISTINCT order_id)
    FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS month FROM staged_sales)
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
"""
ORDER_VALUES_SQL = """
    SELECT customer_segment, list(net ORDER BY net)
    FROM (
        SELECT customer_segment, sum(quantity * unit_price * (1 - discount_perc * 0.01)) AS net
        FROM staged_sales
        WHERE order_id IS NOT NULL
        GROUP BY customer_segment, order_id
    )
    WHERE net IS NOT NULL
    GROUP BY customer_segment
"""


@pytest.fixture(params=["large_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_order_counts_are_within_five_percent_or_two_orders(spark, data_dir):
    exact_counts = {
        (segment, month): order_count
        for segment, month, order_count in run_sql(data_dir, ORDER_COUNTS_SQL)[1]
    }
    estimates = queries.estimated_order_counts(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for segment, month, estimate in estimates:
        assert estimate == pytest.approx(exact_counts[segment, month], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_a_tenth_of_a_percent(spark, data_dir):
    values_by_segment = dict(run_sql(data_dir, ORDER_VALUES_SQL)[1])
    estimates = queries.order_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(values_by_segment) * len(QUANTILE_PERCENTS)
    for segment, percentile, count, value in estimates:
        assert count == len(values_by_segment[segment])
        assert (
            bisect_left(values_by_segment[segment], value)
            <= count * (percentile + 0.1) / 100
        )
        assert (
            bisect_right(values_by_segment[segment], value)
            >= count * (percentile - 0.1) / 100
        )
