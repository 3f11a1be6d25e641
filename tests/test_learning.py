"""Test the ML models on held-out data, against brute-force results and with insufficient training data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.learning import queries, regressions, return_risk, value_segments
from orderloom.learning.forecast import forecast_monthly_revenue
from orderloom.sources.tables import read_table
from tests.helpers import assert_same_rows, line, collect_sorted_rows, run_sql, table

REVENUE_2014_SQL = """
    SELECT category, strftime(order_date, '2015-%m'), sum(quantity * unit_price)
    FROM staged_sales
    WHERE year(order_date) = 2014
    GROUP BY ALL
"""


def publish_return_risk(spark, data_dir, target, extra_returns=None):
    sales = read_table(spark, data_dir, "staged_sales")
    returns = read_table(spark, data_dir, "order_returns")
    return return_risk.publish_return_risk(
        sales, returns.union(extra_returns) if extra_returns else returns, target
    )


def test_return_risk_auc_and_calibration_on_held_out_year(spark, large_dir, target):
    published = publish_return_risk(spark, large_dir, target)
    scores = published.read(return_risk.SCORES).toPandas()
    num_returned = scores.is_returned.sum()
    rank_sum = scores.return_probability.rank()[scores.is_returned].sum()
    auc = (rank_sum - num_returned * (num_returned + 1) / 2) / (
        num_returned * (len(scores) - num_returned)
    )

    assert auc >= 0.65
    assert scores.return_probability.mean() == pytest.approx(
        scores.is_returned.mean(), rel=0.2
    )
    assert published.read(return_risk.METRICS).first().area_under_roc == pytest.approx(
        auc, abs=0.005
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, target):
    scores = publish_return_risk(spark, sample_dir, target).read(return_risk.SCORES)
    rescored = publish_return_risk(
        spark, sample_dir, target, scores.select(F.lit("Yes"), "order_id")
    )
    expected = [
        (order_id, True, probability) for order_id, _, probability in scores.collect()
    ]
    assert_same_rows(rescored.read(return_risk.SCORES).collect(), expected)


@pytest.mark.parametrize(
    "history",
    [[], [line(order_id="old", order_date="2014-01-01")]],
    ids=["none", "no returns"],
)
def test_scores_all_held_out_orders_with_insufficient_training_data(
    spark, target, history
):
    scoring_lines = [
        line(),
        {"order_id": "blank", "order_date": "2016-01-01"},
        line(order_id="undated", order_date=None),
    ]
    sales = table(spark, history + scoring_lines)
    returns = table(spark, [], schemas.RETURNS)
    scores = collect_sorted_rows(
        return_risk.publish_return_risk(sales, returns, target).read(return_risk.SCORES)
    )
    assert [order_id for order_id, *_ in scores] == ["O1", "blank"]
    assert all(0 <= probability <= 1 for *_, probability in scores)


def test_return_risk_without_orders(spark, empty_dir):
    assert queries.return_risk_scores(spark, empty_dir).count() == 0


def test_discount_response_matches_least_squares_or_is_null(spark):
    rng = random.Random(2)
    noisy_points = [
        (rng.randint(-2, 30), rng.randint(0, 50), rng.randint(1, 900))
        for _ in range(40)
    ]
    points_by_category = {
        "noisy": noisy_points,
        "collinear": [(n % 3, n / 10, 7 + 3 * n / 10) for n in range(9)],
        "one discount": [(n, 0.1, n * n) for n in range(9)],
        "two lines": noisy_points[:2],
        "three lines": noisy_points[:3],
    }
    lines = [
        line(
            category=category,
            quantity=quantity,
            discount_perc=discount,
            unit_price=round(price, 2),
        )
        for category in points_by_category
        for quantity, discount, price in points_by_category[category]
    ]
    fits = {
        row[0]: row[2:]
        for row in regressions.fit_discount_response(table(spark, lines)).collect()
    }

    design_matrix = np.array(
        [(1, discount, price) for _, discount, price in noisy_points]
    )
    coefficients, sse, *_ = np.linalg.lstsq(design_matrix, np.array(noisy_points)[:, 0])
    assert fits.pop("noisy") == pytest.approx(
        (*coefficients, math.sqrt(sse[0] / len(noisy_points)))
    )
    assert fits.pop("three lines")[-1] == 0
    assert list(fits.values()) == [(None,) * 4] * 3


def test_shipping_cost_outliers_are_relative_to_unit_price(spark, target):
    inliers = [
        line(price, unit_price=price, unit_shipping_cost=price / 10)
        for price in range(10, 1000, 10)
    ]
    lines = table(
        spark,
        [
            *inliers,
            line(1, unit_price=50, unit_shipping_cost=40),
            line(2, ship_mode="Air"),
        ],
    )
    model = regressions.publish_shipping_cost_model(lines, target)
    assert collect_sorted_rows(model, "ship_mode") == [("Ground",)]
    assert collect_sorted_rows(
        regressions.find_shipping_cost_outliers(lines, model), "row_id"
    ) == [(1,)]


def min_sum_squared_errors(log_values):
    """Return the minimum within-cluster sum of squares over all three-way splits of the sorted values."""
    values = np.sort(log_values) - np.mean(log_values)
    prefix_sums = np.cumsum([0, *values])
    n = len(values)
    max_explained_ss = 0
    for i in range(1, n - 1):
        j = np.arange(i + 1, n)
        upper_ss = (prefix_sums[j] - prefix_sums[i]) ** 2 / (j - i) + (
            prefix_sums[n] - prefix_sums[j]
        ) ** 2 / (n - j)
        max_explained_ss = max(
            max_explained_ss, prefix_sums[i] ** 2 / i + upper_ss.max()
        )
    return values @ values - max_explained_ss


def assert_near_optimal_clustering(segmented_df):
    orders = segmented_df.toPandas()
    orders["log"] = np.log(orders.order_value.astype(float))
    clusters = orders.groupby(["log_center", "value_segment"]).log.mean().reset_index()
    assert list(clusters.value_segment) == ["Low", "Medium", "High"]
    assert np.allclose(clusters.log_center, clusters.log, rtol=0, atol=0.01)
    distances = (orders.log - orders.log_center).abs()
    assert all(
        (distances <= (orders.log - center).abs() + 1e-12).all()
        for center in clusters.log_center
    )
    assert distances @ distances <= 1.05 * min_sum_squared_errors(orders.log) + 1e-12


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_learned_segments_are_near_optimal(spark, request, folder):
    assert_near_optimal_clustering(
        queries.learned_value_segments(spark, request.getfixturevalue(folder))
    )


def fit_and_assign_segments(spark, prices, target):
    lines = table(
        spark,
        [line(order_id=f"O{i}", unit_price=price) for i, price in enumerate(prices)],
    )
    orders = value_segments.order_values(lines)
    model = value_segments.publish_value_segments(orders, target)
    return model, value_segments.assign_segments(orders, model)


@pytest.mark.parametrize(
    "prices",
    [
        ["9999.98", "9999.99", "0.01"],
        [f"100.{cents % 20:02}" for cents in range(1200)] + [90_000],
    ],
    ids=["three values", "a crowd and an outlier"],
)
def test_clustering_separates_values_in_same_bin(spark, target, prices):
    assert_near_optimal_clustering(fit_and_assign_segments(spark, prices, target)[1])


def test_saved_segment_bounds_lie_between_centroids(spark, target):
    model, _ = fit_and_assign_segments(spark, [1, 100, 10_000], target)
    assert_same_rows(
        collect_sorted_rows(model, "value_segment", "lower_bound"),
        [("Low", 0.0), ("Medium", 10.0), ("High", 1000.0)],
    )


@pytest.mark.parametrize("prices", [[], [5, 5, 9]])
def test_segments_are_null_with_too_few_distinct_values(spark, target, prices):
    _, orders = fit_and_assign_segments(spark, prices, target)
    assert collect_sorted_rows(orders, "value_segment", "log_center") == [
        (None, None)
    ] * len(prices)


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_dir):
    baseline = {
        (category, month): revenue
        for category, month, revenue in run_sql(large_dir, REVENUE_2014_SQL)[1]
    }
    forecast_rows = queries.revenue_forecast(spark, large_dir).collect()
    forecast_error = sum(
        abs(float(actual) - forecast) for *_, actual, forecast in forecast_rows
    )
    baseline_error = sum(
        abs(actual - baseline[category, month])
        for category, month, actual, _ in forecast_rows
    )
    assert len(forecast_rows) == 12 * len(
        {category for category, _ in baseline if category}
    )
    assert forecast_error <= 0.8 * float(baseline_error)


def test_forecast_extrapolates_growth_from_training_years_only(spark):
    units_by_year = {2011: 900, 2012: 4, 2013: 6, 2014: 9, 2015: 700}
    lines = table(
        spark,
        [
            line(order_date=f"{year}-03-01", quantity=quantity)
            for year, quantity in units_by_year.items()
        ],
    )
    zero_revenue_months = [
        ("Office", f"2015-{month:02}", 0, 0.0) for month in range(1, 13) if month != 3
    ]
    assert_same_rows(
        forecast_monthly_revenue(lines).collect(),
        [("Office", "2015-03", 70_000, 1350.0), *zero_revenue_months],
    )


def test_forecast_is_never_null_or_negative(spark):
    overrides_by_category = {
        "refunds": {"quantity": -5},
        "unpriced": {"unit_price": None},
        "one sale": {},
    }
    lines = [
        line(category=name, order_date="2013-05-01", **values)
        for name, values in overrides_by_category.items()
    ]
    forecast_rows = forecast_monthly_revenue(
        table(spark, [*lines, line(category="too new")])
    ).collect()
    assert len(forecast_rows) == 36
    assert all(
        row.forecast_revenue >= 0 and row.actual_revenue == 0 for row in forecast_rows
    )
