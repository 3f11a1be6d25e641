"""Test the business reports against hand-calculated results on small inputs and check their query plans."""

import random
from datetime import date
from decimal import Decimal

import pytest

from orderloom import schemas
from orderloom.modeling.normalized import build_normalized
from orderloom.named_queries import QUERIES
from orderloom.plain_sql import load_query_sql
from orderloom.reports import orders, profit, revenue, volume
from orderloom.reports.amounts import line_amounts
from orderloom.sources.tables import copy_tables
from tests.helpers import (
    assert_same_rows,
    line,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
    table,
    write_tables,
)

TEXAS = {
    "city": "Paris",
    "state": "Texas",
    "country": "United States",
    "continent": "America",
}
FRANCE = {
    "city": "Paris",
    "state": "Ile-de-France",
    "country": "France",
    "continent": "Europe",
}
LAMP = {
    "product_id": "P2",
    "product_name": "Lamp",
    "unit_price": 50,
    "unit_manufacturing_cost": 55,
}
TALL_LAMP = {
    "product_id": "P3",
    "product_name": "Lamp",
    "unit_price": 80,
    "unit_manufacturing_cost": 20,
}
SECOND_ORDER = {
    "order_id": "O2",
    "order_date": "2015-12-31",
    "order_priority": "High \r",
    **FRANCE,
}
THIRD_ORDER = {"order_id": "O3", "order_date": "2016-01-01", "discount_perc": 10}
FOURTH_ORDER = {
    "order_id": "O4",
    "order_date": "2014-06-15",
    "discount_perc": 25,
    "order_priority": None,
}
ORDER_LINES = [
    line(1, **TEXAS, order_priority="High\r"),
    line(2, **SECOND_ORDER, quantity=2, unit_price=150),
    line(3, **SECOND_ORDER, **LAMP, quantity=4, unit_shipping_cost=1),
    line(4, **THIRD_ORDER, **LAMP, unit_shipping_cost=1),
    line(5, **THIRD_ORDER, **LAMP, unit_shipping_cost=1),
    line(6, **FOURTH_ORDER, **TALL_LAMP, quantity=10, unit_shipping_cost=30),
    line(
        7, order_id="O5", order_date="2015-01-20", quantity=5, order_priority="Critical"
    ),
]
RETURNS = [("O2", "Yes"), ("O2", "Yes"), ("O3", "No"), ("O9", "Yes")]

EXPECTED_RESULTS = {
    "totals": [(2000, 1790, 434)],
    "warehouse_totals": [(1900, 1690, 334)],
    "monthly_revenue": [("2015-01", 600), ("2015-12", 500)],
    "top_unit_margin": [("Desks", (35 + 85 - 6 - 11 - 11 + 10 + 35) / 550)],
    "warehouse_top_markup": [("Desks", 890 / 1900)],
    "continent_returns": [("Europe", 2, 1, 50.0), ("America", 3, 1, 100 / 3)],
    "warehouse_continent_returns": [("Europe", 1, 1, 100.0), ("America", 4, 0, 0.0)],
    "loss_products": [("P2", -46)],
    "warehouse_loss_products": [],
    "high_priority_share": [(Decimal("42.86"), "42.86%")],
    "warehouse_high_priority_share": [("14.29%",)],
    "top_city": [("Lima", 1400 / 3, "466.67")],
    "product_pairs": [("P1", "P2", 1)],
    "multi_product_share": [(20, "20.00%")],
    "shipping_outliers": [("O4", 300)],
    "warehouse_costly_shipping": [("O4", 10, 30)],
    "order_segments": [
        ("O1", "Medium"),
        ("O2", "High"),
        ("O3", "Low"),
        ("O4", "High"),
        ("O5", "High"),
    ],
    "segment_shares": [("Low", 1, 20), ("Medium", 1, 20), ("High", 3, 60)],
    "warehouse_order_segments": [
        ("O1", 100, "Medium"),
        ("O2", 400, "Medium"),
        ("O3", 100, "Medium"),
        ("O4", 800, "High"),
        ("O5", 500, "Medium"),
    ],
    "orders_by_segment": [("Household", 5)],
    "warehouse_orders_by_segment": [("Household", 5)],
    "warehouse_top_products": [("Lamp", 16), ("Desk", 8)],
    "warehouse_monthly_revenue": [("2015-01", 600), ("2015-12", 400)],
    "discount_volume": [(0, 100, 12), (10, 50, 2), (25, 80, 10)],
    "warehouse_discount_volume": [(0, 12), (10, 2), (25, 10)],
    "category_returns": [("Office", 5, 2, 40.0)],
    "warehouse_category_returns": [("Office", 5, 1, 20.0)],
    "best_ship_mode": [("Ground", 434, "434.00")],
    "warehouse_best_ship_mode": [("Ground", 334)],
    "segment_profit": [("Household", 434 / 7)],
    "warehouse_segment_profit": [("Household", 334 / 7)],
    "yearly_revenue": [
        ("Office", 2014, 600, "600.00"),
        ("Office", 2015, 1100, "1,100.00"),
        ("Office", 2016, 90, "90.00"),
    ],
    "warehouse_yearly_revenue": [
        ("Office", 2014, 600),
        ("Office", 2015, 1000),
        ("Office", 2016, 90),
    ],
    "warehouse_multi_product_share": [(20.0,)],
    "collated_city_report": [
        ("Lima", 3, 1, 1400, 1400 / 3),
        ("Paris", 2, 1, 600, 300.0),
    ],
    "product_scorecard": [
        ("P1", 8, 2, 3, 1, 380, 210),
        ("P2", 6, 3, 2, 1, -46, -22),
        ("P3", 10, 1, 1, 0, 100, 100),
    ],
    "order_summary": [
        ("O1", date(2015, 1, 5), 1, 1, 100, 100, 5, 35, "Medium", False),
        ("O2", date(2015, 12, 31), 2, 2, 500, 500, 14, 146, "High", True),
        ("O3", date(2016, 1, 1), 2, 1, 100, 90, 2, -22, "Low", False),
        ("O4", date(2014, 6, 15), 1, 1, 800, 600, 300, 100, "High", False),
        ("O5", date(2015, 1, 20), 1, 1, 500, 500, 25, 175, "High", False),
    ],
    "city_key_loss": [(*FRANCE.values(), "Texas", "United States", "America", 2, 500)],
    "price_model_differences": [("P1", 100, 2, 900, 800, 100)],
}


@pytest.fixture(scope="module")
def worked_example(spark, tmp_path_factory):
    returns = [{"order_id": order_id, "returned": flag} for order_id, flag in RETURNS]
    tables = {"staged_sales": ORDER_LINES, "order_returns": returns}
    source = write_tables(tmp_path_factory.mktemp("example"), tables)
    namespace = copy_tables(
        spark, source, list(tables), str(tmp_path_factory.mktemp("warehouse"))
    )
    return build_normalized(namespace.read("staged_sales"), namespace.root).root


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_results(spark, worked_example, name):
    assert_same_rows(
        QUERIES[name](spark, worked_example).collect(), EXPECTED_RESULTS[name]
    )


@pytest.mark.parametrize(
    ("costs", "outliers"),
    [([1, 1, 1, 1, 5, 10], [("O5", 10)]), ([0, 0, 0, 0, "0.7"], []), (["0.1"] * 7, [])],
    ids=["population deviation", "exactly on the threshold", "all alike"],
)
def test_shipping_outlier_threshold(spark, costs, outliers):
    lines = line_amounts(
        table(
            spark,
            [line(order_id=f"O{n}", unit_shipping_cost=c) for n, c in enumerate(costs)],
        )
    )
    assert (
        collect_sorted_rows(orders.shipping_outliers(orders.order_totals(lines), lines))
        == outliers
    )


def test_null_margin_ranks_below_negative_margin(spark):
    lines = table(
        spark, [line(sub_category="Gifts", discount_perc=100), line(unit_price=50)]
    )
    assert profit.top_unit_margins(line_amounts(lines), 2).collect() == [
        ("Desks", -0.3),
        ("Gifts", None),
    ]


def test_top_products_breaks_ties_by_ascending_product_id(spark):
    lines = table(
        spark, [line(product_id=product_id) for product_id in ("b", "a", "B")]
    )
    assert volume.top_products(lines, 2).collect() == [("B", 1), ("a", 1)]


def test_order_with_null_value_is_assigned_high_segment(spark):
    totals = orders.order_totals(line_amounts(table(spark, [line(unit_price=None)])))
    assert collect_sorted_rows(orders.order_segments(totals)) == [("O1", "High")]


def test_yearly_growth_requires_consecutive_years(spark):
    units_by_year = {2011: 1, 2013: 0, 2014: 2, 2015: 3}
    lines = table(
        spark,
        [
            line(order_date=f"{year}-01-01", quantity=quantity)
            for year, quantity in units_by_year.items()
        ],
    )
    growth = collect_sorted_rows(
        revenue.yearly_growth(line_amounts(lines)),
        "year",
        "prior_revenue",
        "growth_pct",
    )
    assert growth == [
        (2011, None, None),
        (2013, None, None),
        (2014, 0, None),
        (2015, 200, 50.0),
    ]


def test_correlation_with_constant_column_is_null(spark):
    lines = table(
        spark,
        [
            line(discount_perc=discount, quantity=3)
            for discount in ("0.1", "0.1", "0.7")
        ],
    )
    assert collect_sorted_rows(volume.discount_correlation(lines)) == [
        ("Office", 3, 2, None, -1.0),
        (None, 3, 2, None, -1.0),
    ]


@pytest.mark.parametrize("name", ["monthly_revenue", "warehouse_monthly_revenue"])
def test_report_year_filter_is_pushed_down(spark, sample_dir, name):
    assert "GreaterThanOrEqual(order_date,2015-01-01)" in get_executed_plan(
        QUERIES[name](spark, sample_dir)
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("monthly_revenue", "order_date:date,quantity:int,unit_price:decimal(10,2)"),
        ("multi_product_share", "order_id:string,product_id:string"),
        ("warehouse_top_products", "product_id:string,quantity:int"),
        ("warehouse_order_segments", "order_id:string,product_id:string,quantity:int"),
        ("warehouse_category_returns", "order_id:string,product_id:string"),
    ],
)
def test_reports_prune_unused_columns(
    spark, sample_dir, without_broadcast, name, columns
):
    assert f"ReadSchema: struct<{columns}>" in get_executed_plan(
        QUERIES[name](spark, sample_dir)
    )


def test_warehouse_reports_handle_negative_profit_and_orphan_keys(spark, tmp_path):
    fact_rows = [
        line(transaction_id=1, location_id=1, quantity=2),
        line(transaction_id=2, location_id=7, product_id="P9"),
    ]
    tables = {
        "wh_transaction": fact_rows,
        "wh_product": [line(sub_category_id=3, unit_price=50)],
        "wh_location": [line(location_id=1)],
        "order_returns": [{"order_id": "O9", "returned": "Yes"}],
    }
    data_dir = write_tables(tmp_path, dict.fromkeys(schemas.TABLES, ()) | tables)
    assert collect_sorted_rows(QUERIES["warehouse_loss_products"](spark, data_dir)) == [
        ("Desk", -30)
    ]
    assert collect_sorted_rows(QUERIES["warehouse_top_place"](spark, data_dir)) == [
        (1, "Lima", "Lima", "Peru", 100.0)
    ]
    assert collect_sorted_rows(QUERIES["warehouse_orphans"](spark, data_dir)) == [
        ("product_sub_category", "3", 1),
        ("return_order", "O9", 1),
        ("transaction_location", "7", 1),
        ("transaction_product", "P9", 1),
    ]


@pytest.mark.parametrize(
    "name", ["multi_product_share", "warehouse_multi_product_share"]
)
def test_multi_product_share_plan_has_no_sort(spark, worked_example, name):
    assert "Sort" not in get_executed_plan(QUERIES[name](spark, worked_example))


def test_subtotals_match_expected_results(spark, worked_example):
    subtotals = QUERIES["warehouse_subtotals"](spark, worked_example).filter(
        "total_level IN (3, 6, 7)"
    )
    assert collect_sorted_rows(
        subtotals, "continent", "year", "total_orders", "returned_orders", "net_revenue"
    ) == [
        ("America", None, 4, 0, 1290),
        ("Europe", None, 1, 1, 400),
        (None, 2014, 1, 0, 600),
        (None, 2015, 3, 1, 1000),
        (None, 2016, 1, 0, 90),
        (None, None, 5, 1, 1690),
    ]


def test_subtotals_count_distinct_orders_without_expanding_per_grouping_set(
    spark, tmp_path
):
    random_choice = random.Random(0).choice
    choices = {
        "order_id": [None, *(f"O{n}" for n in range(40))],
        "order_date": [None, "2014-01-01", "2015-01-01"],
        "product_id": [None, "P1", "P2"],
        "location_id": [None, 1, 2],
    }
    lines = [
        line(
            transaction_id=n,
            **{name: random_choice(values) for name, values in choices.items()},
        )
        for n in range(200)
    ]
    tables = {
        "wh_transaction": lines,
        "wh_product": [line(product_id=f"P{n}", sub_category_id=n) for n in (1, 2)],
        "wh_location": [
            line(location_id=n, continent=f"Continent {n}") for n in (1, 2)
        ],
        "wh_sub_category": [line(sub_category_id=n, category_id=n) for n in (1, 2)],
        "wh_category": [line(category_id=n, category=f"Category {n}") for n in (1, 2)],
        "order_returns": [
            {"order_id": order_id, "returned": "Yes"}
            for order_id in choices["order_id"][::3]
        ],
    }
    query = QUERIES["warehouse_subtotals"]
    data_dir = write_tables(tmp_path, tables)
    subtotals = query(spark, data_dir)
    assert not [
        node
        for node in get_executed_plan(subtotals).splitlines()
        if "total_level" in node and "order_id" in node
    ]
    assert_same_rows(subtotals.collect(), run_sql(data_dir, load_query_sql(query))[1])
