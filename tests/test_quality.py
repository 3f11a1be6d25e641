"""Test the data quality audits with injected errors. All corrupt records here are synthetic."""

from orderloom.modeling.normalized import Warehouse, build_normalized
from orderloom.quality import audits, cleaning, plausibility, reconciliation
from orderloom.reports import revenue
from orderloom.reports.amounts import line_amounts, product_amounts
from orderloom.sources.csv_records import SALES_LAYOUT
from orderloom.sources.tables import read_table
from tests.helpers import csv_record, line, collect_sorted_rows, table


def test_blank_strings_are_not_counted_as_null(spark):
    cities = table(spark, [line(city=city) for city in ("", " ", None, None)]).select(
        "city"
    )
    assert collect_sorted_rows(audits.row_and_null_counts({"places": cities})) == [
        ("places", "city", 4, 2)
    ]


def test_type_violations_are_counted_per_column_unless_record_is_malformed(spark):
    invalid_values = {"order_date": "2/30/2015", "quantity": "two"}
    records = [
        csv_record(1),
        csv_record(2, **invalid_values),
        csv_record(3, **invalid_values) + ",extra",
        "",
    ]
    counts = audits.type_violations(
        spark.createDataFrame(records, "string").toDF("line_text"), SALES_LAYOUT
    )
    assert counts.count() == 21
    assert collect_sorted_rows(counts.filter("violation_count > 0")) == [
        ("order_date", 1),
        ("quantity", 1),
        ("record", 2),
    ]


def test_key_conflicts_count_null_values_but_ignore_null_keys(spark):
    lines = [line(1), line(1), line(None, product_name=None), line(None, state=None)]
    assert collect_sorted_rows(audits.staged_key_conflicts(table(spark, lines))) == [
        ("city", "Lima", None, None, 2),
        ("fact", "1", None, None, 2),
        ("product", "P1", None, None, 2),
    ]


def test_cleaning_changes_only_order_priority(spark, messy_dir, target):
    sales = read_table(spark, messy_dir, "staged_sales")
    cleaned_sales = cleaning.publish_cleaned_sales(sales, target)
    assert collect_sorted_rows(
        cleaned_sales.drop("order_priority")
    ) == collect_sorted_rows(sales)
    assert {row.order_priority for row in cleaned_sales.collect()} == {
        "high",
        "high\t",
        "highest",
        "low",
        "",
        None,
    }


def test_suspect_lines_are_counted_per_failed_check(spark):
    lines = [
        line(discount_perc=100),
        line(quantity=-2, discount_perc="100.01"),
        line(ship_date=None),
    ]
    assert collect_sorted_rows(
        plausibility.suspect_lines(table(spark, lines)).filter("line_count > 0")
    ) == [
        ("discount is outside 0 to 100", 1, -200),
        ("quantity is not positive", 1, -200),
    ]


def test_order_consistency_check_ignores_nulls(spark):
    lines = [line(), line(ship_mode="Air", city=None), line(order_id="O2", city="Oslo")]
    assert collect_sorted_rows(
        plausibility.inconsistent_orders(table(spark, lines))
    ) == [("O1", "ship_mode", "Air", "Ground")]


def test_product_ids_are_grouped_transitively_by_shared_name(spark):
    products = [
        ("P3", "Desk"),
        ("P2", "Desk"),
        ("P2", "Table"),
        ("P1", "Table"),
        ("P4", None),
        ("P5", None),
    ]
    lines = table(
        spark,
        [
            line(product_id=product_id, product_name=name)
            for product_id, name in products
        ],
    )
    expected_group = [(product_id, "P1", 3, 2) for product_id in ("P1", "P2", "P3")]
    assert collect_sorted_rows(reconciliation.product_identity_groups(lines)) == [
        *expected_group,
        ("P4", "P4", 1, 0),
        ("P5", "P5", 1, 0),
    ]


def test_models_reconcile_on_clean_lines_with_one_price_per_product(spark, target):
    clean_rows = [
        line(
            n,
            product_id=f"P{n % 4}",
            unit_price=n % 4 + 0.99,
            quantity=n,
            discount_perc=n,
        )
        for n in range(30)
    ]
    lines = table(spark, clean_rows)
    warehouse = Warehouse(build_normalized(lines, target).read)
    warehouse_totals = revenue.totals(
        product_amounts(warehouse.fact, warehouse.products)
    )
    assert collect_sorted_rows(warehouse_totals) == collect_sorted_rows(
        revenue.totals(line_amounts(lines))
    )
    assert reconciliation.price_model_differences(lines).isEmpty()
    assert reconciliation.star_exclusions(lines).isEmpty()
