"""Tests for report packs and end-to-end jobs: published output and reruns after a failure or input change."""

import pytest

from orderloom import schemas
from orderloom.modeling import normalized, star, surrogate
from orderloom.named_queries import QUERIES
from orderloom.plain_sql import load_query_sql
from orderloom.plans import end_to_end
from orderloom.plans.report_packs import (
    publish_normalized_reports,
    publish_star_reports,
)
from orderloom.sources.namespace import Namespace
from orderloom.sources.tables import read_table
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    make_csv_text,
    csv_record,
    line,
    collect_sorted_rows,
    run_sql,
    table,
    watched_writes,
    write_files,
)

STAR_REPORTS = {
    "q01_to_q03_totals": "totals",
    "q04_orders_by_segment": "orders_by_segment",
    "q05_top_products": "top_products",
    "q06_monthly_revenue": "monthly_revenue",
    "q07_top_margin": "top_unit_margin",
    "q08_continent_returns": "continent_returns",
    "q09_loss_products": "loss_products",
    "q10_discount_volume": "discount_volume",
    "q11_category_returns": "category_returns",
    "q12_best_ship_mode": "best_ship_mode",
    "q13_high_priority": "high_priority_share",
    "q14_top_city": "top_city",
    "q15_segment_profit": "segment_profit",
    "q16_yearly_revenue": "yearly_revenue",
    "q17_product_pairs": "product_pairs",
    "q18_multi_product": "multi_product_share",
    "q19_shipping_outliers": "shipping_outliers",
    "q20_order_segments": "order_segments",
    "q20_segment_shares": "segment_shares",
}
NORMALIZED_REPORTS = {
    "q01_to_q03_totals_norm": "warehouse_totals",
    "q04_orders_by_segment_norm": "warehouse_orders_by_segment",
    "q05_top_products_norm": "warehouse_top_products",
    "q06_monthly_revenue_norm": "warehouse_monthly_revenue",
    "q07_top_margin_norm": "warehouse_top_markup",
    "q08_continent_returns_norm": "warehouse_continent_returns",
    "q09_loss_products_norm": "warehouse_loss_products",
    "q10_discount_volume_norm": "warehouse_discount_volume",
    "q11_category_returns_norm": "warehouse_category_returns",
    "q12_best_ship_mode_norm": "warehouse_best_ship_mode",
    "q13_high_priority_norm": "warehouse_high_priority_share",
    "q14_top_city_norm": "warehouse_top_place",
    "q15_segment_profit_norm": "warehouse_segment_profit",
    "q16_yearly_revenue_norm": "warehouse_yearly_revenue",
    "q17_product_pairs_norm": "warehouse_product_pairs",
    "q18_multi_product_norm": "warehouse_multi_product_share",
    "q19_shipping_outliers_norm": "warehouse_costly_shipping",
    "q20_order_segments_norm": "warehouse_order_segments",
}
FILE_TRACKING_TABLES = {"staged_sales_files", "order_returns_files"}


def assert_reports_match_sql(row_counts, published, reports, data_dir):
    expected = {
        report: run_sql(data_dir, load_query_sql(QUERIES[query]))
        for report, query in reports.items()
    }
    assert dict(row_counts.collect()) == {
        report: len(rows) for report, (_, rows) in expected.items()
    }
    for report, (_, rows) in expected.items():
        assert (
            published.read(report).dtypes
            == QUERIES[reports[report]](published.spark, data_dir).dtypes
        )
        assert_same_rows(published.read(report).collect(), rows)


@pytest.fixture(params=["messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_star_pack_matches_individual_reports(spark, data_dir, target):
    sales = read_table(spark, data_dir, "staged_sales")
    returns = read_table(spark, data_dir, "order_returns")
    row_counts = publish_star_reports(sales, returns, target)
    assert_reports_match_sql(
        row_counts, Namespace(spark, target), STAR_REPORTS, data_dir
    )


def test_pack_resumes_only_with_same_inputs_and_overwrites_on_rerun(
    spark, target, monkeypatch
):
    returns = table(spark, [], schemas.RETURNS)

    def run_and_track_writes(quantity, fail_at=None):
        with watched_writes(monkeypatch, fail_at) as written_tables:
            try:
                publish_star_reports(
                    table(spark, [line(quantity=quantity)]), returns, target
                )
            except SimulatedCrash:
                assert not list(Namespace(spark, target))
        return written_tables

    assert len(run_and_track_writes(1, fail_at="q14_top_city")) == 18
    assert len(run_and_track_writes(2, fail_at="q07_top_margin")) == 18
    assert run_and_track_writes(2) == ["q07_top_margin"]
    assert collect_sorted_rows(Namespace(spark, target).read("q05_top_products")) == [
        ("P1", 2)
    ]
    assert len(run_and_track_writes(2)) == 19


@pytest.fixture
def folders(tmp_path):
    # The "bad" record is deliberately malformed so that it gets rejected.
    sales = make_csv_text(
        csv_record(1),
        csv_record(2, order_id="O2", unit_price=300),
        csv_record(3, product_id=""),
        "bad",
    )
    returns = "Returned,Order ID\nYes,O1\nNo,O2\n"
    return write_files(tmp_path / "sales", {"a.csv": sales}), write_files(
        tmp_path / "returns", {"a.csv": returns}
    )


def test_star_job_reruns_only_failed_or_stale_stages(
    spark, folders, target, monkeypatch
):
    with watched_writes(monkeypatch, stop_at="q09_loss_products"), pytest.raises(
        SimulatedCrash
    ):
        end_to_end.run_star_job(spark, *folders, target)
    with watched_writes(monkeypatch) as written_tables:
        published = end_to_end.run_star_job(spark, *folders, target)
    assert set(written_tables) - FILE_TRACKING_TABLES == {"q09_loss_products"}
    assert set(STAR_REPORTS) < set(published)
    assert collect_sorted_rows(end_to_end.star_overview(published)) == [
        ("America", 2, 2, 2, 100.0, 400, 400, 270)
    ]

    write_files(folders[1], {"b.csv": "Order ID,Returned\nO7,Yes\n"})
    with watched_writes(monkeypatch) as written_tables:
        end_to_end.run_star_job(spark, *folders, target)
    assert set(written_tables) - FILE_TRACKING_TABLES == {
        "order_returns",
        *STAR_REPORTS,
    }

    write_files(folders[0], {"b.csv": make_csv_text(csv_record(4))})
    assert end_to_end.run_star_job(spark, *folders, target).read(star.FACT).count() == 3


def test_normalized_job_resumes_from_failed_stage(spark, folders, target, monkeypatch):
    with watched_writes(monkeypatch, stop_at=normalized.FACT), pytest.raises(
        SimulatedCrash
    ):
        end_to_end.run_normalized_job(spark, *folders, target)
    with watched_writes(monkeypatch) as written_tables:
        published = end_to_end.run_normalized_job(spark, *folders, target)
    warehouse_tables = {normalized.FACT, normalized.QUARANTINE, *normalized.DIMENSIONS}
    assert set(written_tables) - FILE_TRACKING_TABLES == warehouse_tables | set(
        NORMALIZED_REPORTS
    )
    assert collect_sorted_rows(published.read(end_to_end.LOAD_CHECKS)) == [
        ("staged_sales", "product_id", 3, 1)
    ]
    assert collect_sorted_rows(end_to_end.normalized_overview(published)) == [
        ("Office", 2015, 2, 2, 1, 200, 70)
    ]


def test_surrogate_job_builds_once_from_accepted_files(
    spark, tmp_path, target, monkeypatch
):
    record = csv_record(1, order_date="2015-01-05", ship_date="", discount_perc="0.1")
    raw_dir = write_files(
        tmp_path / "raw",
        {"a.csv": make_csv_text(record, record), "b.csv": make_csv_text(record, "")},
    )
    end_to_end.run_surrogate_job(spark, raw_dir, target)
    with watched_writes(monkeypatch) as written_tables:
        published = end_to_end.run_surrogate_job(spark, raw_dir, target)
    assert surrogate.FACT not in written_tables
    assert collect_sorted_rows(end_to_end.surrogate_overview(published)) == [
        ("America", "Office", 2, 1, 50)
    ]
