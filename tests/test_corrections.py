"""Test corrections, spelling variants, warehouse repair and price history against hand-computed results."""

from datetime import date

import pytest

from orderloom import schemas
from orderloom.modeling import (
    collated,
    normalized,
    price_history,
    products,
    repair,
    star,
)
from orderloom.modeling.collated import match_returns
from orderloom.modeling.normalized import Warehouse
from orderloom.operators import numbering
from orderloom.plans import end_to_end, report_packs
from orderloom.reports import normalized_queries
from orderloom.reports.normalized_queries import warehouse_monthly_revenue
from orderloom.sources.namespace import Namespace
from orderloom.sources.tables import input_state, read_table
from tests.helpers import (
    SimulatedCrash,
    line,
    make_message,
    get_executed_plan,
    collect_sorted_rows,
    table,
    watched_writes,
    write_tables,
    written_frames,
)


def test_corrections_propagate_to_reports_and_restart_skips_completed_stages(
    spark, tmp_path, target, monkeypatch
):
    feed = [make_message(1, 2, quantity=5), make_message(2, None)]
    tables = {
        "staged_sales": [line(1), line(2), line(3, city=None)],
        "sales_feed": feed,
        "order_returns": [],
    }
    source = write_tables(tmp_path / "source", tables)

    def run_job_and_get_totals():
        inputs = [read_table(spark, source, name) for name in tables]
        published = end_to_end.run_correction_job(*inputs, target)
        totals_df = report_packs.control_totals(
            published, report_packs.built_star_pack(published, inputs[-1])
        )
        return {report: tuple(metrics) for report, *metrics in totals_df.collect()}

    with watched_writes(monkeypatch, stop_at=star.FACT), pytest.raises(SimulatedCrash):
        run_job_and_get_totals()
    with watched_writes(monkeypatch) as written_tables:
        totals = run_job_and_get_totals()
    assert "merged_sales" not in written_tables
    assert (len(totals), totals["q01_to_q03_totals"], totals["q20_order_segments"]) == (
        19,
        (1, 210),
        (1, None),
    )
    assert totals["q17_product_pairs"] == (0, None)

    write_tables(
        source, {"sales_feed": [*feed, make_message(3, 2, hour=1, quantity=9)]}
    )
    assert run_job_and_get_totals()["q01_to_q03_totals"] == (1, 350)


def test_input_state_changes_when_value_and_null_swap_columns(spark, tmp_path):
    versions = [line(order_date=None, ship_date="2015-01-05")], [
        line(order_date="2015-01-05", ship_date=None)
    ]
    assert len({input_state(table(spark, lines)) for lines in versions}) == 2
    states = []
    for lines in versions:
        stored_df = read_table(
            spark,
            write_tables(tmp_path / "a b", {"staged_sales": lines}),
            "staged_sales",
        )
        states += [input_state(stored_df), input_state(stored_df)]
    assert (
        states[0]
        == states[1]
        != states[2]
        != input_state(stored_df.filter("quantity > 1"))
    )


def test_monthly_report_prunes_partitions_by_year(spark, target):
    normalized.build_normalized(
        table(spark, [line(1), line(2, order_date="2014-03-01")]), target
    )
    report = warehouse_monthly_revenue(spark, target)
    assert "PartitionFilters: [isnotnull(order_year" in get_executed_plan(report)
    assert collect_sorted_rows(report) == [("2015-01", 100)]


def test_case_and_accent_variants_count_toward_revenue_and_returns(spark, target):
    lines = [
        line(1, product_name="desk", unit_price=70),
        line(1, order_id="ó1", product_id="p1", city="LIMÁ", category="office"),
        line(2, order_id="O2", product_id="p1", category=None, city="Lima "),
        line(3, order_id="o2", city=None),
    ]
    return_rows = [
        {"order_id": "o1", "returned": "YÉS"},
        {"order_id": "O2", "returned": "Yes "},
    ]
    returns = table(spark, return_rows, schemas.RETURNS)
    published = end_to_end.run_warehouse_job(
        table(spark, lines), returns, target, ignore_case_and_accents=True
    )
    warehouse = Warehouse(published.read)
    overview = end_to_end.warehouse_overview(
        warehouse, match_returns(returns, warehouse.fact)
    )
    assert collect_sorted_rows(overview) == [
        ("America", "Office", 3, 2, 1, 2, 1, 300, 105)
    ]
    assert [dtype for _, dtype in overview.dtypes] == ["string"] * 2 + [
        "bigint"
    ] * 5 + ["decimal(38,6)"] * 2
    assert collect_sorted_rows(published.read("q11_category_returns_norm")) == [
        ("Office", 2, 1, 50.0)
    ]
    assert collect_sorted_rows(
        published.read(normalized.QUARANTINE), "order_id", "reason"
    ) == [("o2", "place is incomplete")]


def test_canonicalization_records_original_values_only_when_changed(spark):
    lines = collated._canonicalize_spellings(
        table(spark, [line(1), line(2, order_id="ó1"), line(3, city="lima")])
    )
    actual = collect_sorted_rows(
        lines, "order_id", "city", "staged_order_id", "staged_city"
    )
    assert actual == [
        ("O1", "Lima", "ó1", None),
        ("O1", "Lima", None, "lima"),
        ("O1", "Lima", None, None),
    ]


def test_candidate_pruning_preserves_first_line_per_product(spark):
    edge_case_lines = [
        line(0, category=None),
        line(1, unit_price=5),
        line(None),
        line(None, product_id="P2"),
    ]
    lines = table(spark, [*map(line, range(1, 500)), *edge_case_lines])
    candidates = products.find_first_line_candidates(lines)
    assert candidates.count() < 20
    assert collect_sorted_rows(
        products.get_first_line_per_product(candidates)
    ) == collect_sorted_rows(products.get_first_line_per_product(lines))


def test_reports_share_one_join_of_lines_and_products(
    spark, messy_dir, target, without_broadcast, monkeypatch
):
    warehouse = Warehouse.at(spark, messy_dir)
    returns = read_table(spark, messy_dir, "order_returns")
    with written_frames(monkeypatch) as frames:
        report_packs.publish_normalized_reports(warehouse, returns, target)
    (product_file,) = warehouse.products.inputFiles()
    # The product file is read twice: once for the order lines and once for the per-product aggregates.
    assert sum(product_file in frame.input_files for frame in frames) == 2
    standalone_queries = {
        "q06_monthly_revenue_norm": normalized_queries.warehouse_monthly_revenue,
        "q11_category_returns_norm": normalized_queries.warehouse_category_returns,
        "q12_best_ship_mode_norm": normalized_queries.warehouse_best_ship_mode,
        "q14_top_city_norm": normalized_queries.warehouse_top_place,
        "q15_segment_profit_norm": normalized_queries.warehouse_segment_profit,
        "q16_yearly_revenue_norm": normalized_queries.warehouse_yearly_revenue,
        "q20_order_segments_norm": normalized_queries.warehouse_order_segments,
    }
    for name, query in standalone_queries.items():
        actual = Namespace(spark, target).read(name)
        expected = query(spark, messy_dir)
        assert (actual.dtypes, collect_sorted_rows(actual)) == (
            expected.dtypes,
            collect_sorted_rows(expected),
        )


def test_repair_relinks_keys_quarantines_bad_rows_and_is_idempotent(
    spark, tmp_path, target
):
    foreign_keys = [
        ("P1", 1),
        ("ṕ1", 1),
        ("p1", 1),
        ("p2", 1),
        ("P1 ", 9),
        ("P1 ", 9),
        ("P2", 9),
        (None, None),
        (None, None),
    ]
    tables = {
        "wh_transaction": [
            line(transaction_id=n, product_id=product_id, location_id=location_id)
            for n, (product_id, location_id) in enumerate(foreign_keys)
        ],
        "wh_product": [{"product_id": product_id} for product_id in ("p1", "P1", "P2")],
        "wh_location": [line(location_id=1)],
    }
    repaired = repair.repair_warehouse(
        Warehouse.at(spark, write_tables(tmp_path / "source", tables)), target
    )
    assert collect_sorted_rows(
        repair.repair_outcomes(repaired),
        "transaction_id",
        "product_id",
        "relinked",
        "outcome",
    ) == [
        (0, "P1", False, "kept"),
        (1, "P1", True, "doubled"),
        (2, "p1", False, "kept"),
        (3, "P2", True, "kept"),
        (4, "P1 ", False, "unknown_product"),
        (5, "P1 ", False, "doubled"),
        (6, "P2", False, "unknown_location"),
        (7, None, False, "kept"),
        (8, None, False, "doubled"),
    ]
    repaired_again = repair.repair_warehouse(
        Warehouse(repaired.read), str(tmp_path / "again")
    )
    assert (
        collect_sorted_rows(
            repair.repair_outcomes(repaired_again), "relinked", "outcome"
        )
        == [(False, "kept")] * 4
    )


def test_price_versions_use_most_frequent_daily_price_and_cost(spark, target):
    daily_prices = [
        (1, 100),
        (1, 100),
        (1, 90),
        (2, 100),
        (3, 120),
        (3, 110),
        (5, 100),
        (6, None),
    ]
    sales = table(
        spark,
        [
            line(order_date=f"2015-01-0{day}", unit_price=price)
            for day, price in daily_prices
        ],
    )
    published = price_history.build_price_history(sales, target)
    jan_1, jan_3, jan_5 = (date(2015, 1, day) for day in (1, 3, 5))
    assert collect_sorted_rows(published.read(price_history.VERSIONS)) == [
        ("P1", jan_1, jan_3, 100, 60, 4, 400),
        ("P1", jan_3, jan_5, 110, 60, 2, 220),
        ("P1", jan_5, None, 100, 60, 1, 100),
    ]
    assert collect_sorted_rows(published.read(price_history.LINES), "valid_from") == [
        (jan_1,)
    ] * 4 + [(jan_3,)] * 2 + [(jan_5,)]


def test_stored_lines_get_consecutive_ids_without_full_materialization(
    spark, tmp_path, target, monkeypatch
):
    lines = [
        line(n, quantity=n, city=None if n % 10 == 0 else "Lima") for n in range(200)
    ]
    table(spark, lines).repartition(4).write.parquet(f"{tmp_path}/staged_sales.parquet")
    materialized_counts = []
    original_materialize = numbering.materialize
    monkeypatch.setattr(
        numbering,
        "materialize",
        lambda df: materialized_counts.append(df.count()) or original_materialize(df),
    )
    fact = normalized.build_normalized(
        read_table(spark, str(tmp_path), "staged_sales"), target
    ).read(normalized.FACT)
    assert sorted(collect_sorted_rows(fact, "transaction_id")) == [
        (n,) for n in range(1, 181)
    ]
    assert sorted(collect_sorted_rows(fact, "quantity")) == [
        (n,) for n in range(200) if n % 10
    ]
    assert max(materialized_counts) <= 20
