"""Test CLI commands in-process using the shared test Spark session."""

import pytest

from orderloom.cli import main
from orderloom.sources.namespace import Namespace
from orderloom.sources.tables import copy_tables
from tests.helpers import (
    make_csv_text,
    csv_record,
    line,
    make_message,
    collect_sorted_rows,
    write_files,
    write_tables,
)


def test_load_build_and_query_end_to_end(spark, tmp_path, target, capsys):
    input_dir = write_files(
        tmp_path / "inbox",
        {"sales.csv": make_csv_text(csv_record(1), csv_record(2, quantity=3))},
    )
    assert main(["load", "sales", input_dir, target]) == 0
    assert main(["build", "normalized", target, target]) == 0
    assert (
        main(
            [
                "query",
                "warehouse_top_products",
                target,
                "--output",
                f"{tmp_path}/answer",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/answer")) == [
        ("Desk", 4)
    ]

    main(["show", target])
    assert "wh_category(category_id BIGINT" in capsys.readouterr().out
    main(["show", target, "--sql", "SELECT city FROM wh_location"])
    assert "|Lima|" in capsys.readouterr().out


def test_full_job_runs_after_streaming_ingestion(spark, tmp_path, target):
    sales_dir = write_files(
        tmp_path / "sales",
        {"a.csv": make_csv_text(csv_record(1, order_date="3/1/2014"))},
    )
    returns_dir = write_files(tmp_path / "returns", {"a.csv": "Returned,Order ID\n"})
    assert main(["stream", "sales-files", sales_dir, target]) == 0
    assert (
        main(
            [
                "run",
                "star",
                sales_dir,
                target,
                "--returns",
                returns_dir,
                "--year",
                "2014",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        Namespace(spark, target).read("q06_monthly_revenue")
    ) == [("2014-03", 100)]


def test_merged_correction_propagates_to_published_totals(spark, tmp_path, target):
    tables = {
        "staged_sales": [line(1), line(2)],
        "sales_feed": [make_message(1, 2, quantity=5)],
        "order_returns": [],
    }
    source = write_tables(tmp_path / "source", tables)
    copy_tables(spark, source, ["order_returns"], target)
    assert main(["merge", source, target]) == 0
    assert main(["build", "star", target, target, "--table", "merged_sales"]) == 0
    assert main(["reports", "built-star", target, target]) == 0
    assert collect_sorted_rows(Namespace(spark, target).read("q01_to_q03_totals")) == [
        (600, 600, 210)
    ]


def test_strict_load_failure_is_reported_on_stderr(spark, tmp_path, target, capsys):
    input_dir = write_files(
        tmp_path / "inbox", {"sales.csv": make_csv_text(csv_record(1, quantity="two"))}
    )
    assert main(["load", "sales", input_dir, target, "--strict"]) == 1
    assert "line 2: unfit value in quantity" in capsys.readouterr().err


def test_job_with_reports_requires_returns_option(target):
    with pytest.raises(SystemExit):
        main(["run", "star", "inbox", target])


@pytest.mark.parametrize(
    ("command", "published"),
    [
        ("merge", "merged_sales"),
        ("refresh", "wh_appended_lines"),
        ("repair", "wh_repair_quarantine"),
        ("build price-history", "price_versions"),
        ("build star", "star_transaction"),
        ("build surrogate", "surrogate_transaction"),
        ("reports star", "q17_product_pairs"),
        ("reports normalized", "q17_product_pairs_norm"),
        ("stream dimensions", "wh_product_origins"),
        ("stream monthly-revenue", "monthly_revenue"),
        ("stream order-values", "order_values"),
        ("stream category-returns", "category_return_rates"),
        ("stream feed-checks", "daily_feed_checks"),
    ],
)
def test_commands_publish_their_tables(spark, messy_dir, target, command, published):
    assert main([*command.split(), messy_dir, target]) == 0
    assert Namespace(spark, target).read(published).count() > 0
