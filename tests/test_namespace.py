"""Tests for atomic multi-table publishing and the year-partitioned catalog table."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom.errors import ConcurrentWriteError, SchemaMismatchError
from orderloom.sources import namespace as namespaces
from orderloom.sources.catalog import YearlyTable
from orderloom.sources.namespace import Draft, Namespace
from orderloom.sources.tables import copy_tables, read_table
from tests.helpers import SimulatedCrash, line, collect_sorted_rows, table, write_tables


def read_sorted_ids(spark, target, table_name="numbers"):
    return sorted(row.id for row in Namespace(spark, target).read(table_name).collect())


def test_failed_draft_leaves_published_tables_unchanged(spark, target):
    namespace = Namespace(spark, target).publish(
        Draft.replace, "numbers", spark.range(2)
    )
    with pytest.raises(SimulatedCrash), namespace.draft() as draft:
        draft.replace("numbers", spark.range(5))
        draft.replace("others", spark.range(5))
        raise SimulatedCrash
    assert list(Namespace(spark, target)) == ["numbers"]
    assert read_sorted_ids(spark, target) == [0, 1]
    assert len(Namespace(spark, target).unused_folders()) == 2


def test_second_concurrent_writer_fails(spark, target):
    first_writer = Namespace(spark, target)
    second_writer = Namespace(spark, target)
    first_writer.publish(Draft.append, "numbers", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish(Draft.append, "numbers", spark.range(5))
    assert read_sorted_ids(spark, target) == [0]


def test_append_resolves_columns_by_name_and_rejects_schema_mismatch(spark, target):
    namespace = Namespace(spark, target).publish(
        Draft.append, "pairs", spark.sql("SELECT 1 AS a, 2 AS b")
    )
    namespace.publish(Draft.append, "pairs", spark.sql("SELECT 4 AS b, 3 AS a"))
    with pytest.raises(SchemaMismatchError):
        namespace.publish(Draft.append, "pairs", spark.sql("SELECT '5' AS a, 6 AS b"))
    assert collect_sorted_rows(namespace.read("pairs")) == [(1, 2), (3, 4)]


def test_repeated_appends_compact_folders_without_data_loss(spark, target, monkeypatch):
    monkeypatch.setattr(namespaces, "MAX_FOLDERS", 4)
    namespace = Namespace(spark, target)
    for i in range(9):
        namespace.publish(Draft.append, "numbers", spark.range(i, i + 1, 1, 1))
        assert len(namespace.folders("numbers")) <= 4
    assert read_sorted_ids(spark, target) == list(range(9))


def test_upsert_rewrites_only_folders_with_changed_keys(spark, target):
    namespace = Namespace(spark, target)
    for start in (0, 2):
        namespace.publish(
            Draft.append,
            "rows",
            spark.range(start, start + 2).withColumn("age", F.lit("old")),
        )
    unchanged_folder = namespace.folders("rows")[0]
    namespace.publish(
        Draft.upsert, "rows", spark.range(3, 5).withColumn("age", F.lit("new")), "id"
    )
    assert collect_sorted_rows(namespace.read("rows")) == [
        (0, "old"),
        (1, "old"),
        (2, "old"),
        (3, "new"),
        (4, "new"),
    ]
    assert unchanged_folder in namespace.folders("rows")


def test_namespace_can_be_copied_to_path_with_special_characters(
    spark, target, tmp_path
):
    Namespace(spark, target).publish(Draft.replace, "numbers", spark.range(2))
    copy_path = str(shutil.copytree(target, tmp_path / "sales [2015] {50%}"))
    copied_namespace = Namespace(spark, copy_path).publish(
        Draft.append, "numbers", spark.range(2, 3)
    )
    assert read_sorted_ids(spark, copy_path) == [0, 1, 2]
    assert all(copy_path in folder for folder in copied_namespace.folders("numbers"))


def test_appending_to_copied_table_does_not_modify_source(spark, tmp_path):
    folders = [
        write_tables(tmp_path / "plain", {"staged_sales": [line(1)]}),
        f"{tmp_path}/copy",
        f"{tmp_path}/again",
    ]
    for source, target in zip(folders, folders[1:], strict=False):
        copied_namespace = copy_tables(spark, source, ["staged_sales"], target)
        copied_namespace.publish(Draft.append, "staged_sales", table(spark, [line(2)]))
        copy_tables(spark, source, ["staged_sales"], target)
    assert [
        read_table(spark, folder, "staged_sales").count() for folder in folders
    ] == [1, 2, 3]


def test_missing_table_error_includes_table_name(spark, target):
    with pytest.raises(LookupError, match="raw_sales"):
        read_table(spark, target, "raw_sales")


@pytest.fixture
def yearly(spark, tmp_path, target):
    yearly_table = YearlyTable.create(spark, tmp_path.name, "sales", target)
    yearly_table.append(
        table(
            spark,
            [
                line(1, order_date="2014-05-05"),
                line(2),
                line(2),
                line(3, order_date=None),
            ],
        )
    )
    return yearly_table


def test_replace_year_does_not_rewrite_other_partitions(spark, yearly, target):
    files_before = sorted(Path(target, "sales", "order_year=2014").iterdir())
    yearly.replace_year(table(spark, [line(8), line(9, order_date="2014-01-01")]), 2015)
    assert collect_sorted_rows(yearly.read(), "row_id", "order_year") == [
        (1, 2014),
        (3, None),
        (8, 2015),
    ]
    assert sorted(Path(target, "sales", "order_year=2014").iterdir()) == files_before


def test_replace_year_with_empty_input_clears_partition(spark, yearly):
    yearly.replace_year(table(spark, []), 2015)
    assert collect_sorted_rows(yearly.read(), "row_id") == [(1,), (3,)]


def test_new_catalog_table_recovers_existing_partitions(spark, yearly, target):
    assert collect_sorted_rows(
        YearlyTable.create(spark, "reopened", "sales", target).read()
    ) == collect_sorted_rows(yearly.read())


def test_yearly_table_rejects_schema_mismatch(spark, yearly):
    lines = table(spark, [line(4)])
    for invalid_df in (
        lines.drop("city"),
        lines.withColumn("unit_price", F.lit(1.5)),
        lines.withColumn("tax", F.lit(1)),
    ):
        with pytest.raises(SchemaMismatchError):
            yearly.replace_year(invalid_df, 2015)
    assert yearly.read().count() == 4
