"""Tests for streaming jobs across micro-batches and restarts, with late, duplicate and corrected messages."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom import files, schemas
from orderloom.modeling.keys import PrimaryKey, enforce_keys
from orderloom.modeling.normalized import DIMENSIONS, PRODUCT
from orderloom.plain_sql import load_query_sql
from orderloom.sources.csv_loads import load_sales
from orderloom.sources.namespace import Namespace
from orderloom.sources.tables import copy_tables, read_table
from orderloom.streaming import checks, loads, queries, returns, revenue, runner
from orderloom.streaming.runner import read_parquet_stream
from tests.helpers import (
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    make_csv_text,
    csv_record,
    line,
    make_message,
    collect_sorted_rows,
    run_sql,
    settings,
    table,
    write_files,
    written_frames,
)


class StreamInputDirectory:
    """Source directory for a Parquet file stream that receives one file per micro-batch."""

    def __init__(self, spark, base_dir, schema):
        self.folder = Path(base_dir, "inbox")
        self.folder.mkdir()
        self.stream = read_parquet_stream(spark, str(self.folder), schema)

    def receive(self, arrow_table):
        pq.write_table(
            arrow_table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )


def run_with_crashes(job, monkeypatch):
    """Process all available input, simulating one crash just before a batch is published and one just after."""
    publish = files.write_text_once

    def crash_before_publish(*_):
        raise SimulatedCrash

    def crash_after_publish(*args):
        publish(*args)
        raise SimulatedCrash

    for crash in (crash_before_publish, crash_after_publish):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(files, "write_text_once", crash)
            job.catch_up()
    return job.catch_up()


@pytest.fixture
def replay(spark, messy_dir, tmp_path, monkeypatch):
    """Replay a messy table in three random batches, with crashes in the second, and return a snapshot per batch."""

    def replay_table(table_name, make_job):
        arrow_table = pq.read_table(f"{messy_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(4).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        source = StreamInputDirectory(spark, tmp_path, schemas.TABLES[table_name])
        snapshots = []
        for batch_index in range(3):
            source.receive(arrow_table.take(shuffled_indices[batch_index::3]))
            job = make_job(source.stream)
            snapshots.append(
                run_with_crashes(job, monkeypatch)
                if batch_index == 1
                else job.catch_up()
            )
        return snapshots

    return replay_table


def assert_matches_sql(actual_df, data_dir, query):
    assert_same_rows(actual_df.collect(), run_sql(data_dir, load_query_sql(query))[1])


def test_monthly_revenue_is_independent_of_batching(replay, messy_dir, target):
    snapshots = replay(
        "sales_feed", lambda feed_df: revenue.monthly_revenue_job(feed_df, target)
    )
    assert_matches_sql(
        revenue.current_months(snapshots[-1]),
        messy_dir,
        queries.streamed_monthly_revenue,
    )


def test_order_values_are_independent_of_batching(
    replay, messy_dir, target, without_broadcast
):
    snapshots = replay(
        "sales_feed", lambda feed_df: revenue.order_values_job(feed_df, target)
    )
    assert_matches_sql(
        revenue.current_orders(snapshots[-1]), messy_dir, queries.streamed_order_values
    )


def test_feed_checks_are_independent_of_batching(spark, replay, messy_dir, target):
    products_df = read_table(spark, messy_dir, PRODUCT)
    snapshots = replay(
        "sales_feed",
        lambda feed_df: checks.feed_checks_job(feed_df, products_df, target),
    )
    assert_matches_sql(
        snapshots[-1].read(checks.FEED_CHECKS), messy_dir, queries.streamed_feed_checks
    )


def make_returns_table(*order_ids):
    return make_arrow_table(
        [{"order_id": order_id} for order_id in order_ids],
        schemas.TABLES["order_returns"],
    )


def test_subsequent_returns_batch_does_not_rescan_sales(
    spark, tmp_path, target, monkeypatch
):
    sales_df = table(spark, [line(order_id=f"O{i}") for i in range(100)])
    source = StreamInputDirectory(spark, tmp_path, schemas.TABLES["order_returns"])
    source.receive(make_returns_table("O1"))
    returns.category_returns_job(source.stream, sales_df, target).catch_up()

    source.receive(make_returns_table("O1", "O2", "O2"))
    with written_frames(monkeypatch) as frames:
        query = returns.category_returns_job(source.stream, sales_df, target).start()
        query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert not [
        path
        for frame in frames
        for path in frame.input_files
        if returns.CATEGORY_ORDERS in path
    ]
    assert collect_sorted_rows(Namespace(spark, target).read(returns.RETURN_RATES)) == [
        ("Office", 100, 2, 2.0)
    ]


def test_return_is_counted_when_its_sales_arrive_later(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_BATCH_BYTES", 1)
    sales_df = table(
        spark, [line(category=category) for category in ("Garden", "Office")]
    )
    source = StreamInputDirectory(spark, tmp_path, schemas.TABLES["order_returns"])
    source.receive(make_returns_table("O1", "unknown", None))
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        job = returns.category_returns_job(source.stream, sales_df, target)
    snapshot = job.catch_up()
    assert snapshot.version == 3
    assert collect_sorted_rows(snapshot.read(returns.RETURN_RATES)) == [
        ("Garden", 1, 1, 100.0),
        ("Office", 1, 1, 100.0),
    ]


def test_dimensions_only_grow_and_are_independent_of_batching(
    spark, replay, messy_dir, target
):
    initial_snapshot = copy_tables(spark, messy_dir, DIMENSIONS, target)
    snapshots = [
        initial_snapshot,
        *replay(
            "sales_feed", lambda feed_df: loads.dimension_refresh_job(feed_df, target)
        ),
    ]
    assert_matches_sql(
        loads.current_products(snapshots[-1]), messy_dir, queries.streamed_products
    )
    enforce_keys(
        snapshots[-1],
        [PrimaryKey(name, schemas.TABLES[name].names[0]) for name in DIMENSIONS],
    )
    for name in set(DIMENSIONS) - {PRODUCT}:
        versions = [
            set(collect_sorted_rows(snapshot.read(name))) for snapshot in snapshots
        ]
        assert versions[0] < versions[1] <= versions[2] <= versions[3]
        new_members = [member[1:] for member in versions[3] - versions[0]]
        assert len(set(new_members) - {member[1:] for member in versions[0]}) == len(
            new_members
        )


def test_stream_without_input_produces_empty_tables(spark, tmp_path, target):
    source = StreamInputDirectory(spark, tmp_path, schemas.FEED)
    job = revenue.monthly_revenue_job(source.stream, target)
    assert collect_sorted_rows(revenue.current_months(job.catch_up())) == []
    source.receive(make_arrow_table([make_message(1, 1)], schemas.FEED))
    assert collect_sorted_rows(revenue.current_months(job.catch_up())) == [
        ("2015-01", 1, 100, 100)
    ]


def test_stream_fails_when_checkpoint_is_behind_output_tables(spark, tmp_path, target):
    source = StreamInputDirectory(spark, tmp_path, schemas.FEED)
    for feed_id in (1, 2):
        source.receive(make_arrow_table([make_message(feed_id, feed_id)], schemas.FEED))
        revenue.monthly_revenue_job(source.stream, target).catch_up()
    target_without_checkpoint = shutil.copytree(
        target, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(StreamingQueryException, match="its checkpoint is at 0"):
        revenue.monthly_revenue_job(
            source.stream, str(target_without_checkpoint)
        ).catch_up()


CORRECTIONS = [
    [
        make_message(1, 1, order_date="2016-01-31"),
        make_message(2, 2, order_date="2016-02-01", order_id="O2", unit_price=None),
    ],
    [
        make_message(
            4,
            1,
            hour=2,
            order_date="2016-02-01",
            order_id="O2",
            product_id="P2",
            quantity=5,
        )
    ],
    [make_message(3, 1, hour=1, quantity=9), make_message(6, None)],
    [make_message(5, 1, hour=2, order_date=None, order_id=None)],
]


@pytest.mark.parametrize(
    ("make_job", "current", "before", "moved", "withdrawn"),
    [
        (
            revenue.monthly_revenue_job,
            revenue.current_months,
            [("2016-01", 1, 100, 100), ("2016-02", 1, None, None)],
            [("2016-02", 2, 500, 500)],
            [("2016-02", 1, None, None)],
        ),
        (
            revenue.order_values_job,
            revenue.current_orders,
            [("O1", 1, 1, 100, "Medium"), ("O2", 1, 1, None, "High")],
            [("O2", 2, 2, 500, "High")],
            [("O2", 1, 1, None, "High")],
        ),
    ],
    ids=["months", "orders"],
)
def test_correction_moves_line_between_groups_unless_stale(
    spark, tmp_path, target, make_job, current, before, moved, withdrawn
):
    source = StreamInputDirectory(spark, tmp_path, schemas.FEED)
    for messages, expected in zip(
        CORRECTIONS, [before, moved, moved, withdrawn], strict=True
    ):
        source.receive(make_arrow_table(messages, schemas.FEED))
        assert (
            collect_sorted_rows(current(make_job(source.stream, target).catch_up()))
            == expected
        )


@pytest.mark.parametrize(
    ("make_job", "current", "expected"),
    [
        (
            revenue.monthly_revenue_job,
            revenue.current_months,
            ("2015-01", 500, 50_200, 50_200),
        ),
        (
            revenue.order_values_job,
            revenue.current_orders,
            ("O1", 500, 1, 50_200, "High"),
        ),
    ],
    ids=["months", "orders"],
)
def test_many_corrections_to_one_line_update_one_state_row_per_operator(
    spark, tmp_path, target, make_job, current, expected
):
    source = StreamInputDirectory(spark, tmp_path, schemas.FEED)
    source.receive(
        make_arrow_table([make_message(i, i) for i in range(500)], schemas.FEED)
    )
    job = make_job(source.stream, target)
    job.catch_up()

    source.receive(
        make_arrow_table(
            [make_message(2000 - i, 7, quantity=3 + i) for i in range(1000)],
            schemas.FEED,
        )
    )
    query = job.start()
    query.awaitTermination()
    [progress] = query.recentProgress
    assert {operator.numRowsUpdated for operator in progress.stateOperators} == {1}
    namespace = Namespace(spark, target)
    assert list(namespace) == [job.name]
    assert collect_sorted_rows(current(namespace)) == [expected]
    assert spark.conf.get(runner.STATEFUL_CORRECTNESS_CHECK_CONF) == "true"


def test_files_are_loaded_exactly_once_across_streaming_and_batch_loads(
    spark, tmp_path, target, monkeypatch
):
    # The "bad" record is intentionally malformed so that it is rejected.
    input_dir = write_files(
        tmp_path / "inbox", {"a.csv": make_csv_text(csv_record(1), "bad")}
    )
    load_sales(spark, input_dir, target)
    write_files(
        input_dir,
        {
            "b.csv": make_csv_text(csv_record(2), csv_record(2), line_end="\r\n"),
            "c.csv": make_csv_text(),
        },
    )
    run_with_crashes(loads.sales_load_job(spark, input_dir, target), monkeypatch)

    write_files(input_dir, {"d.csv": make_csv_text("bad")})
    query = loads.sales_load_job(spark, input_dir, target).start("1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    totals_df = loads.loaded_file_totals(load_sales(spark, input_dir, target))
    assert collect_sorted_rows(totals_df) == [
        ("a.csv", 1, 1, 100),
        ("b.csv", 2, 0, 200),
        ("d.csv", 0, 1, None),
    ]
