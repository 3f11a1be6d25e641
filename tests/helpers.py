"""Helpers for building small test tables and comparing results."""

import math
from collections import namedtuple
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType

from orderloom import schemas
from orderloom.sources.namespace import Draft

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

Written = namedtuple("Written", ["columns", "plan", "input_files"])

DEFAULT_LINE = {
    "order_id": "O1",
    "order_date": "2015-01-05",
    "ship_date": "2015-01-09",
    "ship_mode": "Ground",
    "customer_segment": "Household",
    "city": "Lima",
    "state": "Lima",
    "country": "Peru",
    "continent": "America",
    "product_id": "P1",
    "category": "Office",
    "sub_category": "Desks",
    "product_name": "Desk",
    "quantity": 1,
    "unit_price": 100,
    "discount_perc": 0,
    "discount_pct": 0,
    "unit_manufacturing_cost": 60,
    "unit_shipping_cost": 5,
    "order_priority": "Low",
}


def line(row_id=None, **values):
    """Build an order line, overriding the defaults with the given values."""
    return {**DEFAULT_LINE, "row_id": row_id, **values}


def make_message(feed_id, row_id, hour=0, **values):
    """Build a feed message sent ``hour`` hours after 2016-01-01 00:00 UTC."""
    return line(
        row_id,
        feed_id=feed_id,
        sent_at=datetime(2016, 1, 1, tzinfo=UTC) + timedelta(hours=hour),
        **values,
    )


def _coerce_value(value, data_type):
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    return (
        date.fromisoformat(value)
        if isinstance(value, str) and isinstance(data_type, DateType)
        else value
    )


def make_arrow_table(rows, schema):
    typed_rows = [
        {
            field.name: _coerce_value(row.get(field.name), field.dataType)
            for field in schema
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def table(spark, rows, schema=schemas.SALES):
    """Create a DataFrame from rows given as dicts; missing columns are null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(directory, tables):
    """Write standard tables, given as lists of dicts, to a directory and return its path."""
    Path(directory).mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, schemas.TABLES[name]), f"{directory}/{name}.parquet"
        )
    return str(directory)


def write_files(directory, contents_by_name):
    """Write each file's text or bytes verbatim and return the directory path."""
    for name, content in contents_by_name.items():
        path = Path(directory, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(directory)


def csv_record(row_id, **texts):
    """Build a sales CSV record. Field values are inserted verbatim, including any quotes."""
    fields = line(
        row_id, **{"order_date": "1/5/2015", "ship_date": "01/09/2015", **texts}
    )
    return ",".join(str(fields[name]) for name in schemas.SALES.names)


def make_csv_text(*records, line_end="\n"):
    return "".join(
        record + line_end for record in (",".join(schemas.SALES.names), *records)
    )


def run_sql(data_dir, statement):
    """Run a statement in DuckDB against a directory of tables and return the column names and rows."""
    with duckdb.connect() as db:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in schemas.TABLES:
                db.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = db.sql(statement)
        return result.columns, result.fetchall()


def _sort_key(row):
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame, or the selected columns, as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected, ordered=False):
    """Assert that rows are equal, comparing floats with a small tolerance."""
    actual, expected = (
        list(rows) if ordered else sorted(rows, key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


@contextmanager
def written_frames(monkeypatch):
    """Capture the columns, plan and input files of each Parquet write in the block, including temporary output."""
    captured_writes = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path):
        captured_writes.append(
            Written(
                writer._df.columns,
                get_executed_plan(writer._df),
                writer._df.inputFiles(),
            )
        )
        original_write(writer, path)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_write)
        yield captured_writes


@contextmanager
def settings(spark, values):
    """Override Spark session config within the block and restore it on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a job."""


@contextmanager
def watched_writes(monkeypatch, stop_at=None):
    """Capture the names of tables written in the block, raising ``SimulatedCrash`` before writing ``stop_at``."""
    written_tables, original_write = [], Draft._write

    def capture_write(draft, name, *args):
        if name == stop_at:
            raise SimulatedCrash(name)
        written_tables.append(name)
        return original_write(draft, name, *args)

    with monkeypatch.context() as patch:
        patch.setattr(Draft, "_write", capture_write)
        yield written_tables
