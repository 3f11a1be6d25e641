"""Spark session utilities: configuration, shared scratch storage and concurrent actions."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom import files

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Performance tuning only. Results don't depend on these settings, so jobs also run in externally created sessions.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reduce per-action overhead, since jobs run many small actions alongside the large ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_ACTIONS = 8

# Matches a logical plan line that passes stored columns through unchanged: a union, projection or Parquet scan.
_PLAIN_SCAN_PATTERN = re.compile(
    r"[ :+-]*(Union .*|Project \[[\w#, ]*]|Relation .* parquet)"
)

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def session_builder(app_name: str = "orderloom") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The caller configures the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return checkpoint_dir or f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder that is accessible to all executors and lasts until the application exits.

    The folder is created under ``spark.checkpoint.dir``, which may be unset only in local mode.
    """
    return files.TemporaryFolder(spark, _shared_folder(spark)).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so long-running jobs don't accumulate scratch files."""
    folder = files.TemporaryFolder(spark, _shared_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def create_step_folder(spark: SparkSession) -> files.TemporaryFolder:
    """Create a scratch folder for one iteration. The caller removes it once the next iteration is materialized."""
    return files.TemporaryFolder(spark, _scope_folder.get() or _shared_folder(spark))


def materialize(
    rows: DataFrame, folder: files.TemporaryFolder | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to scratch storage, or to an iteration's ``folder``, and read them back.

    This truncates lineage and tolerates executor loss. Unlike a checkpoint, the result has size statistics
    for join strategy selection and supports column pruning downstream.
    """
    spark = rows.sparkSession
    parent = (
        folder.path if folder else _scope_folder.get() or create_scratch_folder(spark)
    )
    path = f"{parent}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(files.escape_glob(path))


def count_plain_scans(rows: DataFrame) -> int:
    """Count the Parquet scans in the analyzed plan, or return 0 if it does more than select columns and union."""
    plan = rows._jdf.queryExecution().analyzed().toString().splitlines()
    return (
        sum("Relation " in line for line in plan)
        if all(map(_PLAIN_SCAN_PATTERN.fullmatch, plan))
        else 0
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which provides size statistics and avoids starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to improve cluster utilization, and return their results in order."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
