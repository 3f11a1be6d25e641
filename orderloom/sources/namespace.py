"""Write-audit-publish for Parquet tables, with atomic multi-table commits.

A job writes each table to a new folder, validates the output, and only then publishes a small manifest that
lists the folders of every table. Readers use the latest manifest, so a job that fails partway makes no visible
changes. Data files are never overwritten or deleted::

    <root>/_manifests/0000000002.json
    <root>/<table>/<folder>/part-....parquet

A namespace supports one writer at a time; a concurrent writer fails when it tries to publish.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import files
from orderloom.errors import ConcurrentWriteError, SchemaMismatchError
from orderloom.functions.dates import filter_by_order_year
from orderloom.operators.joins import estimated_bytes, lookup_join
from orderloom.runtime import scratch_scope

logger = logging.getLogger(__name__)

# Compaction threshold: appending to a table with this many folders first merges the smaller half of them.
MAX_FOLDERS = 16


def require_schema(rows: DataFrame, schema: StructType, table: str) -> None:
    """Raise ``SchemaMismatchError`` unless ``rows`` has exactly the columns and types of ``schema``, in any order."""
    expected_dtypes = sorted(
        (field.name, field.dataType.simpleString()) for field in schema
    )
    if sorted(rows.dtypes) != expected_dtypes:
        raise SchemaMismatchError(
            f"{table} has {schema.simpleString()}, not {rows.schema.simpleString()}"
        )


class Snapshot:
    """A point-in-time view of a namespace's tables and its jobs' progress markers (``marks``)."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        entries: dict[str, dict],
        marks: dict[str, int | str],
    ) -> None:
        self.spark = spark
        self.root = root
        self.entries = dict(entries)
        self.marks = dict(marks)

    def __contains__(self, table: str) -> bool:
        return table in self.entries

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self.entries))

    def relative(self, path: str) -> str:
        """Return the manifest form of a path: relative if under the root, so that the namespace can be moved."""
        return path.removeprefix(f"{self.root}/")

    def absolute(self, stored_path: str) -> str:
        """Resolve a path stored in the manifest to a fully qualified path."""
        return stored_path if ":/" in stored_path else f"{self.root}/{stored_path}"

    def schema(self, table: str) -> StructType:
        """Return the schema that a table was created with."""
        if table not in self:
            raise LookupError(f"There is no table {table} in {self.root}")
        return StructType.fromJson(self.entries[table]["schema"])

    def folders(self, table: str) -> list[str]:
        """Return a table's Parquet folders, or an empty list if it does not exist yet."""
        return (
            [self.absolute(folder) for folder in self.entries[table]["folders"]]
            if table in self
            else []
        )

    def state_of(self, tables: Sequence[str]) -> str:
        """Return a fingerprint that changes whenever any of the given tables changes."""
        return hashlib.sha256(
            json.dumps([self.entries.get(table) for table in tables]).encode()
        ).hexdigest()

    def read(
        self, table: str, folders: Sequence[str] | None = None, year: int | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to some ``folders`` or to one order ``year`` (with partition pruning)."""
        schema = self.schema(table)
        reader = self.spark.read.schema(schema)
        dfs = [
            reader.parquet(files.escape_glob(folder))
            for folder in folders or self.folders(table)
        ]
        dfs = [filter_by_order_year(df, year) for df in dfs]
        return reduce(
            DataFrame.union,
            [
                df if df.columns == schema.names else df.select(schema.names)
                for df in dfs
            ],
        )


class Draft(Snapshot):
    """Staged changes that are written but not yet published. Reads from the draft include them."""

    def __init__(self, base_snapshot: Snapshot, version: int, inputs: str) -> None:
        super().__init__(
            base_snapshot.spark,
            base_snapshot.root,
            base_snapshot.entries,
            base_snapshot.marks,
        )
        self.version = version
        self.digest = hashlib.sha256(inputs.encode()).hexdigest()[:16]

    def new_folder(self, table: str) -> str:
        """Return a unique, unused folder path for a table."""
        return f"{self.root}/{table}/{self.version}-{self.digest}-{uuid.uuid4().hex}"

    def adopt(self, table: str, folders: Sequence[str], schema: StructType) -> None:
        """Register the Parquet data at these qualified paths as the table. It is never copied or modified."""
        self.entries[table] = {
            "folders": [self.relative(folder) for folder in folders],
            "schema": schema.jsonValue(),
        }

    def forget(self, *tables: str) -> None:
        """Remove these tables from the manifest, if they exist, without deleting their files."""
        for table in tables:
            self.entries.pop(table, None)

    def recover(self, table: str) -> bool:
        """Reuse the table if an earlier draft with the same inputs finished writing it."""
        attempts_glob = f"{files.escape_glob(self.root)}/{table}/*-{self.digest}-*"
        success_marker = files.find_last_glob_match(
            self.spark, f"{attempts_glob}/_SUCCESS"
        )
        if success_marker:
            folder = success_marker.removesuffix("/_SUCCESS")
            self.adopt(
                table,
                [folder],
                self.spark.read.parquet(files.escape_glob(folder)).schema,
            )
        return success_marker is not None

    def replace(
        self, table: str, rows: DataFrame, by_order_year: bool = False
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them as stored."""
        self.adopt(table, [self._write(table, rows, by_order_year)], rows.schema)
        return self.read(table)

    def append(
        self, table: str, rows: DataFrame, by_order_year: bool = False
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the appended rows as stored."""
        if table not in self:
            return self.replace(table, rows, by_order_year)
        self._make_room(table, rows, by_order_year)
        return self._swap(table, [], rows, by_order_year)

    def store(self, table: str, rows: DataFrame, partition_column: str) -> str:
        """Stage rows in a new partitioned folder and return its path, without adding it to the table."""
        return self._write(table, rows, False, partition_column)

    def append_folder(self, table: str, folder: str, rows: DataFrame) -> None:
        """Append an existing ``folder`` to a table without copying data. ``rows`` must be its entire contents."""
        if table in self:
            self._make_room(table, rows, False)
        self.adopt(table, [*self.folders(table), folder], rows.schema)

    def upsert(self, table: str, rows: DataFrame, key: str, keep: str = "true") -> None:
        """Upsert rows by ``key``. A row that fails the ``keep`` condition deletes its key instead.

        Only folders that contain a matching key are rewritten.
        """
        keys, rows = rows.select(key), rows.filter(keep)
        affected_folders = self._folders_with(table, keys, key) if table in self else []
        if affected_folders:
            require_schema(rows, self.schema(table), table)
            self._swap(
                table,
                affected_folders,
                rows.unionByName(
                    lookup_join(
                        self.read(table, affected_folders), keys, key, "left_anti"
                    )
                ),
            )
        else:
            self.append(table, rows)

    def _make_room(self, table: str, rows: DataFrame, by_order_year: bool) -> None:
        require_schema(rows, self.schema(table), table)
        if len(self.folders(table)) >= MAX_FOLDERS:
            folders_by_size = sorted(
                self.folders(table),
                key=lambda folder: estimated_bytes(self.read(table, [folder])),
            )
            folders_to_compact = folders_by_size[: MAX_FOLDERS // 2]
            self._swap(
                table,
                folders_to_compact,
                self.read(table, folders_to_compact).hint("rebalance"),
                by_order_year,
            )

    def _folders_with(self, table: str, keys: DataFrame, key: str) -> list[str]:
        stored_keys = [
            self.read(table, [path]).select(key, F.lit(path).alias("folder"))
            for path in self.folders(table)
        ]
        matches = lookup_join(
            reduce(DataFrame.union, stored_keys), keys, key, "left_semi"
        )
        return [row.folder for row in matches.select("folder").distinct().collect()]

    def _swap(
        self,
        table: str,
        old_folders: Sequence[str],
        rows: DataFrame,
        by_order_year: bool = False,
    ) -> DataFrame:
        new_folder = self._write(table, rows, by_order_year)
        self.adopt(
            table,
            [
                *(
                    folder
                    for folder in self.folders(table)
                    if folder not in old_folders
                ),
                new_folder,
            ],
            self.schema(table),
        )
        return self.read(table, [new_folder])

    def _write(
        self, table: str, rows: DataFrame, by_order_year: bool, *partition_columns: str
    ) -> str:
        folder = self.new_folder(table)
        if by_order_year:
            rows = rows.withColumn("order_year", F.year("order_date"))
            partition_columns = ("order_year", *partition_columns)
        rows.write.partitionBy(*partition_columns).parquet(folder)
        return folder


class Namespace(Snapshot):
    """The tables published under a root folder, as of the time it was opened. Created on first publish."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        root = files.qualify_path(spark, root)
        manifest_path = files.find_last_glob_match(
            spark, f"{files.escape_glob(root)}/_manifests/*.json"
        )
        manifest = (
            json.loads(files.read_text(spark, manifest_path))
            if manifest_path
            else {"version": 0, "tables": {}, "marks": {}}
        )
        super().__init__(spark, root, manifest["tables"], manifest["marks"])
        self.version = manifest["version"]

    @contextmanager
    def draft(self, inputs: str | None = None) -> Iterator[Draft]:
        """Stage changes and publish them atomically if the block exits without an error.

        ``inputs`` identifies the draft's source data. If a draft is never published, the next one with the same
        inputs can ``recover`` its completed tables. Scratch data created in the block is cleaned up on exit.
        """
        version = self.version + 1
        draft = Draft(self, version, inputs or uuid.uuid4().hex)
        with scratch_scope(self.spark):
            yield draft
        manifest = json.dumps(
            {"version": version, "tables": draft.entries, "marks": draft.marks}
        )
        if not files.write_text_once(
            self.spark, f"{self.root}/_manifests/{version:010}.json", manifest
        ):
            raise ConcurrentWriteError(
                f"Another job published version {version} of {self.root}"
            )
        changed_tables = [
            table for table in draft if draft.entries[table] != self.entries.get(table)
        ]
        logger.info(
            "Published version %d of %s: %s",
            version,
            self.root,
            ", ".join(changed_tables) or "no table changed",
        )
        self.version, self.entries, self.marks = version, draft.entries, draft.marks

    def publish(self, write_fn: Callable[..., object], *args: object) -> Self:
        """Call ``write_fn(draft, *args)`` and publish its changes."""
        with self.draft() as draft:
            write_fn(draft, *args)
        return self

    def unused_folders(self) -> list[str]:
        """List orphaned folders, which were replaced or never published. Deleting them is left to retention jobs.

        They may still be in use by a running job, or by another namespace that was shallow-cloned from this one.
        """
        manifest_folders = (
            folder for table in self for folder in self.entries[table]["folders"]
        )
        # A folder is also in use if a table references only one of its subfolders.
        referenced_folders = {
            "/".join(folder.split("/")[:2]) for folder in manifest_folders
        } | set(self.marks.values())
        pattern = (
            f"{files.escape_glob(self.root)}/*/*-{'[0-9a-f]' * 16}-{'[0-9a-f]' * 32}"
        )
        return [
            folder
            for folder in files.matches(self.spark, pattern)
            if self.relative(folder) not in referenced_folders
        ]

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name, for use in ``spark.sql``."""
        for table in self:
            self.read(table).createOrReplaceTempView(table)


def publish_table(rows: DataFrame, target: str, table: str) -> DataFrame:
    """Publish rows as a table in the namespace at ``target``, and return them as stored."""
    return (
        Namespace(rows.sparkSession, target)
        .publish(Draft.replace, table, rows)
        .read(table)
    )
