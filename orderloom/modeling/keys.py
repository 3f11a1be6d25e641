"""Key constraint checks. Parquet enforces no constraints, so jobs validate their keys here before publishing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.errors import KeyViolationError
from orderloom.functions.nulls import all_not_null
from orderloom.runtime import materialize, run_concurrently
from orderloom.sources.namespace import Snapshot


def _count_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*key).agg(F.count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, *key: str) -> DataFrame:
    """Return duplicate keys with their ``row_count``. As in SQL, keys containing a null are not violations."""
    return _count_by_key(df.filter(all_not_null(*key)), key).filter("row_count > 1")


def find_orphan_keys(child: DataFrame, parent: DataFrame, *key: str) -> DataFrame:
    """Return the non-null keys of ``child`` that are missing from ``parent``, with their ``row_count``.

    Both sides are reduced to distinct keys first, so a hot key cannot skew the join.
    """
    counts = _count_by_key(child.filter(all_not_null(*key)), key)
    return counts.join(parent.select(*key).distinct(), list(key), "left_anti")


def union_audit_results(
    audit_results: Mapping[str, DataFrame], key_names: Sequence[str]
) -> DataFrame:
    """Union the results of several named key audits, casting their key columns to strings."""
    dfs = []
    for check_name, violations in audit_results.items():
        key = [column for column in violations.columns if column != "row_count"]
        key += ["NULL"] * (len(key_names) - len(key))
        string_keys = [
            F.expr(f"CAST({column} AS string) AS {name}")
            for column, name in zip(key, key_names, strict=True)
        ]
        dfs.append(
            violations.select(
                F.lit(check_name).alias("check_name"), *string_keys, "row_count"
            )
        )
    return reduce(DataFrame.union, dfs)


@dataclass(frozen=True)
class PrimaryKey:
    """Requires the column to be unique and non-null."""

    table: str
    column: str

    def violations(self, tables: Snapshot) -> DataFrame:
        """Return duplicate or null keys with their ``row_count``."""
        return _count_by_key(tables.read(self.table), [self.column]).filter(
            f"row_count > 1 OR {self.column} IS NULL"
        )


@dataclass(frozen=True)
class UniqueKey:
    """Requires non-null combinations of the columns to be unique, comparing strings exactly or under a ``collation``."""

    table: str
    columns: tuple[str, ...]
    collation: str | None = None

    def violations(self, tables: Snapshot) -> DataFrame:
        """Return duplicate keys with their ``row_count``."""
        df = tables.read(self.table).select(*self.columns)
        if self.collation:
            string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
            df = df.withColumns(
                {name: F.collate(name, self.collation) for name in string_columns}
            )
        return find_duplicate_keys(df, *self.columns)


@dataclass(frozen=True)
class ForeignKey:
    """Requires every non-null value of the column to exist in the parent column, which defaults to the same name."""

    table: str
    column: str
    parent: str
    parent_column: str | None = None

    def orphans(self, tables: Snapshot, counts: DataFrame) -> DataFrame:
        """Return the orphan keys in ``counts``, which holds the column's values with their ``row_count``."""
        parent = tables.read(self.parent).select(
            F.col(self.parent_column or self.column).alias(self.column)
        )
        return (
            counts.select(self.column, "row_count")
            .dropna()
            .join(parent, self.column, "left_anti")
        )


Key = PrimaryKey | UniqueKey | ForeignKey


def _describe_violations(key: Key, violations: DataFrame) -> list[str]:
    return [
        f"{key} is broken by {row.asDict()}"
        for row in violations.orderBy(F.desc("row_count")).take(1)
    ]


def _check_foreign_keys(tables: Snapshot, keys: Sequence[ForeignKey]) -> list[str]:
    """Check all foreign keys of one table in a single scan."""
    columns = sorted({key.column for key in keys})
    counts = tables.read(keys[0].table).groupingSets(
        [[column] for column in columns], *columns
    )
    counts = counts.agg(F.count("*").alias("row_count"))
    counts = materialize(counts) if len(keys) > 1 else counts
    checks = [
        partial(_describe_violations, key, key.orphans(tables, counts)) for key in keys
    ]
    return list(chain.from_iterable(run_concurrently(tables.spark, *checks)))


def enforce_keys(tables: Snapshot, keys: Sequence[Key]) -> None:
    """Raise ``KeyViolationError`` if any key constraints are violated, with one example per constraint."""
    foreign_keys = [key for key in keys if isinstance(key, ForeignKey)]
    checks = [
        partial(
            _check_foreign_keys,
            tables,
            [key for key in foreign_keys if key.table == table],
        )
        for table in sorted({key.table for key in foreign_keys})
    ]
    checks += [
        partial(_describe_violations, key, key.violations(tables))
        for key in keys
        if key not in foreign_keys
    ]
    if errors := list(chain.from_iterable(run_concurrently(tables.spark, *checks))):
        raise KeyViolationError("; ".join(errors))


def raise_on_conflicts(dimension: DataFrame, count_column: str) -> None:
    """Raise ``KeyViolationError`` if a dimension member has conflicting values."""
    conflict = dimension.filter(F.col(count_column) > 1).first()
    if conflict:
        raise KeyViolationError(f"One key has several values: {conflict.asDict()}")
