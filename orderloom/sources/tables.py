"""Read the standard tables by name."""

from collections.abc import Sequence

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from orderloom import files, schemas
from orderloom.functions.dates import filter_by_order_year
from orderloom.runtime import count_plain_scans
from orderloom.sources.namespace import Namespace


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a plain Parquet table, which may be a single file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, year: int | None = None
) -> DataFrame:
    """Read a table with its declared schema, from a folder of ``<name>.parquet`` tables or from a namespace.

    Skipping schema inference saves a Spark job: a type mismatch fails the read, and a missing column is null.
    If ``year`` is given, only order lines from that year are read.
    """
    schema = schemas.TABLES[name]
    path = table_path(data_dir, name)
    if files.exists(spark, path):
        return filter_by_order_year(
            spark.read.schema(schema).parquet(files.escape_glob(path)), year
        )
    return Namespace(spark, data_dir).read(name, year=year).select(schema.names)


def input_state(rows: DataFrame) -> str:
    """Return a fingerprint that changes whenever the rows change.

    A stored table is identified by file paths, sizes and timestamps, without a scan. Only computed rows are hashed.
    """
    hash_input = rows
    if count_plain_scans(rows) and (paths := rows.inputFiles()):
        patterns = [files.escape_glob(unquote(path)) for path in paths]
        hash_input = (
            rows.sparkSession.read.format("binaryFile").load(patterns).drop("content")
        )
    # Serialize to JSON to tie each value to its column name; hashing the columns directly would skip nulls.
    digest = hash_input.selectExpr(
        "count(*)", "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(20,0)))"
    ).first()
    return f"{rows.columns} {tuple(digest)}"


def copy_tables(
    spark: SparkSession, data_dir: str, table_names: Sequence[str], target: str
) -> Namespace:
    """Shallow-clone tables from ``data_dir`` into a namespace, skipping those that already exist there.

    No data is copied: the clones reference the source files, which later changes to the clones never modify.
    """
    namespace = Namespace(spark, target)
    with namespace.draft() as draft:
        for name in table_names:
            if name in draft:
                continue
            path = table_path(data_dir, name)
            if files.exists(spark, path):
                draft.adopt(
                    name, [files.qualify_path(spark, path)], schemas.TABLES[name]
                )
            else:
                source = Namespace(spark, data_dir)
                draft.adopt(name, source.folders(name), source.schema(name))
    return namespace
