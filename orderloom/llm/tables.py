"""Corpus table I/O and row-level helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom import files
from orderloom.runtime import materialize
from orderloom.sources.tables import table_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Composite key that is never null and is equal only for duplicate rows.
ROW_KEY = ["id", "digest"]


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` from a directory of Parquet tables."""
    return spark.read.parquet(files.escape_glob(table_path(data_dir, table_name)))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold`` out of ``num_folds``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def write_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and immediately clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def with_row_key(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Add the ``ROW_KEY`` columns and nest the original row in a ``doc`` struct to avoid column name collisions.

    The key is derived from ``doc_id`` and ``text``, or from every column if ``whole_rows`` is set.
    """
    column_names = docs.columns if whole_rows else ["doc_id", "text"]
    values = [
        F.col(f"`{name.replace('`', '``')}`").cast("string") for name in column_names
    ]
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        # xxhash64 skips nulls, so include null flags to distinguish (x, null) from (null, x).
        F.xxhash64(*values, *map(F.isnull, values)).alias("digest"),
        F.struct("*").alias("doc"),
    )


def deduplicate_by_row_key(keyed_docs: DataFrame) -> DataFrame:
    """Keep one row per ``ROW_KEY``. A subsequent join on that key needs no additional shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(F.lit(0)))
    return keyed_docs.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def with_text(docs: DataFrame, text: Column) -> Column:
    """Return the ``doc`` struct with its text replaced, updating ``n_chars`` if ``docs`` has that column."""
    doc = F.col("doc").withField("text", text)
    if "n_chars" not in docs.columns:
        return doc
    return doc.withField(
        "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
    )
