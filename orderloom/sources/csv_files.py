"""Read folders of CSV files as text lines, splitting large files across tasks.

A task cannot know how many lines precede its file block, so it only assigns each line a ``position`` that is
consecutive within the block. A per-block offset, ``shift``, converts positions to line numbers when needed.
"""

from collections.abc import Iterator
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom import files
from orderloom.operators.joins import lookup_join

# LF is the only line separator, so a preceding CR is treated as data.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

BLOCK_KEY = ["file_path", "block_start"]

# Incremental loads pass new file paths to the reader explicitly, in batches of this size.
FILES_PER_SCAN = 50_000


def to_lines_with_metadata(text: DataFrame) -> DataFrame:
    """Select lines from a batch or streaming text source, with their file path and block start offset."""
    return text.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )


def with_file_names(rows: DataFrame) -> DataFrame:
    """Add ``file_name``, the URL-decoded basename of ``file_path``."""
    encoded_name = F.replace(
        F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return rows.withColumn("file_name", F.url_decode(encoded_name))


def scan_new_files(
    spark: SparkSession, folder: str, known: DataFrame | None
) -> Iterator[DataFrame]:
    """Yield DataFrames of lines from files under ``folder``. Files whose ``file_path`` is in ``known`` aren't opened."""
    pattern = files.escape_glob(folder)
    if known is None:
        yield to_lines_with_metadata(spark.read.text(pattern, **TEXT_OPTIONS))
        return
    listing = spark.read.load(pattern, "binaryFile", recursiveFileLookup=True).select(
        "_metadata.file_path"
    )
    for new_files in batched(
        listing.join(known, "file_path", "left_anti").toLocalIterator(), FILES_PER_SCAN
    ):
        yield to_lines_with_metadata(
            spark.read.text(
                [files.escape_glob(unquote(row.file_path)) for row in new_files],
                **TEXT_OPTIONS,
            )
        )


def with_positions(lines: DataFrame) -> DataFrame:
    """Add ``position`` to lines still in scan order. It is nondeterministic, so materialize the result before reuse."""
    return lines.withColumn("position", F.monotonically_increasing_id())


def compute_block_offsets(lines: DataFrame, *totals: Column) -> DataFrame:
    """Compute each block's ``first`` position, line number offset (``shift``) and any extra aggregates in ``totals``.

    ``lines`` must already be materialized.
    """
    blocks = lines.groupBy(*BLOCK_KEY).agg(
        F.min("position").alias("first"), F.max("position").alias("last"), *totals
    )
    running_line_count = F.sum(F.expr("last - first + 1")).over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    return blocks.withColumn("shift", running_line_count - F.col("last")).drop("last")


def with_line_numbers(rows: DataFrame, offsets: DataFrame) -> DataFrame:
    """Replace block and position columns with ``line_no``, using materialized ``compute_block_offsets`` output."""
    numbered = lookup_join(
        rows, offsets.select(*BLOCK_KEY, "shift"), BLOCK_KEY
    ).withColumn("line_no", F.expr("position + shift"))
    return numbered.drop("block_start", "position", "shift")
