"""Surrogate ids and global ranks, without a single-partition window over all rows.

A stored row's file and row index never change. Its id is derived from that index and the row counts of the preceding
files, so it is deterministic across task retries. Only computed DataFrames need to be materialized first.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join, materialize_for_join
from orderloom.runtime import materialize, count_plain_scans


def _file_offsets(indexed: DataFrame, weight: Column) -> DataFrame:
    """Return the total weight of the files preceding each ``_file`` as ``_before``.

    The unpartitioned window processes one row per file, which is less data than Spark's own file listing.
    """
    totals = indexed.groupBy("_file").agg(F.sum(weight).alias("_weight"))
    # File names begin with their partition number.
    file_window = Window.orderBy(F.length("_file"), "_file")
    return totals.select(
        "_file",
        (F.sum("_weight").over(file_window) - F.col("_weight")).alias("_before"),
    )


def _with_file_offsets(rows: DataFrame, weight: Column) -> DataFrame:
    """Add each row's ``_file``, its row ``_index`` and the file's offset ``_before``, materializing if needed."""
    materialized = rows if count_plain_scans(rows) == 1 else materialize(rows)
    indexed = materialized.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _index"
    )
    if len(materialized.inputFiles()) <= 1:
        return indexed.withColumn("_before", F.lit(0))
    return lookup_join(
        indexed, materialize_for_join(_file_offsets(indexed, weight), indexed), "_file"
    )


def with_ids(
    rows: DataFrame, name: str, order_by: Sequence[str | Column] = (), after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive ids starting at ``after + 1``.

    With ``order_by`` the ids follow those columns, nulls first, so identical inputs get identical ids. Without it
    nothing is sorted or shuffled, which suits a fact table.
    """
    indexed = _with_file_offsets(
        rows.orderBy(*order_by) if order_by else rows, F.lit(1)
    )
    return indexed.select(
        F.expr(f"_index + _before + {after + 1}").alias(name), *rows.columns
    )


def compact_ids(
    retained: DataFrame, deleted: DataFrame, name: str, original_count: int
) -> DataFrame:
    """Make ids consecutive again after a delete by reassigning the freed ids to the rows with the highest ids.

    At most one row is renumbered per deleted row. ``deleted`` is read twice, so it should be cheap to compute.
    """
    is_in_range = F.col(name) <= original_count - deleted.count()
    free_ids = with_ids(deleted.filter(is_in_range).select(name), "_move")
    rows_to_renumber = with_ids(retained.filter(~is_in_range).drop(name), "_move")
    return retained.filter(is_in_range).unionByName(
        rows_to_renumber.join(free_ids, "_move").drop("_move")
    )


def get_max_id(*id_tables: DataFrame) -> int:
    """Return the maximum id across the given single-column tables, or 0 if there is no positive id."""
    ids = reduce(DataFrame.union, id_tables).toDF("id")
    return max(ids.agg(F.max("id")).first()[0] or 0, 0)


def with_exclusive_prefix_sum(
    rows: DataFrame, weight: Column, name: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add the sum of ``weight`` over all preceding rows in the given order. ``weight`` must not be null."""
    preceding_window = (
        Window.partitionBy("_file")
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = F.col("_before") + F.coalesce(
        F.sum(weight).over(preceding_window), F.lit(0)
    )
    return _with_file_offsets(rows.orderBy(*order_by), weight).select(
        *rows.columns, prefix_sum.alias(name)
    )


def with_descending_rank(rows: DataFrame, value_col: str, name: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater value. Nulls tie for last place.

    ``rows`` is read more than once, so it should be a stored table.
    """
    counts = rows.groupBy(value_col).agg(F.count("*").alias("_ties"))
    counts = with_exclusive_prefix_sum(
        counts, F.col("_ties"), "_greater", [F.desc_nulls_last(value_col)]
    )

    # Wrap the join key in a struct to make the join null-safe.
    ranks = counts.select(
        F.struct(value_col).alias("_value"), (F.col("_greater") + 1).alias(name)
    )
    return lookup_join(
        rows.withColumn("_value", F.struct(value_col)),
        materialize_for_join(ranks, rows),
        "_value",
    ).drop("_value")
