"""Deduplication to one row or value per key.

Uses aggregates rather than windows, so each task reduces a key to one candidate before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.nulls import all_not_null


def nulls_last(columns: Sequence[str]) -> Column:
    """Build a struct sort key that orders by the given columns, ascending with nulls last."""
    return F.expr(
        f"struct({', '.join(f'{column} IS NULL, {column}' for column in columns)})"
    )


def get_first_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the ``order_by`` columns of the first row per key, sorted by them ascending with nulls last.

    ``extra_aggs`` are additional aggregates computed over all rows of each key.
    """
    aggregates = [agg.alias(name) for name, agg in extra_aggs.items()]
    first_rows = rows.groupBy(*keys).agg(
        F.min(nulls_last(order_by)).alias("_first"), *aggregates
    )
    return first_rows.selectExpr(
        *keys, *(f"_first.{column}" for column in order_by), *extra_aggs
    )


def get_latest_rows(
    rows: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest full row per key, ordered by ``version_cols``. Tied rows must be exact duplicates."""
    non_key_sql = ", ".join(column for column in rows.columns if column != key)
    latest = F.expr(
        f"max_by(struct({non_key_sql}), struct({', '.join(version_cols)})) AS _latest"
    )
    return rows.groupBy(key).agg(latest).select(key, "_latest.*")


def get_first_values(
    lines: DataFrame, keys: Sequence[str], attribute: str
) -> DataFrame:
    """Return the first non-null attribute value by ``row_id``, with conflict counts, for each key without nulls.

    ``value_count`` is the number of distinct non-null values, and ``stray_lines`` the number of lines with a
    non-null value other than the selected one.
    """
    variants = (
        lines.filter(all_not_null(*keys))
        .groupBy(*keys, attribute)
        .agg(F.min("row_id").alias("row_id"), F.count(attribute).alias("lines"))
        .withColumn("is_missing", F.isnull(attribute))
    )
    order_by = ["is_missing", "row_id", attribute, "lines"]
    first_rows = get_first_rows(
        variants,
        keys,
        order_by,
        value_count=F.count(attribute),
        all_lines=F.sum("lines"),
    )
    return first_rows.selectExpr(
        *keys, attribute, "value_count", "all_lines - lines AS stray_lines"
    )
