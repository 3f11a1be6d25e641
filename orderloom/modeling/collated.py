"""The normalized warehouse for sources with case- and accent-insensitive strings.

Each string is first canonicalized to the minimum spelling in its column that matches under the collation. Binary
equality is then equivalent to collated equality, so the build and all reports run unchanged, with no collation overhead.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.modeling import normalized
from orderloom.modeling.keys import UniqueKey, enforce_keys
from orderloom.modeling.products import (
    CATEGORY_PATH,
    PRODUCT_ATTRIBUTES,
    find_first_line_candidates,
)
from orderloom.operators.collation import COLLATION, find_min_matches
from orderloom.operators.joins import lookup_join, sparse_lookup_join
from orderloom.operators.survivors import nulls_last
from orderloom.runtime import materialize, run_concurrently
from orderloom.schemas import LOCATION_COLUMNS
from orderloom.sources.namespace import Draft

COLLATED_COLUMNS = (
    "order_id",
    "ship_mode",
    "customer_segment",
    *LOCATION_COLUMNS,
    "product_id",
    "product_name",
    *CATEGORY_PATH,
)

KEYS = (
    *normalized.KEYS,
    UniqueKey(normalized.LOCATION, LOCATION_COLUMNS, COLLATION),
    UniqueKey(normalized.CATEGORY, ("category",), COLLATION),
    UniqueKey(normalized.SUB_CATEGORY, ("sub_category", "category_id"), COLLATION),
    UniqueKey(normalized.PRODUCT, ("product_id",), COLLATION),
)


def _build_spelling_map(sales: DataFrame, column: str) -> DataFrame:
    return materialize(
        find_min_matches(sales.select(column)).filter("spelling != smallest")
    ).toDF(column, "smallest")


def _canonicalize_spellings(sales: DataFrame) -> DataFrame:
    """Replace each string with its canonical spelling. Replaced values are preserved in ``staged_<column>``."""
    spelling_maps = run_concurrently(
        sales.sparkSession,
        *(partial(_build_spelling_map, sales, column) for column in COLLATED_COLUMNS),
    )
    lines = sales
    for column, spelling_map in zip(COLLATED_COLUMNS, spelling_maps, strict=True):
        # order_id has the highest cardinality and is joined first, while the lines are still cheap to scan twice.
        if column == "order_id":
            lines = sparse_lookup_join(lines, spelling_map, column)
        else:
            lines = lookup_join(lines, spelling_map, column, "left", profile=sales)
        lines = lines.withColumn(
            f"staged_{column}", F.when(F.isnotnull("smallest"), F.col(column))
        )
        lines = lines.withColumn(column, F.coalesce("smallest", column)).drop(
            "smallest"
        )
    return lines


def _staged_value_sql(column: str) -> str:
    """Return a SQL expression for the column's value before canonicalization."""
    return (
        f"coalesce(staged_{column}, {column})" if column in COLLATED_COLUMNS else column
    )


def write_collated(draft: Draft, sales: DataFrame) -> None:
    """Write and validate the warehouse, deduplicating dimensions by collation. Quarantined lines keep their staged values."""
    lines = materialize(_canonicalize_spellings(sales.select(schemas.SALES.names)))
    # Break ties between lines with the same row_id by their original staged values.
    sort_key = nulls_last(
        [_staged_value_sql(column) for column in ("row_id", *PRODUCT_ATTRIBUTES)]
    )
    normalized.write_dimensions(
        draft, lines, find_first_line_candidates(lines).withColumn("row_id", sort_key)
    )
    normalized.write_fact(
        draft,
        lines,
        [
            F.expr(_staged_value_sql(column)).alias(column)
            for column in schemas.SALES.names
        ],
    )
    enforce_keys(draft, KEYS)


def match_returns(returns: DataFrame, fact: DataFrame) -> DataFrame:
    """Find orders whose return flag equals "Yes" under the collation, with ``order_id`` spelled as in the fact table."""
    returned_orders = returns.filter(F.collate("returned", COLLATION) == "Yes").select(
        "order_id"
    )
    matches = find_min_matches(returned_orders, fact.select("order_id")).filter(
        "smallest IS NOT NULL"
    )
    return materialize(matches.selectExpr("'Yes' AS returned", "smallest AS order_id"))
