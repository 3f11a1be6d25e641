"""Data quality audits of loaded and stored tables. Each returns its findings as a DataFrame."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.modeling.keys import (
    find_duplicate_keys,
    find_orphan_keys,
    union_audit_results,
)
from orderloom.modeling.normalized import Warehouse
from orderloom.schemas import LOCATION_COLUMNS, REGION_COLUMNS
from orderloom.sources.csv_records import CsvLayout, cast_fields, split_fields


def _column_null_counts(table_name: str, rows: DataFrame) -> DataFrame:
    null_counts_sql = ", ".join(
        f"'{column}', count(*) - count(`{column}`)" for column in rows.columns
    )
    return (
        rows.selectExpr(
            "count(*) AS row_count", f"map({null_counts_sql}) AS null_counts"
        )
        .selectExpr("row_count", "explode(null_counts) AS (column_name, null_count)")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            "null_count",
        )
    )


def row_and_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and null counts per table and column, scanning each table once."""
    return reduce(
        DataFrame.union,
        (_column_null_counts(name, rows) for name, rows in tables.items()),
    )


def type_violations(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Count the CSV records in ``line_text`` that have an invalid value, per column of the layout.

    Malformed records that cannot be split into the layout's fields are counted under ``record`` only.
    """
    records = cast_fields(split_fields(lines, layout), layout)
    counts = [
        F.expr(f"count_if(array_contains(unfit_columns, '{name}')) AS {name}")
        for name in layout.schema.names
    ]
    return records.agg(*counts, F.count("defect").alias("record")).unpivot(
        [], None, "column_name", "violation_count"
    )


def staged_key_conflicts(sales: DataFrame) -> DataFrame:
    """Find staged values that would violate a primary key or unique constraint in one of the warehouses."""
    locations = sales.select(*LOCATION_COLUMNS).distinct()
    violations = {
        "fact": find_duplicate_keys(sales, "row_id"),
        "product": find_duplicate_keys(
            sales.select("product_id", "product_name").distinct(), "product_id"
        ),
        "sub_category": find_duplicate_keys(
            sales.select("sub_category", "category").distinct(), "sub_category"
        ),
        "city": find_duplicate_keys(locations, "city"),
        "region": find_duplicate_keys(locations, *REGION_COLUMNS),
    }
    return union_audit_results(violations, ["key_1", "key_2", "key_3"])


def warehouse_orphans(
    warehouse: Warehouse, returns: DataFrame, *other_lines: DataFrame
) -> DataFrame:
    """Find orphaned foreign keys, and returns whose order is in neither the fact table nor ``other_lines``."""
    order_ids = reduce(
        DataFrame.union,
        (lines.select("order_id") for lines in (warehouse.fact, *other_lines)),
    )
    violations = {
        "transaction_location": find_orphan_keys(
            warehouse.fact, warehouse.locations, "location_id"
        ),
        "transaction_product": find_orphan_keys(
            warehouse.fact, warehouse.products, "product_id"
        ),
        "product_sub_category": find_orphan_keys(
            warehouse.products, warehouse.sub_categories, "sub_category_id"
        ),
        "sub_category_category": find_orphan_keys(
            warehouse.sub_categories, warehouse.categories, "category_id"
        ),
        "return_order": find_orphan_keys(returns, order_ids, "order_id"),
    }
    return union_audit_results(violations, ["key_value"])
