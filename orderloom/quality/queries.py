"""Data quality jobs for a directory of the standard tables. Any output is written to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.modeling.normalized import Warehouse
from orderloom.quality import audits, cleaning, plausibility, reconciliation
from orderloom.runtime import create_scratch_folder
from orderloom.sources.csv_records import SALES_LAYOUT
from orderloom.sources.tables import read_table

LOADED_TABLES = ("staged_sales", "raw_sales", "order_returns", "wh_transaction")


def row_and_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and per-column null counts of each loaded table."""
    return audits.row_and_null_counts(
        {name: read_table(spark, data_dir, name) for name in LOADED_TABLES}
    )


def staged_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that would violate a primary key or unique constraint."""
    return audits.staged_key_conflicts(read_table(spark, data_dir, "staged_sales"))


def warehouse_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the warehouse, and returns that reference unknown orders."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("order_returns", "staged_sales", "sales_feed")
    ]
    return audits.warehouse_orphans(Warehouse.at(spark, data_dir), *tables)


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per column, the values in the archived sales files that would fail type validation on load."""
    return audits.type_violations(
        read_table(spark, data_dir, "sales_csv").filter("line_no > 1"), SALES_LAYOUT
    )


def suspect_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of staged lines with implausible values."""
    return plausibility.suspect_lines(read_table(spark, data_dir, "staged_sales"))


def inconsistent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged orders whose lines have conflicting dates, ship modes, segments or locations."""
    return plausibility.inconsistent_orders(read_table(spark, data_dir, "staged_sales"))


def cleaned_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned copy of the staging table and return each line's priority before and after cleaning."""
    cleaned_sales = cleaning.publish_cleaned_sales(
        read_table(spark, data_dir, "staged_sales"), create_scratch_folder(spark)
    )
    priority_exprs = [
        "loaded_priority AS order_priority",
        "order_priority AS priority_clean",
    ]
    return cleaned_sales.selectExpr("row_id", "order_id", *priority_exprs)


def city_key_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales that a location dimension keyed by city name would drop."""
    return reconciliation.city_key_loss(read_table(spark, data_dir, "staged_sales"))


def star_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staged lines and revenue that the natural-key star schema would exclude, by reason."""
    return reconciliation.star_exclusions(read_table(spark, data_dir, "staged_sales"))


def price_model_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's revenue at line-level prices with its revenue at a single price."""
    return reconciliation.price_model_differences(
        read_table(spark, data_dir, "staged_sales")
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product IDs that are connected by shared product names."""
    return reconciliation.product_identity_groups(
        read_table(spark, data_dir, "staged_sales")
    )
