"""Queries that run report packs on a folder of the standard tables. Output is written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.modeling.collated import match_returns
from orderloom.modeling.normalized import Warehouse
from orderloom.plans import end_to_end, report_packs
from orderloom.runtime import create_scratch_folder
from orderloom.sources.tables import read_table


def star_report_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all reports based on line-level prices, and return each published table's row count."""
    sales = read_table(spark, data_dir, "staged_sales")
    returns = read_table(spark, data_dir, "order_returns")
    return report_packs.publish_star_reports(
        sales, returns, create_scratch_folder(spark)
    )


def warehouse_report_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all normalized warehouse reports, and return each published table's row count."""
    returns = read_table(spark, data_dir, "order_returns")
    return report_packs.publish_normalized_reports(
        Warehouse.at(spark, data_dir), returns, create_scratch_folder(spark)
    )


def corrected_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, build the star schema, publish its reports, and return their row counts and control totals."""
    sales, feed, returns = (
        read_table(spark, data_dir, n)
        for n in ("staged_sales", "sales_feed", "order_returns")
    )
    namespace = end_to_end.run_correction_job(
        sales, feed, returns, create_scratch_folder(spark)
    )
    return report_packs.control_totals(
        namespace, report_packs.built_star_pack(namespace, returns)
    )


def collated_warehouse_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a case- and accent-insensitive warehouse and its reports, and return totals by continent and category."""
    sales = read_table(spark, data_dir, "staged_sales")
    returns = read_table(spark, data_dir, "order_returns")
    namespace = end_to_end.run_warehouse_job(
        sales, returns, create_scratch_folder(spark), ignore_case_and_accents=True
    )
    warehouse = Warehouse(namespace.read)
    return end_to_end.warehouse_overview(
        warehouse, match_returns(returns, warehouse.fact)
    )
