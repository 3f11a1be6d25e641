"""Run the streaming jobs over a folder of the standard tables until all available data is processed.

Output is written to scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.modeling.normalized import DIMENSIONS, PRODUCT
from orderloom.runtime import create_scratch_folder
from orderloom.sources.tables import copy_tables, read_table
from orderloom.streaming import checks, loads, returns, revenue
from orderloom.streaming.runner import stream_table


def streamed_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross and net revenue per month, after applying all corrections in the feed."""
    job = revenue.monthly_revenue_job(
        stream_table(spark, data_dir, "sales_feed"), create_scratch_folder(spark)
    )
    return revenue.current_months(job.catch_up())


def streamed_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's net value and segment, after applying all corrections in the feed."""
    job = revenue.order_values_job(
        stream_table(spark, data_dir, "sales_feed"), create_scratch_folder(spark)
    )
    return revenue.current_orders(job.catch_up())


def streamed_category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate per category, after processing all returns."""
    returns_stream = stream_table(spark, data_dir, "order_returns")
    sales = read_table(spark, data_dir, "staged_sales")
    return (
        returns.category_returns_job(
            returns_stream, sales, create_scratch_folder(spark)
        )
        .catch_up()
        .read(returns.RETURN_RATES)
    )


def streamed_feed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of all feed messages and of those with a null or unknown product ID."""
    feed = stream_table(spark, data_dir, "sales_feed")
    products = read_table(spark, data_dir, PRODUCT)
    return (
        checks.feed_checks_job(feed, products, create_scratch_folder(spark))
        .catch_up()
        .read(checks.FEED_CHECKS)
    )


def streamed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, after streaming the feed into a shallow clone of the warehouse dimensions."""
    clone = copy_tables(spark, data_dir, DIMENSIONS, create_scratch_folder(spark))
    job = loads.dimension_refresh_job(
        stream_table(spark, data_dir, "sales_feed"), clone.root
    )
    return loads.current_products(job.catch_up())
