"""Storage jobs that read a folder of the standard tables and write their output to scratch space."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import measures
from orderloom.runtime import materialize, create_scratch_folder
from orderloom.sources.catalog import YearlyTable
from orderloom.sources.tables import read_table


def _year_summary(sales: DataFrame) -> DataFrame:
    return sales.groupBy("order_year").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum(measures.gross_revenue())
        .cast(measures.MONEY_TOTAL_TYPE)
        .alias("gross_revenue"),
    )


def published_years(
    spark: SparkSession, data_dir: str, reloaded_year: int = 2015
) -> DataFrame:
    """Publish the staged sales partitioned by order year, reload one year, and summarize each stored partition.

    The table is created in a temporary database, which is dropped afterwards to avoid cluttering a shared catalog.
    """
    sales = read_table(spark, data_dir, "staged_sales")
    database = f"orderloom_{uuid.uuid4().hex}"
    table = YearlyTable.create(
        spark, database, "sales", f"{create_scratch_folder(spark)}/{database}"
    )
    try:
        table.append(sales)
        table.replace_year(sales, reloaded_year)
        return materialize(_year_summary(table.read()))
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
