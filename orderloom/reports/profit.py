"""Profit, loss and margin reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.quotients import ratio
from orderloom.functions.text import format_money


def best_margins(
    amounts: DataFrame, profit_column: str, revenue_column: str, count: int = 1
) -> DataFrame:
    """Return the top sub-categories by margin, computed as ``sum(profit_column) / sum(revenue_column)``."""
    margins = amounts.groupBy("sub_category").agg(
        ratio(F.sum(profit_column), F.sum(revenue_column)).alias("profit_margin")
    )
    return margins.orderBy(F.desc("profit_margin"), "sub_category").limit(count)


def top_unit_margins(amounts: DataFrame, count: int = 1) -> DataFrame:
    """Return the top sub-categories by margin after discount, manufacturing and shipping, unweighted by quantity."""
    return best_margins(
        amounts.filter("sub_category IS NOT NULL"), "unit_profit", "unit_net", count
    )


def profit_by(amounts: DataFrame, group_by: str) -> DataFrame:
    """Return the ``total_profit`` of each group."""
    return amounts.groupBy(group_by).agg(F.sum("profit").alias("total_profit"))


def loss_products(amounts: DataFrame) -> DataFrame:
    """Return the product IDs with negative total profit."""
    return profit_by(amounts.filter("product_id IS NOT NULL"), "product_id").filter(
        "total_profit < 0"
    )


def best_ship_modes(amounts: DataFrame, count: int = 1) -> DataFrame:
    """Return the most profitable ship modes, with total profit as a number and a formatted string."""
    top_ship_modes = (
        profit_by(amounts, "ship_mode")
        .orderBy(F.desc("total_profit"), "ship_mode")
        .limit(count)
    )
    return top_ship_modes.withColumn("total_profit_text", format_money("total_profit"))


def segment_profit(amounts: DataFrame) -> DataFrame:
    """Return the mean profit per line for each customer segment."""
    return amounts.groupBy("customer_segment").agg(
        ratio(F.sum("profit"), F.sum("profit_lines")).alias("avg_profit")
    )
