"""Order reports. An order is the set of lines that share an ``order_id``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.quotients import percent, ratio, rounded_percent
from orderloom.functions.text import equals_ignore_case, format_percent, strip_newlines
from orderloom.reports.amounts import cents_total
from orderloom.reports.returns import filter_confirmed_returns, with_return_flag
from orderloom.sources.namespace import publish_table

ORDER_SUMMARY = "order_summary"
SEGMENTS = ("Low", "Medium", "High")


@dataclass(frozen=True)
class ValueBands:
    """The order value bounds of the Medium segment, and whether the upper bound is inclusive."""

    lower: int = 100
    upper: int = 500
    upper_is_medium: bool = False

    def label(self, value_column: str) -> Column:
        """Map ``value_column`` to its segment label. Nulls fall through to High."""
        low, medium, high = SEGMENTS
        is_medium = (
            F.col(value_column) <= self.upper
            if self.upper_is_medium
            else F.col(value_column) < self.upper
        )
        return (
            F.when(F.col(value_column) < self.lower, low)
            .when(is_medium, medium)
            .otherwise(high)
        )


NET_BANDS = ValueBands()
GROSS_BANDS = ValueBands(upper_is_medium=True)


def orders_by_segment(lines: DataFrame) -> DataFrame:
    """Count distinct orders per customer segment."""
    return lines.groupBy("customer_segment").agg(
        F.count_distinct("order_id").alias("total_orders")
    )


def high_priority_share(lines: DataFrame) -> DataFrame:
    """Return the percentage of lines (not orders) whose cleaned priority is high, as a number and a formatted string."""
    priority_counts = lines.groupBy("order_priority").count()
    high_priority_count = F.when(
        equals_ignore_case(strip_newlines("order_priority"), "high"), F.col("count")
    ).otherwise(0)
    share = priority_counts.agg(
        rounded_percent(F.sum(high_priority_count), F.sum("count")).alias(
            "high_priority_pct"
        )
    )
    return share.withColumn(
        "high_priority_text", format_percent(F.col("high_priority_pct"))
    )


def _is_multi_product() -> Column:
    """Build an aggregate expression that checks whether a group has more than one distinct product.

    Comparing min and max avoids the second shuffle of a distinct count. IDs are hashed to 64 bits first because
    min and max on strings would require sorting all lines.
    """
    product_hash = F.when(F.isnotnull("product_id"), F.xxhash64("product_id"))
    return (F.min(product_hash) < F.max(product_hash)).alias("is_multi_product")


def order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line amounts to ``net``, ``shipping`` and ``is_multi_product`` per order. Null IDs form one order."""
    sum_exprs = F.sum("net").alias("net"), cents_total("shipping").alias("shipping")
    return lines.groupBy("order_id").agg(*sum_exprs, _is_multi_product())


def multi_product_share(orders: DataFrame) -> DataFrame:
    """Return the percentage of ``order_totals`` with multiple distinct products, as a number and a formatted string."""
    share = orders.agg(
        rounded_percent(F.count_if("is_multi_product"), F.count("*")).alias(
            "multi_product_order_pct"
        )
    )
    return share.withColumn(
        "multi_product_text", format_percent(F.col("multi_product_order_pct"))
    )


def unrounded_multi_product_share(lines: DataFrame) -> DataFrame:
    """Return the number of orders with multiple distinct products as a percentage of orders with a non-null ID."""
    orders = lines.groupBy("order_id").agg(_is_multi_product())
    return orders.agg(
        percent(F.count_if("is_multi_product"), F.count("order_id")).alias(
            "multi_product_percent"
        )
    )


def shipping_outliers(
    orders: DataFrame, lines: DataFrame, deviations: float = 2
) -> DataFrame:
    """The ``order_totals`` whose shipping is more than some population deviations above the mean of a line's.

    The threshold is rounded far below a cent, so that floating-point noise cannot lift an order that lies
    exactly on it.
    """
    upper_bound = (
        ratio(F.sum("shipping"), F.count("shipping"))
        + F.stddev_pop("shipping") * deviations
    )
    threshold = lines.agg(upper_bound.cast("decimal(30,8)")).scalar()
    return orders.filter(F.col("shipping") > threshold).selectExpr(
        "order_id", "shipping AS total_shipping_cost"
    )


def costly_shipping_lines(lines: DataFrame, factor: int = 3) -> DataFrame:
    """Return lines whose unit shipping cost exceeds ``factor`` times the mean, cross-multiplying to compare exactly."""
    cost = F.col("unit_shipping_cost")
    cost_stats = lines.agg(
        F.struct(F.count(cost).alias("lines"), F.sum(cost).alias("total"))
    ).scalar()
    return lines.filter(
        cost * cost_stats["lines"] > cost_stats["total"] * factor
    ).select("order_id", "quantity", cost)


def order_segments(orders: DataFrame, bands: ValueBands = NET_BANDS) -> DataFrame:
    """Assign each row of ``order_totals`` a value segment based on its net value."""
    return orders.select("order_id", bands.label("net").alias("value_segment"))


def segment_shares(orders: DataFrame, bands: ValueBands = NET_BANDS) -> DataFrame:
    """Count ``order_totals`` per value segment, Low to High, also as a percentage of orders with a non-null ID."""
    segment_counts_sql = ", ".join(
        f"struct('{name}' AS name, count_if(value_segment = '{name}') AS size)"
        for name in SEGMENTS
    )
    return (
        order_segments(orders, bands)
        .selectExpr(
            "count(order_id) AS identified", f"array({segment_counts_sql}) AS segments"
        )
        .selectExpr("identified", "inline(segments) AS (value_segment, order_count)")
        .filter("order_count > 0")
        .withColumn(
            "percentage_of_orders", rounded_percent("order_count", "identified")
        )
        .drop("identified")
    )


def order_summary(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Aggregate line amounts to one row per non-null order ID, with counts, value segment and confirmed return flag."""
    orders = (
        lines.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.count("*").alias("line_count"),
            F.count_distinct("product_id").alias("product_count"),
            cents_total("gross").alias("gross_revenue"),
            F.sum("net").alias("net_revenue"),
            cents_total("shipping").alias("shipping_cost"),
            F.sum("profit").alias("total_profit"),
        )
    )
    return with_return_flag(
        orders.withColumn("value_segment", NET_BANDS.label("net_revenue")),
        filter_confirmed_returns(returns),
    )


def publish_order_summary(
    lines: DataFrame, returns: DataFrame, target: str
) -> DataFrame:
    """Publish the ``order_summary`` table so order-level queries don't need to rescan the lines."""
    return publish_table(order_summary(lines, returns), target, ORDER_SUMMARY)
