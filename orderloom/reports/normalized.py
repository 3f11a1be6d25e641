"""Report definitions for the normalized warehouse.

These intentionally differ from the line-price reports of the same name: products are grouped by name, only confirmed
returns count, and margins, priorities and value segments use different rules. ``amounts`` come from ``product_amounts``.
Reports that accept ``lines`` can reuse a single product join: pass the ``line_amounts`` of materialized ``sold_lines``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import measures
from orderloom.functions.quotients import rounded_percent
from orderloom.functions.text import equals_ignore_case, format_percent
from orderloom.modeling.normalized import Warehouse
from orderloom.operators.joins import lookup_join, materialize_for_join
from orderloom.reports import profit, revenue, volume
from orderloom.reports.amounts import cents_total, line_amounts, roll_up
from orderloom.reports.orders import GROSS_BANDS, ValueBands
from orderloom.reports.returns import (
    filter_confirmed_returns,
    order_counts,
    return_rates,
    with_return_flag,
)

# The bit each column sets in total_level (the grouping ID) when it is rolled up.
TOTAL_LEVELS = {"continent": 4, "category": 2, "year": 1}
GRAND_TOTAL = sum(TOTAL_LEVELS.values())


def sold_lines(warehouse: Warehouse) -> DataFrame:
    """Inner join fact lines to their product's sub-category, price and cost, keeping the columns reports need."""
    prices = warehouse.products.select(
        "product_id", "sub_category_id", "unit_price", "unit_manufacturing_cost"
    )
    lines = warehouse.fact.drop("transaction_id", "ship_date", "order_priority")
    return lookup_join(lines, prices, "product_id").drop("product_id")


def priced_lines(warehouse: Warehouse) -> DataFrame:
    """Compute amounts for each line with a matching product, for reports that need order-level detail."""
    prices = warehouse.products.select(
        "product_id", "unit_price", "unit_manufacturing_cost"
    )
    return line_amounts(lookup_join(warehouse.fact, prices, "product_id"))


def top_products(amounts: DataFrame, count: int = 5) -> DataFrame:
    """Return the top product names by units sold."""
    return volume.best_sellers(amounts, "product_name", count).toDF(
        "product_name", "total_sold"
    )


def top_markups(amounts: DataFrame, warehouse: Warehouse, count: int = 1) -> DataFrame:
    """Return the top sub-category names by margin over manufacturing cost, ignoring discount and shipping."""
    sub_category_amounts = roll_up(amounts, "sub_category_id").join(
        warehouse.sub_categories, "sub_category_id"
    )
    return profit.best_margins(sub_category_amounts, "markup", "gross", count)


def loss_products(amounts: DataFrame) -> DataFrame:
    """Return the product names with negative total profit, largest loss first."""
    return (
        profit.profit_by(amounts, "product_name")
        .filter("total_profit < 0")
        .orderBy("total_profit", "product_name")
    )


def best_ship_modes(amounts: DataFrame, count: int = 1) -> DataFrame:
    """Return the top ship modes by total profit."""
    return profit.best_ship_modes(amounts, count).selectExpr(
        "ship_mode", "total_profit AS profit"
    )


def yearly_revenue(amounts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute net revenue per year and category, resolving categories through the product hierarchy."""
    yearly_amounts = roll_up(
        amounts, "sub_category_id", F.trunc("order_date", "year").alias("order_date")
    )
    enriched_amounts = yearly_amounts.join(
        warehouse.sub_categories, "sub_category_id"
    ).join(warehouse.categories, "category_id")
    return revenue.net_by_category_and_year(enriched_amounts).orderBy(
        "category", "year"
    )


def continent_returns(warehouse: Warehouse, returns: DataFrame) -> DataFrame:
    """Compute confirmed return rates by continent, resolved through the location dimension."""
    enriched_lines = lookup_join(
        warehouse.fact,
        warehouse.locations.select("location_id", "continent"),
        "location_id",
    )
    return return_rates(
        enriched_lines,
        filter_confirmed_returns(returns),
        "continent",
        "return_rate_percentage",
    )


def category_returns(
    warehouse: Warehouse, returns: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Compute confirmed return rates by category, resolved through the product hierarchy."""
    if lines is None:
        enriched_lines = warehouse.with_product_values(warehouse.fact, ["category"])
    else:
        category_lookup = materialize_for_join(
            lookup_join(warehouse.sub_categories, warehouse.categories, "category_id"),
            warehouse.fact,
        )
        enriched_lines = lookup_join(lines, category_lookup, "sub_category_id")
    return return_rates(
        enriched_lines, filter_confirmed_returns(returns), "category", "return_rate"
    )


def high_priority_share(warehouse: Warehouse) -> DataFrame:
    """Return the percentage of high-priority lines as a formatted string.

    Spaces are trimmed before carriage returns are removed, so a value with a space before a carriage return won't match.
    """
    is_high = equals_ignore_case(
        F.replace(F.trim("order_priority"), F.lit("\r")), "high"
    ).cast("int")
    share = rounded_percent(F.sum(is_high * F.col("count")), F.sum("count"))
    return (
        warehouse.fact.groupBy("order_priority")
        .count()
        .agg(format_percent(share).alias("high_priority_percent"))
    )


def top_locations(
    warehouse: Warehouse, count: int = 1, lines: DataFrame | None = None
) -> DataFrame:
    """Return the top locations by gross revenue per order. Cities that share a name are ranked separately."""
    lines = priced_lines(warehouse) if lines is None else lines
    location_revenue = revenue.revenue_per_order(lines, "location_id").join(
        warehouse.locations, "location_id"
    )
    ranked_locations = location_revenue.orderBy(
        F.desc("revenue_per_order"), "location_id"
    ).limit(count)
    return ranked_locations.select(
        "location_id", "city", "state", "country", "revenue_per_order"
    )


def order_segments(
    warehouse: Warehouse,
    bands: ValueBands = GROSS_BANDS,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Return each order's gross value and value segment."""
    lines = priced_lines(warehouse) if lines is None else lines
    orders = lines.groupBy("order_id").agg(cents_total("gross").alias("order_value"))
    return orders.withColumn("value_segment", bands.label("order_value"))


def _with_duplicate_bitmask(order_cells: DataFrame) -> DataFrame:
    """Add a ``repeats`` bitmask marking the grouping sets in which another row already counts the same order.

    Every subset of the three grouping columns is a prefix of one of their rotations, so three sorts are enough to
    detect all duplicates by comparing adjacent rows.
    """
    columns = list(TOTAL_LEVELS)
    order_cells = order_cells.withColumn("repeats", F.lit(0))
    for offset in range(len(columns)):
        rotated_columns = columns[offset:] + columns[:offset]
        order_window = Window.partitionBy("order_id").orderBy(*rotated_columns)
        is_duplicate = F.row_number().over(order_window) > 1
        grouping_id = GRAND_TOTAL
        duplicate_mask = (
            F.col("repeats")
            if offset
            else F.shiftleft(is_duplicate.cast("int"), grouping_id)
        )
        for column in rotated_columns[:-1]:
            is_duplicate &= F.lag(column).over(order_window).eqNullSafe(F.col(column))
            grouping_id -= TOTAL_LEVELS[column]
            duplicate_mask += F.shiftleft(is_duplicate.cast("int"), grouping_id)
        order_cells = order_cells.withColumn("repeats", duplicate_mask)
    return order_cells


def sales_subtotals(warehouse: Warehouse, returns: DataFrame) -> DataFrame:
    """Aggregate orders, confirmed returns and net revenue by continent, category and year, with all subtotals.

    A ``cube`` with distinct counts would shuffle every line many times. Instead, lines are pre-aggregated to one row
    per order and cube cell, and only one of those rows counts the order in each subtotal. This makes the counts
    additive, so the eight grouping sets are expanded only after aggregating across orders.
    """
    lines = warehouse.described_lines(["continent"], ["category", "unit_price"])
    order_cells = lines.withColumn("year", F.year("order_date")).groupBy(
        "order_id", *TOTAL_LEVELS
    )
    order_cells = order_cells.agg(F.sum(measures.net_revenue()).alias("net"))

    flagged_cells = with_return_flag(
        _with_duplicate_bitmask(order_cells), filter_confirmed_returns(returns)
    )
    partial_totals = flagged_cells.groupBy(*TOTAL_LEVELS, "repeats").agg(
        *order_counts(), F.sum("net").alias("net")
    )
    expanded_totals = partial_totals.withColumn(
        "total_level", F.explode(F.sequence(F.lit(0), F.lit(GRAND_TOTAL)))
    )
    grouping_exprs = [
        F.expr(f"if(total_level & {bit} = 0, {column}, NULL) AS {column}")
        for column, bit in TOTAL_LEVELS.items()
    ]
    count_exprs = [
        F.expr(
            f"sum(if(getbit(repeats, total_level) = 0, {count_column}, 0)) AS {count_column}"
        )
        for count_column in ("total_orders", "returned_orders")
    ]
    return expanded_totals.groupBy("total_level", *grouping_exprs).agg(
        *count_exprs, F.sum("net").alias("net_revenue")
    )
