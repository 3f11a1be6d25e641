"""Monetary measures of an order line.

All measures are exact decimals and are null if any input is null: a missing discount is treated as unknown, not zero.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

DiscountUnit = Literal["percent", "fraction"]

# Data type for totals in whole cents. Without a cast, sums of discounted amounts are decimal(38,6).
MONEY_TOTAL_TYPE = "decimal(38,2)"

_DISCOUNT_MULTIPLIER_SQL = {
    "percent": "(1 - discount_perc * 0.01)",
    "fraction": "(1 - discount_pct)",
}


def gross_revenue() -> Column:
    """Return revenue before discount."""
    return F.expr("quantity * unit_price")


def discount_weighted_units() -> Column:
    """Return the quantity weighted by the fraction of the price paid after discount."""
    return F.expr(f"quantity * {_DISCOUNT_MULTIPLIER_SQL['percent']}")


def net_unit_price() -> Column:
    """Return the unit price after discount."""
    return F.expr(f"unit_price * {_DISCOUNT_MULTIPLIER_SQL['percent']}")


def net_revenue() -> Column:
    """Return revenue after discount."""
    return F.col("quantity") * net_unit_price()


def line_shipping_cost() -> Column:
    """Return the line's total shipping cost."""
    return F.expr("quantity * unit_shipping_cost")


def unit_profit(discount_unit: DiscountUnit = "percent") -> Column:
    """Return the profit per unit after discount, manufacturing cost and shipping cost."""
    return F.expr(
        f"unit_price * {_DISCOUNT_MULTIPLIER_SQL[discount_unit]} - (unit_manufacturing_cost + unit_shipping_cost)"
    )


def profit(discount_unit: DiscountUnit = "percent") -> Column:
    """Return the line's profit, with the discount from ``discount_perc`` (percent) or ``discount_pct`` (fraction)."""
    return F.col("quantity") * unit_profit(discount_unit)
