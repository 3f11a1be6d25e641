"""Plausibility checks for lines and orders that pass type validation but are likely to be incorrect.

Reports use such values as is. These audits show how much they contribute to the results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import measures

PLAUSIBILITY_CHECKS = {
    "quantity is not positive": "quantity <= 0",
    "price is not positive": "unit_price <= 0",
    "a cost is negative": "unit_manufacturing_cost < 0 OR unit_shipping_cost < 0",
    "discount is outside 0 to 100": "discount_perc NOT BETWEEN 0 AND 100",
    "shipped before it was ordered": "ship_date < order_date",
    "order date is a placeholder": "order_date <= DATE '1970-01-01'",
}

# Order-level attributes that are denormalized onto every line.
ORDER_ATTRIBUTES = ("order_date", "ship_mode", "customer_segment", "city", "continent")


def suspect_lines(sales: DataFrame) -> DataFrame:
    """Return the count and gross revenue of the lines that fail each check. A line can fail several checks."""
    totals_sql = ", ".join(
        f"('{check_name}', count_if({condition}), sum(gross) FILTER (WHERE {condition}))"
        for check_name, condition in PLAUSIBILITY_CHECKS.items()
    )
    findings = sales.withColumn("gross", measures.gross_revenue()).agg(
        F.expr(f"array({totals_sql}) AS findings")
    )
    check_totals = findings.selectExpr(
        "inline(findings) AS (finding, line_count, gross_revenue)"
    )
    return check_totals.withColumn(
        "gross_revenue", F.col("gross_revenue").cast(measures.MONEY_TOTAL_TYPE)
    )


def inconsistent_orders(sales: DataFrame) -> DataFrame:
    """Find orders whose lines have conflicting values for an attribute, with its min and max as strings.

    These orders are counted in more than one group of a report, so its order counts add up to more than the total.
    """
    ranges_sql = ", ".join(
        f"('{name}', string(min({name})), string(max({name})))"
        for name in ORDER_ATTRIBUTES
    )
    orders = (
        sales.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.expr(f"array({ranges_sql}) AS ranges"))
    )
    attribute_ranges = orders.selectExpr(
        "order_id", "inline(ranges) AS (attribute, least_value, greatest_value)"
    )
    return attribute_ranges.filter("least_value != greatest_value")
