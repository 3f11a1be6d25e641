"""Additive measures, the common input to most reports.

An amounts DataFrame has grouping columns and a subset of ``MEASURES``. The measures are only ever summed, so a report
gives the same result at line grain as at any coarser grain that retains its grouping columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import measures
from orderloom.functions.nulls import all_not_null

# profit_lines counts lines with a non-null profit; markup is gross revenue minus manufacturing cost.
MEASURES = (
    "quantity",
    "gross",
    "net",
    "shipping",
    "profit",
    "profit_lines",
    "unit_net",
    "unit_profit",
    "markup",
)


def line_amounts(lines: DataFrame) -> DataFrame:
    """Add measure columns computed from each line's own price and costs."""
    return lines.withColumns(
        {
            "gross": measures.gross_revenue(),
            "net": measures.net_revenue(),
            "shipping": measures.line_shipping_cost(),
            "profit": measures.profit(),
            "unit_net": measures.net_unit_price(),
            "unit_profit": measures.unit_profit(),
        }
    ).withColumn("profit_lines", F.expr("int(profit IS NOT NULL)"))


def product_amounts(
    fact: DataFrame, products: DataFrame, *group_by: Column | str
) -> DataFrame:
    """Aggregate measures by product and ``group_by``, using the price and cost from the product dimension.

    Price and cost factor out of every sum, so the fact table is pre-aggregated and the join processes only one row
    per product and group. Lines with no matching product are dropped.
    """
    has_profit_inputs = all_not_null("quantity", "discount_perc", "unit_shipping_cost")
    product_totals = fact.groupBy("product_id", *group_by).agg(
        F.sum("quantity").alias("quantity"),
        F.sum(measures.discount_weighted_units()).alias("paid_units"),
        F.count_if(has_profit_inputs).alias("costed_lines"),
        F.sum(F.when(has_profit_inputs, F.col("quantity"))).alias("costed_units"),
        F.sum(F.when(has_profit_inputs, measures.discount_weighted_units())).alias(
            "costed_paid_units"
        ),
        F.sum(F.when(has_profit_inputs, measures.line_shipping_cost())).alias(
            "costed_shipping"
        ),
    )
    return product_totals.join(products, "product_id").selectExpr(
        "*",
        "quantity * unit_price AS gross",
        "paid_units * unit_price AS net",
        "quantity * (unit_price - unit_manufacturing_cost) AS markup",
        "costed_paid_units * unit_price - costed_units * unit_manufacturing_cost - costed_shipping AS profit",
        "if(profit IS NULL, 0, costed_lines) AS profit_lines",
    )


def roll_up(amounts: DataFrame, *group_by: Column | str) -> DataFrame:
    """Aggregate the measures to a coarser grain for reuse across reports."""
    return amounts.groupBy(*group_by).agg(
        *(F.sum(name).alias(name) for name in MEASURES if name in amounts.columns)
    )


def cents_total(measure: str) -> Column:
    """Sum a measure and cast it to cent precision, so the result has the same type at every grain."""
    return F.expr(f"CAST(sum({measure}) AS {measures.MONEY_TOTAL_TYPE})")
