"""Sales volume reports by product and discount level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.quotients import rounded_ratio


def best_sellers(amounts: DataFrame, group_col: str, count: int = 5) -> DataFrame:
    """Return the top groups by ``total_quantity``."""
    group_totals = amounts.groupBy(group_col).agg(
        F.sum("quantity").alias("total_quantity")
    )
    return group_totals.orderBy(F.desc("total_quantity"), group_col).limit(count)


def top_products(amounts: DataFrame, count: int = 5) -> DataFrame:
    """Return the top product IDs by units sold."""
    return best_sellers(amounts.filter("product_id IS NOT NULL"), "product_id", count)


def discount_volume(lines: DataFrame, levels: int = 25) -> DataFrame:
    """Compute the unweighted average price and total units sold at each of the lowest discount levels."""
    by_level = lines.groupBy("discount_perc").agg(
        rounded_ratio(F.sum("unit_price"), F.count("unit_price"))
        .cast("decimal(10,2)")
        .alias("avg_unit_price"),
        F.sum("quantity").alias("order_volume"),
    )
    return by_level.orderBy("discount_perc").limit(levels)


def volume_at_every_discount(lines: DataFrame) -> DataFrame:
    """Compute total units sold at each discount level."""
    by_level = lines.groupBy(F.col("discount_perc").alias("discount"))
    return by_level.agg(F.sum("quantity").alias("total_order_volume")).orderBy(
        "discount"
    )


def _correlation_with_discount(count_expr: str, sum_sq_expr: str) -> Column:
    """Compute Pearson's r from statistics pre-aggregated by discount level.

    Each level has ``count_expr`` observations, with sum ``units`` and sum of squares ``sum_sq_expr``.
    The sums are exact integers, so a constant variable has exactly zero variance and the result is null.
    """
    n = f"sum({count_expr})"
    sum_x = f"sum({count_expr} * level)"
    sum_xx = f"sum({count_expr} * level * level)"
    covariance = f"double({n} * sum(level * units) - {sum_x} * sum(units))"
    variance_product = f"double({n} * {sum_xx} - {sum_x} * {sum_x}) * double({n} * sum({sum_sq_expr}) - sum(units) * sum(units))"
    return F.expr(f"try_divide({covariance}, sqrt({variance_product}))")


def discount_correlation(lines: DataFrame) -> DataFrame:
    """Correlate discount with units sold, across order lines and across discount levels.

    The result has one row per category, plus a grand total row with a null category.
    """
    valid_lines = lines.filter("discount_perc IS NOT NULL AND quantity IS NOT NULL")
    line_counts = valid_lines.groupBy("category", "discount_perc", "quantity").agg(
        F.count("*").alias("lines")
    )
    rollup_rows = line_counts.selectExpr(
        "explode(array_distinct(array(category, NULL))) AS category",
        "CAST(discount_perc * 100 AS decimal(5,0)) AS level",
        "CAST(quantity AS decimal(10,0)) AS quantity",
        "lines",
    )
    # Add a zero-count placeholder so the grand total row is present even for empty input.
    rollup_rows = rollup_rows.unionByName(
        lines.sparkSession.range(1).selectExpr("0L AS lines"), allowMissingColumns=True
    )
    level_stats = rollup_rows.groupBy("category", "level").agg(
        F.sum("lines").alias("lines"),
        F.expr("sum(lines * quantity) AS units"),
        F.expr("sum(lines * quantity * quantity) AS squares"),
    )
    return level_stats.groupBy("category").agg(
        F.sum("lines").alias("line_count"),
        F.count("level").alias("level_count"),
        _correlation_with_discount("lines", "squares").alias("line_correlation"),
        _correlation_with_discount("int(lines > 0)", "units * units").alias(
            "level_correlation"
        ),
    )
