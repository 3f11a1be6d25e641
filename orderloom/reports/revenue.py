"""Revenue reports: overall, by period and by city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import format_month, order_month, is_ordered_in_years
from orderloom.functions.quotients import ratio, rounded_ratio
from orderloom.functions.text import format_money
from orderloom.reports.amounts import cents_total

REPORT_YEAR = 2015


def totals(amounts: DataFrame) -> DataFrame:
    """Aggregate gross revenue, net revenue and profit into a single row."""
    return amounts.agg(
        cents_total("gross").alias("total_gross_revenue"),
        F.sum("net").alias("total_net_revenue"),
        F.sum("profit").alias("total_profit"),
    )


def monthly_revenue(amounts: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Compute monthly gross revenue for ``year``. Months without order lines are omitted."""
    by_month = amounts.filter(is_ordered_in_years(year)).groupBy(
        order_month().alias("month")
    )
    revenue = by_month.agg(cents_total("gross").alias("gross_revenue"))
    return revenue.withColumn("month", format_month("month")).orderBy("month")


def net_by_category_and_year(amounts: DataFrame) -> DataFrame:
    """Compute net ``revenue`` per category and order year, including null grouping keys."""
    return amounts.groupBy("category", F.year("order_date").alias("year")).agg(
        F.sum("net").alias("revenue")
    )


def yearly_revenue(amounts: DataFrame) -> DataFrame:
    """Compute net revenue per category and year, as both a number and a formatted string."""
    yearly_totals = net_by_category_and_year(amounts.filter("category IS NOT NULL"))
    return yearly_totals.withColumn("revenue_text", format_money("revenue")).orderBy(
        "category", "year"
    )


def yearly_growth(amounts: DataFrame) -> DataFrame:
    """Compute net revenue per category and year, with percentage growth over the previous calendar year."""
    yearly_totals = net_by_category_and_year(
        amounts.filter("category IS NOT NULL AND order_date IS NOT NULL")
    )
    prior_year_window = (
        Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    )
    with_prior = yearly_totals.withColumn(
        "prior_revenue", F.max("revenue").over(prior_year_window)
    )
    return with_prior.withColumn(
        "growth_pct", ratio(F.expr("revenue - prior_revenue"), "prior_revenue") * 100
    )


def revenue_per_order(lines: DataFrame, group_col: str) -> DataFrame:
    """Aggregate line amounts into ``gross`` revenue, distinct ``orders`` and ``revenue_per_order`` per group."""
    group_totals = lines.groupBy(group_col).agg(
        F.sum("gross").alias("gross"), F.count_distinct("order_id").alias("orders")
    )
    return group_totals.withColumn("revenue_per_order", ratio("gross", "orders"))


def top_cities(lines: DataFrame, count: int = 1) -> DataFrame:
    """Return the top city names by gross revenue per order, with both numeric and formatted values."""
    cities = revenue_per_order(lines.filter("city IS NOT NULL"), "city")
    top_rows = cities.orderBy(F.desc("revenue_per_order"), "city").limit(count)
    formatted_revenue = format_money(rounded_ratio("gross", "orders"))
    return top_rows.select(
        "city", "revenue_per_order", formatted_revenue.alias("revenue_per_order_text")
    )
