"""Monthly revenue forecast per category: an annual total with constant growth, distributed by a seasonal profile."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import measures
from orderloom.functions.dates import is_ordered_in_years
from orderloom.reports.revenue import REPORT_YEAR
from orderloom.runtime import materialize

# A short history can produce extreme growth estimates, so the annual growth factor is clipped to these bounds.
MIN_GROWTH, MAX_GROWTH = 0.5, 2.0

# Line count at which a category's own seasonal profile has the same weight as the profile pooled over all categories.
CREDIBILITY_LINE_COUNT = 50_000


def _forecast_yearly_revenue(history: DataFrame, year: int) -> DataFrame:
    """Return each category's ``expected_total`` for ``year``, with its historical ``past_total`` and ``past_lines``."""
    yearly_totals = history.groupBy("category", "year").agg(
        F.sum("amount").alias("total"), F.sum("lines").alias("lines")
    )
    trends = yearly_totals.groupBy("category").agg(
        F.sum("total").alias("past_total"),
        F.sum("lines").alias("past_lines"),
        F.min("year").alias("first_year"),
        F.expr("exp(coalesce(regr_slope(ln(total), year), 0)) AS trend"),
    )
    # Revenue in each year since the first sale is modeled as growth ** -age times the forecast year's revenue.
    growth = f"least(greatest(trend, {MIN_GROWTH}), {MAX_GROWTH})"
    past_weight = f"aggregate(sequence(1, {year} - first_year), 0D, (weight, age) -> weight + power({growth}, -age))"
    return trends.selectExpr(
        "category",
        "past_total",
        "past_lines",
        f"past_total / {past_weight} AS expected_total",
    )


def forecast_monthly_revenue(
    lines: DataFrame, year: int = REPORT_YEAR, history_years: int = 3
) -> DataFrame:
    """Forecast each category's monthly gross revenue in ``year`` from prior years, and return it with the actuals."""
    monthly_revenue = materialize(
        lines.filter(
            is_ordered_in_years(year - history_years, year) & F.isnotnull("category")
        )
        .groupBy(
            "category",
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
        )
        .agg(
            F.sum(measures.gross_revenue()).alias("revenue"),
            F.count("*").alias("lines"),
        )
    )
    history = monthly_revenue.filter(F.col("year") < year).withColumn(
        "amount", F.expr("greatest(double(revenue), 0)")
    )
    seasonal_totals = history.groupBy("category", "month").agg(
        F.sum("amount").alias("month_total")
    )
    actuals = monthly_revenue.filter(F.col("year") == year).select(
        "category", "month", "revenue"
    )

    category_months = (
        _forecast_yearly_revenue(history, year)
        .withColumn("month", F.expr("explode(sequence(1, 12))"))
        .join(seasonal_totals, ["category", "month"], "left")
        .join(actuals, ["category", "month"], "left")
        .withColumn(
            "own_share",
            F.expr(
                "coalesce(try_divide(coalesce(month_total, 0), past_total), 1 / 12)"
            ),
        )
    )
    month_window = Window.partitionBy("month")
    pooled_share = F.sum(F.expr("own_share * past_lines")).over(month_window) / F.sum(
        "past_lines"
    ).over(month_window)
    blended_share = F.expr(
        f"(own_share * past_lines + common_share * {CREDIBILITY_LINE_COUNT}) / (past_lines + {CREDIBILITY_LINE_COUNT})"
    )
    return category_months.withColumn("common_share", pooled_share).select(
        "category",
        F.format_string(f"{year:04d}-%02d", "month").alias("month"),
        F.coalesce("revenue", F.lit(0))
        .cast(measures.MONEY_TOTAL_TYPE)
        .alias("actual_revenue"),
        (F.col("expected_total") * blended_share).alias("forecast_revenue"),
    )
