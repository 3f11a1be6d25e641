"""Named queries that run the models on a folder of the standard tables. Artifacts are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.learning import forecast, regressions, return_risk, value_segments
from orderloom.runtime import materialize, create_scratch_folder
from orderloom.sources.tables import read_table


def return_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the return probability of each order from the report year onward, training on earlier orders."""
    sales = read_table(spark, data_dir, "staged_sales")
    returns = read_table(spark, data_dir, "order_returns")
    return return_risk.publish_return_risk(
        sales, returns, create_scratch_folder(spark)
    ).read(return_risk.SCORES)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's additional units sold per percentage point of discount, controlling for price."""
    return regressions.fit_discount_response(
        read_table(spark, data_dir, "staged_sales")
    )


def shipping_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lines whose shipping cost is abnormally high for their price and ship mode."""
    sales = read_table(spark, data_dir, "staged_sales")
    model = regressions.publish_shipping_cost_model(sales, create_scratch_folder(spark))
    return regressions.find_shipping_cost_outliers(sales, model)


def learned_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each positive-value order Low, Medium or High, using thresholds fitted on all such orders."""
    orders = materialize(
        value_segments.order_values(read_table(spark, data_dir, "staged_sales"))
    )
    model = value_segments.publish_value_segments(orders, create_scratch_folder(spark))
    return value_segments.assign_segments(orders, model)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's forecast and actual monthly gross revenue for the report year."""
    return forecast.forecast_monthly_revenue(
        read_table(spark, data_dir, "staged_sales")
    )
