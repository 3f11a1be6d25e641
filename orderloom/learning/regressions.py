"""Per-group least-squares regressions, solved in closed form from moments computed in a single aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.nulls import all_not_null
from orderloom.operators.joins import lookup_join
from orderloom.sources.namespace import publish_table

SHIPPING_MODEL = "shipping_cost_model"

# Variance fractions below this are floating-point noise, indicating collinear predictors or a perfect fit.
NUMERICAL_TOLERANCE = 1e-12


def fit_discount_response(lines: DataFrame) -> DataFrame:
    """Fit ``quantity = intercept + discount_effect * discount + price_effect * price`` for each category.

    The coefficients and RMSE are null when there is no unique solution.
    """
    observations = lines.filter(
        all_not_null("category", "quantity", "discount_perc", "unit_price")
    ).selectExpr(
        "category",
        "double(quantity) AS q",
        "double(discount_perc) AS d",
        "double(unit_price) AS p",
    )
    # Two-letter columns hold covariances, e.g. dq is the covariance of discount and quantity.
    moments = observations.groupBy("category").agg(
        F.count("*").alias("line_count"),
        F.expr("min(d) < max(d) AND min(p) < max(p) AS both_vary"),
        *(F.avg(x).alias(f"mean_{x}") for x in "qdp"),
        *(
            F.covar_pop(x, y).alias(x + y)
            for x, y in ("dd", "dp", "pp", "dq", "pq", "qq")
        ),
    )
    has_unique_solution = (
        f"both_vary AND dd * pp - dp * dp > {NUMERICAL_TOLERANCE} * dd * pp"
    )
    coefficients = moments.selectExpr(
        "*",
        f"if({has_unique_solution}, dd * pp - dp * dp, NULL) AS determinant",
        "(pp * dq - dp * pq) / determinant AS discount_effect",
        "(dd * pq - dp * dq) / determinant AS price_effect",
        "qq - discount_effect * dq - price_effect * pq AS unexplained",
    )
    return coefficients.selectExpr(
        "category",
        "line_count",
        "mean_q - discount_effect * mean_d - price_effect * mean_p AS intercept",
        "discount_effect",
        "price_effect",
        f"sqrt(if(unexplained <= {NUMERICAL_TOLERANCE} * qq, 0, unexplained)) AS rmse",
    )


def _filter_valid_shipping_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(
        "ship_mode IS NOT NULL AND unit_price > 0 AND unit_shipping_cost > 0"
    )


def fit_shipping_cost_model(lines: DataFrame) -> DataFrame:
    """Fit ``ln(unit shipping cost) = intercept + slope * ln(price)`` per ship mode with multiple distinct prices."""
    log_cost = F.ln("unit_shipping_cost")
    log_price = F.ln("unit_price")
    coefficients = (
        _filter_valid_shipping_lines(lines)
        .groupBy("ship_mode")
        .agg(
            F.count("*").alias("line_count"),
            F.regr_intercept(log_cost, log_price).alias("intercept"),
            F.regr_slope(log_cost, log_price).alias("slope"),
            F.expr("min(unit_price) < max(unit_price) AS price_varies"),
        )
    )
    return coefficients.filter("price_varies").drop("price_varies")


def publish_shipping_cost_model(lines: DataFrame, target: str) -> DataFrame:
    """Fit the shipping cost model and publish its coefficients."""
    return publish_table(fit_shipping_cost_model(lines), target, SHIPPING_MODEL)


def find_shipping_cost_outliers(
    lines: DataFrame, model: DataFrame, factor: float = 3
) -> DataFrame:
    """Return lines whose unit shipping cost exceeds ``factor`` times the prediction for their price and ship mode."""
    lines_with_coefficients = lookup_join(
        _filter_valid_shipping_lines(lines), model, "ship_mode"
    )
    expected_cost = F.expr("exp(intercept + slope * ln(unit_price)) AS expected_cost")
    scored = lines_with_coefficients.select(
        "row_id",
        "order_id",
        "ship_mode",
        "unit_price",
        "unit_shipping_cost",
        expected_cost,
    )
    return scored.filter(F.col("unit_shipping_cost") > F.col("expected_cost") * factor)
