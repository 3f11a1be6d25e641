"""Predict order returns with a logistic regression trained on historical orders and applied to later ones."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import measures
from orderloom.reports.returns import filter_confirmed_returns, with_return_flag
from orderloom.reports.revenue import REPORT_YEAR
from orderloom.runtime import materialize
from orderloom.sources.namespace import Draft, Namespace, Snapshot

MODEL = "return_risk_model"
SCORES = "return_risk_scores"
METRICS = "return_risk_metrics"

# Taken from the order line with the highest gross revenue.
CATEGORICAL_FEATURES = ("category", "customer_segment", "continent", "ship_mode")

# Aggregates over the order's lines, clipped so that data errors do not distort the fit.
NUMERIC_FEATURES = {
    "discount": "least(greatest(avg(double(discount_perc)), 0), 100)",
    "days_to_ship": "least(greatest(avg(datediff(ship_date, order_date)), 0), 30)",
    "log_value": "log1p(greatest(sum(gross), 0))",
    "log_price": "log1p(greatest(max(unit_price), 0))",
    "log_lines": "ln(count(*))",
}

# Feature hashing needs no vocabulary of categorical values and keeps the model size independent of the data.
FEATURE_COUNT = 2**13


def build_order_features(lines: DataFrame) -> DataFrame:
    """Build one row of features per order, excluding orders without an id or date."""
    categorical_sql = ", ".join(CATEGORICAL_FEATURES)
    orders = (
        lines.filter("order_id IS NOT NULL")
        .withColumn("gross", measures.gross_revenue())
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.expr(f"max(struct(gross, {categorical_sql})) AS main_line"),
            *(
                F.expr(expression).alias(name)
                for name, expression in NUMERIC_FEATURES.items()
            ),
        )
    )
    categorical_columns = [f"main_line.{feature}" for feature in CATEGORICAL_FEATURES]
    return orders.filter("order_date IS NOT NULL").select(
        "order_id", "order_date", *categorical_columns, *NUMERIC_FEATURES
    )


def _hash_features(orders: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=FEATURE_COUNT,
    )
    return hasher.transform(orders)


def train(orders: DataFrame) -> LogisticRegressionModel:
    """Fit the model on order features, using ``is_returned`` as the label.

    One dummy row per class is added as a prior, so training also succeeds on data with no returns or no orders.
    """
    labelled = orders.select(
        *CATEGORICAL_FEATURES,
        *NUMERIC_FEATURES,
        F.col("is_returned").cast("double").alias("label"),
    )
    dummy_rows = orders.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS label", *(f"0D AS {name}" for name in NUMERIC_FEATURES)
    )
    training_data = _hash_features(
        labelled.unionByName(dummy_rows, allowMissingColumns=True)
    )
    return LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_data)


def load_model(snapshot: Snapshot) -> LogisticRegressionModel:
    """Load the latest model recorded in the snapshot."""
    return LogisticRegressionModel.load(snapshot.absolute(snapshot.marks[MODEL]))


def score(orders: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``return_probability`` to order features."""
    predictions = model.transform(_hash_features(orders))
    return predictions.select(
        *orders.columns, vector_to_array("probability")[1].alias("return_probability")
    )


def evaluate(scores: DataFrame) -> DataFrame:
    """Return a single row of evaluation metrics. ROC AUC is null unless both classes are present."""
    labelled = scores.withColumn("label", F.col("is_returned").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="return_probability").evaluate(
        labelled
    )
    return labelled.agg(
        F.count("*").alias("orders"),
        F.avg("label").alias("returned_share"),
        F.avg("return_probability").alias("mean_probability"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )


def _write_return_risk(
    draft: Draft, lines: DataFrame, returns: DataFrame, first_scored_year: int
) -> None:
    orders = materialize(
        with_return_flag(build_order_features(lines), filter_confirmed_returns(returns))
    )
    is_training_order = F.year("order_date") < first_scored_year

    model_folder = draft.new_folder(MODEL)
    train(orders.filter(is_training_order)).save(model_folder)
    draft.marks[MODEL] = draft.relative(model_folder)
    scores = score(orders.filter(~is_training_order), load_model(draft))
    stored_scores = draft.replace(
        SCORES, scores.select("order_id", "is_returned", "return_probability")
    )
    draft.replace(METRICS, evaluate(stored_scores))


def publish_return_risk(
    lines: DataFrame,
    returns: DataFrame,
    target: str,
    first_scored_year: int = REPORT_YEAR,
) -> Namespace:
    """Train on orders before ``first_scored_year``, score the rest, and publish the model, scores and metrics."""
    return Namespace(lines.sparkSession, target).publish(
        _write_return_risk, lines, returns, first_scored_year
    )
