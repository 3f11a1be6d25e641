"""Type 2 slowly changing dimension (SCD) that preserves each product's price and cost history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import measures
from orderloom.functions.nulls import all_not_null
from orderloom.operators.joins import lookup_join
from orderloom.runtime import materialize, run_concurrently
from orderloom.sources.namespace import Draft, Namespace

VERSIONS = "price_versions"
LINES = "price_version_lines"

PRODUCT_DAY_KEY = ("product_id", "order_date")
PRICE_COLUMNS = ("unit_price", "unit_manufacturing_cost")


def _compute_daily_prices(lines: DataFrame) -> DataFrame:
    """Return the most frequent price and cost pair (``terms``) per product and day, with its ``valid_from`` date.

    Aggregating to daily grain first limits each window partition to one row per date, even for skewed products.
    """
    price_counts = lines.groupBy(*PRODUCT_DAY_KEY, *PRICE_COLUMNS).agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units")
    )
    most_frequent_price = F.min_by(
        F.struct(*PRICE_COLUMNS), F.struct(-F.col("lines"), *PRICE_COLUMNS)
    ).alias("terms")
    daily_prices = price_counts.groupBy(*PRODUCT_DAY_KEY).agg(
        most_frequent_price,
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
    )

    product_window = Window.partitionBy("product_id").orderBy("order_date")
    change_date = F.when(
        ~F.col("terms").eqNullSafe(F.lag("terms").over(product_window)),
        F.col("order_date"),
    )
    return daily_prices.withColumn("valid_from", change_date).withColumn(
        "valid_from", F.max("valid_from").over(product_window)
    )


def _build_price_versions(daily_prices: DataFrame) -> DataFrame:
    totals = F.sum("lines").alias("line_count"), F.sum("units").alias("units")
    valid_to = (
        F.lead("valid_from")
        .over(Window.partitionBy("product_id").orderBy("valid_from"))
        .alias("valid_to")
    )
    gross_revenue = (
        F.expr("units * terms.unit_price")
        .cast(measures.MONEY_TOTAL_TYPE)
        .alias("gross_revenue")
    )
    versions = daily_prices.groupBy("product_id", "valid_from", "terms").agg(*totals)
    return versions.select(
        "product_id", "valid_from", valid_to, "terms.*", "line_count", gross_revenue
    )


def write_price_history(draft: Draft, sales: DataFrame) -> None:
    """Write the price versions and the order lines, each tagged with its version's ``valid_from`` date."""
    lines = sales.filter(all_not_null(*PRODUCT_DAY_KEY, *PRICE_COLUMNS))
    daily_prices = materialize(_compute_daily_prices(lines))
    versioned_lines = lookup_join(
        lines, daily_prices.select(*PRODUCT_DAY_KEY, "valid_from"), PRODUCT_DAY_KEY
    ).select(*lines.columns, "valid_from")
    run_concurrently(
        draft.spark,
        lambda: draft.replace(VERSIONS, _build_price_versions(daily_prices)),
        lambda: draft.replace(LINES, versioned_lines, by_order_year=True),
    )


def build_price_history(sales: DataFrame, target: str) -> Namespace:
    """Build and publish the price history from lines with a non-null product, date, price and cost.

    Each product uses its most frequent price and cost pair per day, with ties resolved to the lowest pair. A version
    is valid from the date that pair changes until the next change date, exclusive.
    """
    return Namespace(sales.sparkSession, target).publish(write_price_history, sales)
