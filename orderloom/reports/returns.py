"""Order return reports. Returns are recorded per order, so an order counts in every group its lines belong to."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.quotients import percent, ratio
from orderloom.functions.text import equals_ignore_case
from orderloom.modeling.locations import aggregate_cities_by_max
from orderloom.operators.collation import build_match_keys, with_match_key
from orderloom.operators.joins import (
    hint_hash_join_if_small,
    lookup_join,
    materialize_for_join,
)
from orderloom.operators.numbering import with_descending_rank
from orderloom.reports.amounts import cents_total
from orderloom.runtime import materialize, run_concurrently


def filter_confirmed_returns(returns: DataFrame) -> DataFrame:
    """Keep returns flagged Yes (case-insensitive). Other flags neither confirm nor cancel a return."""
    return returns.filter(equals_ignore_case(F.col("returned"), "yes"))


def with_return_flag(
    df: DataFrame, returns: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Add ``is_returned``, indicating whether the row's order appears in ``returns``.

    Without ``profile``, ``df`` is assumed to be aggregated to a few rows per order. If an order can have many
    rows, pass the materialized order lines as ``profile`` to detect skewed join keys.
    """
    returned_orders = (
        returns.select("order_id").distinct().withColumn("is_returned", F.lit(True))
    )
    if profile is None:
        flagged = df.join(returned_orders, "order_id", "left")
    else:
        flagged = lookup_join(df, returned_orders, "order_id", "left", profile)
    return flagged.withColumn("is_returned", F.isnotnull("is_returned"))


def order_counts() -> tuple[Column, Column]:
    """Build the ``total_orders`` and ``returned_orders`` aggregates. Expects one flagged row per order and group."""
    return F.count("order_id").alias("total_orders"), F.count_if("is_returned").alias(
        "returned_orders"
    )


def return_rates(
    lines: DataFrame,
    returns: DataFrame,
    group_col: str,
    rate_col: str = "return_rate_pct",
) -> DataFrame:
    """Compute the distinct order count, returned order count and percentage return rate per group."""
    returned_ids = hint_hash_join_if_small(returns.select("order_id"), lines)
    orders = with_return_flag(
        lines.select(group_col, "order_id").distinct(), returned_ids
    )
    return (
        orders.groupBy(group_col)
        .agg(*order_counts())
        .withColumn(rate_col, percent("returned_orders", "total_orders"))
    )


def continent_returns(
    lines: DataFrame, returns: DataFrame, cities: DataFrame | None = None
) -> DataFrame:
    """Compute return rates by continent, highest first.

    Continents come from the ``cities`` dimension, which is derived from ``lines`` by default.
    """
    if cities is None:
        cities = materialize_for_join(
            aggregate_cities_by_max(lines, ["continent"]), lines
        )
    enriched_lines = lookup_join(
        lines.select("city", "order_id"), cities.select("city", "continent"), "city"
    )
    return return_rates(enriched_lines, returns, "continent").orderBy(
        F.desc("return_rate_pct"), "continent"
    )


def category_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute return rates by product category."""
    return return_rates(lines.filter("category IS NOT NULL"), returns, "category")


def product_scorecard(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Rank products by units sold, with order counts and profit before and after confirmed returns."""
    by_product_order = lines.filter("product_id IS NOT NULL").groupBy(
        "product_id", "order_id"
    )
    orders = by_product_order.agg(
        F.sum("quantity").alias("quantity"), F.sum("profit").alias("profit")
    )
    flagged = with_return_flag(
        orders, filter_confirmed_returns(returns), profile=lines.select("order_id")
    )
    products = flagged.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        *order_counts(),
        F.sum("profit").alias("total_profit"),
        F.expr("sum(profit) FILTER (WHERE NOT is_returned) AS kept_profit"),
    )
    ranked = with_descending_rank(materialize(products), "units", "units_rank")
    return ranked.select("product_id", "units", "units_rank", *products.columns[2:])


def collated_city_report(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Aggregate orders, returns and revenue per city, ignoring case and accents in city names and order IDs."""
    lines = lines.filter("city IS NOT NULL").selectExpr(
        "city", "order_id AS order_spelling", "gross"
    )
    returns = returns.selectExpr("order_id AS order_spelling")
    city_keys, order_keys = run_concurrently(
        lines.sparkSession,
        lambda: build_match_keys(lines.select("city")),
        lambda: build_match_keys(lines.select("order_spelling").union(returns)),
    )
    keyed_lines = with_match_key(lines, "city", "city_key", city_keys)
    keyed_lines = with_match_key(
        keyed_lines, "order_spelling", "order_id", order_keys, profile=lines
    )
    keyed_returns = with_match_key(returns, "order_spelling", "order_id", order_keys)

    canonical_city = F.min("city").alias("city")
    orders = keyed_lines.groupBy("city_key", "order_id").agg(
        canonical_city, F.sum("gross").alias("gross")
    )
    flagged = with_return_flag(
        orders,
        keyed_returns,
        profile=lines.select(F.lower("order_spelling").alias("order_id")),
    )
    cities = flagged.groupBy("city_key").agg(
        canonical_city, *order_counts(), cents_total("gross").alias("gross_revenue")
    )
    return cities.drop("city_key").withColumn(
        "revenue_per_order", ratio("gross_revenue", "total_orders")
    )
