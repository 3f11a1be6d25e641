"""Approximate statistics on orders, computed from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import format_month, order_month
from orderloom.sources.namespace import publish_table

ORDER_SKETCHES = "order_sketches"

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILE_PERCENTS = (25, 50, 75, 90, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def order_sketches(lines: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of distinct orders per customer segment and month."""
    valid_lines = lines.filter("order_id IS NOT NULL AND order_date IS NOT NULL")
    # Hash the IDs because the sketch would otherwise ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("order_id"), SKETCH_BITS).alias("sketch")
    monthly_sketches = valid_lines.groupBy(
        "customer_segment", order_month().alias("month")
    ).agg(sketch)
    return monthly_sketches.withColumn("month", format_month("month"))


def publish_order_sketches(lines: DataFrame, target: str) -> DataFrame:
    """Publish the ``order_sketches`` table, to estimate order counts for any month range without rescanning lines."""
    return publish_table(order_sketches(lines), target, ORDER_SKETCHES)


def estimated_order_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders per segment and month, plus an ``all`` row per segment covering every input month."""
    period_sketches = sketches.selectExpr(
        "customer_segment", "explode(array(month, 'all')) AS month", "sketch"
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_orders")
    return period_sketches.groupBy("customer_segment", "month").agg(estimate)


def order_value_quantiles(
    lines: DataFrame, percentiles: tuple[int, ...] = QUANTILE_PERCENTS
) -> DataFrame:
    """Compute approximate quantiles of net order value per customer segment from line amounts."""
    order_values = (
        lines.filter("order_id IS NOT NULL")
        .groupBy("customer_segment", "order_id")
        .agg(F.sum("net").alias("net"))
    )
    quantile_values = F.percentile_approx(
        "net", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    segment_stats = order_values.groupBy("customer_segment").agg(
        F.count("net").alias("order_count"), quantile_values.alias("values")
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values")).alias(
        "quantile_pct", "order_value"
    )
    return segment_stats.select("*", quantiles).select(
        "customer_segment", "quantile_pct", "order_count", "order_value"
    )
