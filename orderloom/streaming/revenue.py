"""Monthly revenue and order values from the order feed, in which any order line may be corrected at any time.

Both jobs keep each line's latest message in the state store and emit a signed changelog: a new line has sign +1,
and a correction has sign +1 and retracts the previous version with sign -1. Totals are sums weighted by sign.
A micro-batch therefore looks up only its own lines, and late data is never dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import measures
from orderloom.functions.dates import format_month
from orderloom.modeling.feed import VERSION_COLUMNS
from orderloom.reports.orders import NET_BANDS
from orderloom.runtime import materialize
from orderloom.sources.namespace import Draft, Snapshot
from orderloom.streaming.runner import StreamJob, aggregate_to_changelog, running_totals

MONTHLY_REVENUE = "monthly_revenue"
ORDER_VALUES = "order_values"


def line_changes(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return a signed changelog of the given order line columns. Stale and duplicate messages have no effect."""
    return aggregate_to_changelog(
        feed.filter("row_id IS NOT NULL"),
        ["row_id"],
        F.max_by(F.struct(*columns), F.struct(*VERSION_COLUMNS)),
    )


def _update_monthly_revenue(draft: Draft, changes: DataFrame) -> None:
    deltas = changes.filter("month IS NOT NULL").selectExpr(
        "month",
        "sign AS line_count",
        "sign * gross AS gross_revenue",
        "sign * net AS net_revenue",
        "if(gross IS NULL, 0, sign) AS gross_lines",
        "if(net IS NULL, 0, sign) AS net_lines",
    )
    monthly_totals = running_totals(draft, MONTHLY_REVENUE, deltas, "month").filter(
        "line_count > 0"
    )
    # Reset a sum to null, not zero, once all of its non-null values have been retracted.
    revenue_columns = {
        f"{measure}_revenue": F.expr(
            f"if({measure}_lines > 0, {measure}_revenue, NULL)"
        )
        for measure in ("gross", "net")
    }
    draft.replace(MONTHLY_REVENUE, monthly_totals.withColumns(revenue_columns))


def monthly_revenue_job(feed: DataFrame, target: str) -> StreamJob:
    """Build a job that updates gross and net revenue per order month from a stream of feed messages."""
    amounts = measures.gross_revenue().alias("gross"), measures.net_revenue().alias(
        "net"
    )
    changes = line_changes(feed, format_month("order_date").alias("month"), *amounts)
    return StreamJob(
        MONTHLY_REVENUE, changes, _update_monthly_revenue, target, chained=True
    )


def current_months(tables: Snapshot) -> DataFrame:
    """Return the revenue for each month that currently has order lines."""
    return tables.read(MONTHLY_REVENUE).drop("gross_lines", "net_lines")


def _changed_orders(feed: DataFrame) -> DataFrame:
    """Return the current totals of the orders changed in a micro-batch, aggregating by product and then by order."""
    changes = line_changes(
        feed, "order_id", "product_id", measures.net_revenue().alias("net")
    ).filter("order_id IS NOT NULL")
    product_totals = F.expr(
        "struct(sum(sign) AS lines, sum(sign * net) AS net, sum(nvl2(net, sign, 0)) AS net_lines)"
    )
    product_changes = aggregate_to_changelog(
        changes, ["order_id", "product_id"], product_totals
    )
    orders = product_changes.groupBy("order_id").agg(
        F.expr("sum(sign * lines) AS line_count"),
        F.expr(
            "sum(if(product_id IS NOT NULL AND lines > 0, sign, 0)) AS product_count"
        ),
        F.expr("if(sum(sign * net_lines) > 0, sum(sign * net), NULL) AS order_value"),
    )
    return orders.withColumn("value_segment", NET_BANDS.label("order_value"))


def _update_orders(draft: Draft, changed: DataFrame) -> None:
    draft.upsert(ORDER_VALUES, materialize(changed), "order_id", keep="line_count > 0")


def order_values_job(feed: DataFrame, target: str) -> StreamJob:
    """Build a job that updates each order's net value and segment from a stream of feed messages.

    Each micro-batch upserts the changed orders into ``order_values`` and deletes those with no remaining lines.
    """
    return StreamJob(
        ORDER_VALUES, _changed_orders(feed), _update_orders, target, chained=True
    )


def current_orders(tables: Snapshot) -> DataFrame:
    """Return one row for each order that currently has order lines."""
    return tables.read(ORDER_VALUES)
