"""Per-category return rates, updated incrementally from streaming returns and static sales.

A stream-static join would rescan all sales in every micro-batch. Instead, each order's categories are loaded
into the state store once, and later micro-batches look up only their own orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.quotients import percent
from orderloom.sources.namespace import Draft, Namespace
from orderloom.streaming.runner import StreamJob, read_parquet_stream, running_totals

RETURN_RATES = "category_return_rates"
CATEGORY_ORDERS = "category_orders"


def _update_return_rates(draft: Draft, deltas: DataFrame) -> None:
    totals = running_totals(draft, RETURN_RATES, deltas, "category")
    draft.replace(
        RETURN_RATES,
        totals.withColumn(
            "return_rate_pct", percent("returned_orders", "total_orders")
        ),
    )


def _index_sales(draft: Draft, sales: DataFrame) -> None:
    """Store the distinct (category, order) pairs and initialize the order count per category."""
    category_orders = (
        sales.filter("category IS NOT NULL").select("category", "order_id").distinct()
    )
    stored = draft.replace(CATEGORY_ORDERS, category_orders)
    _update_return_rates(
        draft,
        stored.selectExpr(
            "category", "nvl2(order_id, 1, 0) AS total_orders", "0 AS returned_orders"
        ),
    )


def _newly_returned(category_orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Emit each ``category`` of a returned order once, as soon as both the sale and the return have arrived."""
    events = category_orders.unionByName(
        returns.select("order_id"), allowMissingColumns=True
    ).filter("order_id IS NOT NULL")
    timestamped_events = events.withColumn("batch_time", F.current_timestamp())
    orders = timestamped_events.groupBy("order_id").agg(
        F.expr(
            "collect_list(nvl2(category, struct(category, batch_time), NULL)) AS sold"
        ),
        F.expr("min(nvl2(category, NULL, batch_time)) AS returned_at"),
        F.expr("max(batch_time) AS this_batch"),
    )
    already_counted_sql = "filter(sold, sale -> greatest(sale.batch_time, returned_at) < this_batch).category"
    returned = orders.filter("returned_at IS NOT NULL")
    return returned.selectExpr(
        f"explode(array_except(sold.category, {already_counted_sql})) AS category"
    )


def _count_returns(draft: Draft, returned: DataFrame) -> None:
    _update_return_rates(
        draft,
        returned.selectExpr("category", "0 AS total_orders", "1 AS returned_orders"),
    )


def category_returns_job(
    returns: DataFrame, sales: DataFrame, target: str
) -> StreamJob:
    """Build a job that updates ``category_return_rates``. An order counts once, even with duplicate or late returns."""
    namespace = Namespace(sales.sparkSession, target)
    if CATEGORY_ORDERS not in namespace:
        namespace.publish(_index_sales, sales)
    [index_folder] = namespace.folders(CATEGORY_ORDERS)
    category_orders = read_parquet_stream(
        namespace.spark, index_folder, namespace.schema(CATEGORY_ORDERS)
    )
    return StreamJob(
        RETURN_RATES, _newly_returned(category_orders, returns), _count_returns, target
    )
