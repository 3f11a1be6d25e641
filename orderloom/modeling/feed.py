"""Upsert the order feed, which carries new order lines and full-row corrections, into the staging table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.operators.joins import materialize_for_join, sparse_lookup_join
from orderloom.operators.survivors import get_latest_rows
from orderloom.runtime import materialize, run_concurrently
from orderloom.sources.namespace import Draft, Namespace

MERGED = "merged_sales"
QUARANTINE = "merged_sales_quarantine"

# For messages with the same row_id, the latest sent_at takes precedence, with the highest feed_id breaking ties.
VERSION_COLUMNS = ("sent_at", "feed_id")


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each ``row_id``, regardless of out-of-order or duplicate delivery."""
    return get_latest_rows(feed.filter("row_id IS NOT NULL"), "row_id", VERSION_COLUMNS)


def get_null_key_messages(feed: DataFrame) -> DataFrame:
    """Return the distinct messages that have a null ``row_id``, with a quarantine ``reason``."""
    messages = feed.filter("row_id IS NULL").select(schemas.FEED.names).distinct()
    return messages.withColumn("reason", F.lit("row_id is missing"))


def quarantine_messages(draft: Draft, table: str, messages: DataFrame) -> None:
    """Append messages to a quarantine table, skipping any ``feed_id`` it already contains."""
    if table in draft:
        messages = messages.join(draft.read(table), "feed_id", "left_anti")
    draft.append(table, messages)


def apply_feed(staged: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the staged lines, tagging each with its ``merge_action`` and source message version.

    A message replaces all staged rows with its ``row_id``. If ``staged`` is the output of an earlier merge, a line
    is never overwritten by a message older than its current version.
    """
    if "feed_id" not in staged.columns:
        staged = staged.selectExpr(
            "*", "CAST(NULL AS timestamp) AS sent_at", "CAST(NULL AS bigint) AS feed_id"
        )
    columns = [*schemas.SALES.names, *VERSION_COLUMNS]

    latest = materialize(get_latest_messages(feed.select(columns)))
    incoming_versions = latest.select(
        "row_id", F.struct(*VERSION_COLUMNS).alias("offered")
    )
    is_replaced = F.expr(
        "offered IS NOT NULL AND (feed_id IS NULL OR struct(sent_at, feed_id) <= offered)"
    )
    joined = sparse_lookup_join(staged, incoming_versions, "row_id").withColumn(
        "is_replaced", is_replaced
    )

    unchanged = joined.filter("NOT is_replaced").selectExpr(
        *columns, "'kept' AS merge_action"
    )
    matched = (
        joined.filter("offered IS NOT NULL")
        .groupBy("row_id")
        .agg(F.bool_or("is_replaced").alias("replaces"))
    )
    upserts = latest.join(
        materialize_for_join(matched, latest), "row_id", "left"
    ).filter("replaces IS NOT FALSE")
    return unchanged.union(
        upserts.selectExpr(
            *columns, "if(replaces, 'updated', 'inserted') AS merge_action"
        )
    )


def write_merge(draft: Draft, staged: DataFrame, feed: DataFrame) -> None:
    """Write the merged lines and quarantine messages with a null ``row_id``."""
    run_concurrently(
        draft.spark,
        lambda: draft.replace(MERGED, apply_feed(staged, feed)),
        lambda: quarantine_messages(draft, QUARANTINE, get_null_key_messages(feed)),
    )


def merge_feed(staged: DataFrame, feed: DataFrame, target: str) -> Namespace:
    """Merge the feed into the staged lines and publish ``merged_sales``, which may itself be the ``staged`` input.

    The existing table is left unchanged until the merged table is fully written.
    """
    return Namespace(staged.sparkSession, target).publish(write_merge, staged, feed)
