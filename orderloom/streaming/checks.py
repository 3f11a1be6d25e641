"""Daily data quality checks on the order feed, updated as messages arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import to_utc_date
from orderloom.sources.namespace import Draft
from orderloom.streaming.runner import StreamJob, deduplicate_stream, running_totals

FEED_CHECKS = "daily_feed_checks"


def _update_feed_checks(draft: Draft, messages: DataFrame, products: DataFrame) -> None:
    known_products = products.select("product_id", F.lit(True).alias("is_known"))
    message_counts = (
        messages.groupBy("sent_day", "product_id")
        .count()
        .join(known_products, "product_id", "left")
    )
    deltas = message_counts.selectExpr(
        "sent_day",
        "count AS message_count",
        "if(product_id IS NULL, count, 0) AS null_product_count",
        "if(product_id IS NOT NULL AND is_known IS NULL, count, 0) AS unknown_product_count",
    )
    draft.replace(FEED_CHECKS, running_totals(draft, FEED_CHECKS, deltas, "sent_day"))


def feed_checks_job(feed: DataFrame, products: DataFrame, target: str) -> StreamJob:
    """Build a job that counts, per UTC day, all messages and those with a null or unknown product ID.

    Deduplication uses no watermark: every message stays in the state store, so a redelivery is never counted twice.
    """
    messages = deduplicate_stream(
        feed.select("feed_id", to_utc_date("sent_at").alias("sent_day"), "product_id")
    )
    return StreamJob(
        FEED_CHECKS, messages, partial(_update_feed_checks, products=products), target
    )
