"""Streaming ingestion of sales files into the staging table, and of feed messages into the warehouse dimensions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import files, schemas
from orderloom.functions import measures
from orderloom.modeling import refresh
from orderloom.modeling.normalized import PRODUCT, PRODUCT_ORIGINS, Warehouse
from orderloom.modeling.products import (
    CATEGORY_PATH,
    PRODUCT_ATTRIBUTES,
    get_first_line_per_product,
)
from orderloom.operators.joins import lookup_join, materialize_for_join
from orderloom.reports.amounts import cents_total
from orderloom.runtime import materialize, run_concurrently
from orderloom.schemas import LOCATION_COLUMNS
from orderloom.sources.csv_files import TEXT_OPTIONS, to_lines_with_metadata
from orderloom.sources.csv_loads import SALES_LOAD
from orderloom.sources.namespace import Draft, Snapshot
from orderloom.streaming.runner import MAX_BATCH_BYTES, StreamJob


def sales_load_job(spark: SparkSession, folder: str, target: str) -> StreamJob:
    """Build a job that loads sales files as they land in a folder, with the same tables and rules as ``load_sales``."""
    reader = spark.readStream.options(
        **TEXT_OPTIONS, maxBytesPerTrigger=MAX_BATCH_BYTES
    )
    lines = to_lines_with_metadata(reader.text(files.escape_glob(folder)))
    return StreamJob(SALES_LOAD.table, lines, SALES_LOAD.write_lines, target)


def _upsert_products(draft: Draft, messages: DataFrame) -> None:
    """Insert new products, and update feed-sourced products when a message with a lower ``feed_id`` arrives late."""
    refresh.add_category_paths(draft, messages)
    candidates = get_first_line_per_product(messages, "feed_id")
    upserts = candidates.join(draft.read(PRODUCT), "product_id", "left_anti")
    if PRODUCT_ORIGINS in draft:
        origins = draft.read(PRODUCT_ORIGINS).toDF("product_id", "origin")
        upserts = upserts.union(
            candidates.join(origins, "product_id")
            .filter("feed_id < origin")
            .drop("origin")
        )
    category_paths = materialize_for_join(refresh.read_category_paths(draft), messages)
    upserts = materialize(
        lookup_join(upserts, category_paths, CATEGORY_PATH, profile=messages)
    )
    run_concurrently(
        draft.spark,
        partial(
            draft.upsert, PRODUCT, upserts.select(schemas.PRODUCT.names), "product_id"
        ),
        partial(
            draft.upsert,
            PRODUCT_ORIGINS,
            upserts.select("product_id", "feed_id"),
            "product_id",
        ),
    )


def _update_dimensions(draft: Draft, messages: DataFrame) -> None:
    messages = materialize(messages)
    run_concurrently(
        draft.spark,
        partial(refresh.add_places, draft, messages),
        partial(_upsert_products, draft, messages),
    )


def dimension_refresh_job(feed: DataFrame, target: str) -> StreamJob:
    """Build a job that adds new locations, categories, sub-categories and products to the dimensions in ``target``.

    IDs never change once assigned. A new product takes its attributes from its message with the lowest ``feed_id``.
    """
    messages = feed.select(
        "feed_id", *LOCATION_COLUMNS, "product_id", *PRODUCT_ATTRIBUTES
    )
    return StreamJob("dimensions", messages, _update_dimensions, target)


def current_products(tables: Snapshot) -> DataFrame:
    """Return every product with its category path and an ``is_new`` flag for those added by the stream."""
    products = Warehouse(tables.read).classified_products("left")
    products_with_origin = products.join(
        tables.read(PRODUCT_ORIGINS), "product_id", "left"
    )
    return products_with_origin.withColumn("is_new", F.isnotnull("feed_id")).drop(
        "feed_id"
    )


def loaded_file_totals(tables: Snapshot) -> DataFrame:
    """Return the accepted and rejected record counts and the loaded gross revenue for each file."""
    accepted = tables.read(SALES_LOAD.table).select(
        "file_name", F.lit(True), measures.gross_revenue()
    )
    rejected = tables.read(SALES_LOAD.quarantine).select(
        "file_name", F.lit(False), F.lit(None)
    )
    return (
        accepted.union(rejected)
        .toDF("file_name", "is_accepted", "gross")
        .groupBy("file_name")
        .agg(
            F.count_if("is_accepted").alias("accepted_records"),
            F.count_if(~F.col("is_accepted")).alias("rejected_records"),
            cents_total("gross").alias("gross_revenue"),
        )
    )
