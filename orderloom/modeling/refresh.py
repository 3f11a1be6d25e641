"""Incremental loads into an existing normalized warehouse. Loads are append-only and never reuse an ID.

New IDs start above the highest ID in use, including orphan foreign keys in child tables. Reusing one of those
would silently link existing rows to a new dimension member.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.functions.nulls import all_not_null
from orderloom.modeling import locations, products
from orderloom.modeling.feed import (
    get_latest_messages,
    quarantine_messages,
    get_null_key_messages,
)
from orderloom.modeling.normalized import (
    APPENDED_LINES,
    CATEGORY,
    FACT,
    FEED_QUARANTINE,
    LOCATION,
    PRODUCT,
    SUB_CATEGORY,
    build_fact_rows,
    split_valid_lines,
)
from orderloom.modeling.products import CATEGORY_PATH
from orderloom.operators.joins import lookup_join
from orderloom.operators.numbering import get_max_id, with_ids
from orderloom.runtime import materialize, run_concurrently
from orderloom.schemas import LOCATION_COLUMNS
from orderloom.sources.namespace import Draft, Namespace, Snapshot


def _max_id_across_tables(snapshot: Snapshot, id_column: str, *table_names: str) -> int:
    return get_max_id(*(snapshot.read(name).select(id_column) for name in table_names))


def read_category_paths(snapshot: Snapshot) -> DataFrame:
    """Return the lowest ``sub_category_id`` for each (category, sub-category) name pair in the warehouse."""
    hierarchy = lookup_join(
        snapshot.read(SUB_CATEGORY), snapshot.read(CATEGORY), "category_id"
    )
    return hierarchy.groupBy(*CATEGORY_PATH).agg(
        F.min("sub_category_id").alias("sub_category_id")
    )


def add_places(draft: Draft, lines: DataFrame) -> None:
    """Insert the complete locations from ``lines`` that are not yet in the location dimension."""
    fact = draft.read(FACT) if FACT in draft else None
    draft.append(
        LOCATION, locations.find_new_locations(lines, draft.read(LOCATION), fact)
    )


def add_category_paths(draft: Draft, lines: DataFrame) -> None:
    """Insert new categories from ``lines``, followed by new sub-categories."""
    category_paths = (
        lines.filter("category IS NOT NULL").select(*CATEGORY_PATH).distinct()
    )

    new_members = products.categories(category_paths).join(
        draft.read(CATEGORY), "category", "left_anti"
    )
    max_id = _max_id_across_tables(draft, "category_id", CATEGORY, SUB_CATEGORY)
    draft.append(
        CATEGORY, with_ids(new_members, "category_id", ["category"], after=max_id)
    )

    category_lookup = (
        draft.read(CATEGORY)
        .groupBy("category")
        .agg(F.min("category_id").alias("category_id"))
    )
    new_members = category_paths.filter(all_not_null(*CATEGORY_PATH)).join(
        read_category_paths(draft), list(CATEGORY_PATH), "left_anti"
    )
    max_id = _max_id_across_tables(draft, "sub_category_id", SUB_CATEGORY, PRODUCT)
    new_sub_categories = with_ids(
        lookup_join(new_members, category_lookup, "category", profile=lines),
        "sub_category_id",
        CATEGORY_PATH,
        max_id,
    )
    draft.append(SUB_CATEGORY, new_sub_categories.select(schemas.SUB_CATEGORY.names))


def _add_products(draft: Draft, lines: DataFrame) -> None:
    add_category_paths(draft, lines)
    new_products = products.build_product_dimension(
        lines, read_category_paths(draft)
    ).join(draft.read(PRODUCT), "product_id", "left_anti")
    draft.append(PRODUCT, new_products.select(schemas.PRODUCT.names))


def _add_fact_lines(draft: Draft, lines: DataFrame) -> None:
    location_lookup = (
        draft.read(LOCATION)
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.min("location_id").alias("location_id"))
    )
    fact_rows = build_fact_rows(
        lines,
        location_lookup,
        "row_id",
        "feed_id",
        after=_max_id_across_tables(draft, "transaction_id", FACT),
    )
    run_concurrently(
        draft.spark,
        lambda: draft.append(
            FACT, fact_rows.drop("row_id", "feed_id"), by_order_year=True
        ),
        lambda: draft.append(
            APPENDED_LINES, fact_rows.select("row_id", "feed_id", "transaction_id")
        ),
    )


def write_refresh(draft: Draft, feed: DataFrame) -> None:
    """Append the latest version of each line in the feed, along with any new dimension members.

    Lines appended by an earlier refresh are never updated; corrections to them are quarantined.
    """
    lines, rejected_messages = get_latest_messages(
        feed.select(schemas.FEED.names)
    ), get_null_key_messages(feed)
    if APPENDED_LINES in draft:
        appended = draft.read(APPENDED_LINES).selectExpr(
            "row_id", "feed_id AS appended_from"
        )
        joined = lines.join(appended, "row_id", "left")
        corrections = joined.filter("feed_id != appended_from").drop("appended_from")
        rejected_messages = rejected_messages.unionByName(
            corrections.withColumn("reason", F.lit("line is already stored"))
        )
        lines = joined.filter("appended_from IS NULL").drop("appended_from")
    lines = materialize(lines)

    run_concurrently(
        draft.spark,
        lambda: add_places(draft, lines),
        lambda: _add_products(draft, lines),
    )
    valid_lines, rejected_lines = split_valid_lines(lines, draft.read(PRODUCT))
    run_concurrently(
        draft.spark,
        lambda: _add_fact_lines(draft, valid_lines),
        lambda: quarantine_messages(
            draft, FEED_QUARANTINE, rejected_messages.unionByName(rejected_lines)
        ),
    )


def refresh_warehouse(feed: DataFrame, target: str) -> Namespace:
    """Incrementally refresh the warehouse published in ``target``. The refresh is idempotent."""
    return Namespace(feed.sparkSession, target).publish(write_refresh, feed)


def append_locations(lines: DataFrame, target: str) -> Namespace:
    """Refresh only the location dimension published in ``target``."""
    return Namespace(lines.sparkSession, target).publish(add_places, lines)
