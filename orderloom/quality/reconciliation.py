"""Reconciliation of the data dropped or changed by how each warehouse models locations, prices and products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import measures
from orderloom.functions.measures import MONEY_TOTAL_TYPE
from orderloom.functions.nulls import all_not_null
from orderloom.modeling import star
from orderloom.modeling.locations import aggregate_complete_locations
from orderloom.modeling.products import CATEGORY_PATH, single_parent_sub_categories
from orderloom.operators.components import with_components
from orderloom.operators.joins import lookup_join
from orderloom.operators.survivors import get_first_rows
from orderloom.runtime import materialize
from orderloom.schemas import LOCATION_COLUMNS, SALES


def city_key_loss(sales: DataFrame) -> DataFrame:
    """Return the locations and sales lost when deduplicating by city name, keeping each city's first location."""
    locations = materialize(
        aggregate_complete_locations(
            sales,
            F.sum(measures.gross_revenue())
            .cast(MONEY_TOTAL_TYPE)
            .alias("gross_revenue"),
        )
    )
    kept_columns = [f"kept_{column}" for column in LOCATION_COLUMNS[1:]]
    first_locations = (
        get_first_rows(locations, ["city"], ["row_id", *LOCATION_COLUMNS[1:]])
        .drop("row_id")
        .toDF("city", *kept_columns)
    )
    return (
        lookup_join(locations, first_locations, "city")
        .filter(
            "state != kept_state OR country != kept_country OR continent != kept_continent"
        )
        .select(*LOCATION_COLUMNS, *kept_columns, "line_count", "gross_revenue")
    )


def star_exclusions(sales: DataFrame) -> DataFrame:
    """Return the count and gross revenue of staged lines excluded from the star schema's fact table, by reason."""
    _, excluded_lines = star.split_valid_lines(
        sales.select(SALES.names), materialize(single_parent_sub_categories(sales))
    )
    return excluded_lines.groupBy("reason").agg(
        F.sum("copies").alias("line_count"),
        F.sum(F.col("copies") * measures.gross_revenue()).alias("gross_revenue"),
    )


def price_model_differences(sales: DataFrame) -> DataFrame:
    """Find products whose revenue at line-level prices differs from their revenue at their first line's price."""
    order_by = ["row_id", "product_name", "sub_category", "category"]
    lines = sales.filter(all_not_null("product_id", *CATEGORY_PATH))
    priced_units = F.sum(F.when(F.isnotnull("unit_price"), F.col("quantity")))
    prices = get_first_rows(
        lines, ["product_id", "unit_price"], order_by, units=priced_units
    )
    products = get_first_rows(
        prices,
        ["product_id"],
        [*order_by, "unit_price"],
        price_count=F.count("units"),
        line_gross=F.sum(F.expr("units * unit_price")),
        units=F.sum("units"),
    )
    return products.selectExpr(
        "product_id",
        "unit_price AS single_price",
        "price_count",
        "line_gross",
        f"CAST(units * unit_price AS {MONEY_TOTAL_TYPE}) AS single_gross",
        "line_gross - units * unit_price AS difference",
    ).filter("difference != 0")


def product_identity_groups(sales: DataFrame) -> DataFrame:
    """Group product IDs into connected components by shared name.

    The ID-to-name mapping is one-to-one only in groups with a single ID and a single name. Each ID is linked
    only to the minimum ID with the same name, which keeps the edge count linear rather than quadratic.
    """
    id_name_pairs = materialize(
        sales.filter("product_id IS NOT NULL")
        .select("product_id", "product_name")
        .distinct()
    )
    named_products = id_name_pairs.filter("product_name IS NOT NULL")
    anchors = materialize(
        named_products.groupBy("product_name").agg(
            F.min("product_id").alias("anchor_id")
        )
    )
    edges = lookup_join(named_products, anchors, "product_name").select(
        "product_id", "anchor_id"
    )

    # Attribute each name only to its anchor (minimum product ID) so it is counted once per group.
    name_counts = id_name_pairs.selectExpr("product_id", "0 AS names").union(
        anchors.selectExpr("anchor_id", "1")
    )
    products = name_counts.groupBy("product_id").agg(F.sum("names").alias("names"))
    components = materialize(with_components(products, "product_id", edges, "group_id"))
    group_counts = components.groupBy("group_id").agg(
        F.count("*").alias("id_count"), F.sum("names").alias("name_count")
    )
    return lookup_join(components, group_counts, "group_id").select(
        "product_id", "group_id", "id_count", "name_count"
    )
