"""Modeling jobs that read a directory of the standard tables. Any output tables are written to scratch space."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.modeling import (
    feed,
    locations,
    normalized,
    price_history,
    products,
    refresh,
    repair,
    star,
    surrogate,
)
from orderloom.modeling.normalized import Warehouse
from orderloom.operators.numbering import get_max_id
from orderloom.runtime import run_concurrently, create_scratch_folder
from orderloom.sources.tables import copy_tables, read_table


def numbered_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct location with a surrogate key."""
    return locations.build_location_dimension(
        read_table(spark, data_dir, "staged_sales")
    )


def cities_by_maximum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema's location dimension: the maximum state, country and continent per city name."""
    return locations.aggregate_cities_by_max(
        read_table(spark, data_dir, "staged_sales")
    )


def cities_by_first_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first complete location for each city name."""
    return locations.get_first_location_per_city(
        read_table(spark, data_dir, "staged_sales")
    )


def collated_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cities using case- and accent-insensitive matching."""
    return locations.deduplicate_cities_by_collation(
        read_table(spark, data_dir, "staged_sales")
    )


def numbered_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate-key star schema's regions, with their continent conflicts."""
    return locations.numbered_regions(read_table(spark, data_dir, "raw_sales"))


def named_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema's products, with their name conflicts."""
    return products.named_products(read_table(spark, data_dir, "staged_sales"))


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema's categories."""
    return products.categories(read_table(spark, data_dir, "staged_sales"))


def single_parent_sub_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema's sub-categories, with their parent category conflicts."""
    return products.single_parent_sub_categories(
        read_table(spark, data_dir, "staged_sales")
    )


def numbered_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized warehouse's categories, with the surrogate keys that its sub-categories reference."""
    return products.build_name_dimension(
        read_table(spark, data_dir, "staged_sales"), "category", "category_id"
    )


def numbered_sub_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized warehouse's sub-categories, with ``sub_category_id`` and ``category_id``."""
    _, sub_categories = products.build_category_hierarchy(
        read_table(spark, data_dir, "staged_sales")
    )
    return sub_categories


def priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized warehouse's products, each with the name, sub-category, price and cost of its first line."""
    sales = read_table(spark, data_dir, "staged_sales")
    return products.build_product_dimension(sales, products.build_category_paths(sales))


def name_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the surrogate-key star schema's product, category and sub-category lookup dimensions."""
    raw_sales = read_table(spark, data_dir, "raw_sales")

    def build_labeled_dimension(dim: surrogate.LookupDimension) -> DataFrame:
        return (
            dim.build(raw_sales)
            .select(F.lit(dim.dimension), "*")
            .toDF("dimension", "id", "name")
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(partial(build_labeled_dimension, d) for d in surrogate.LOOKUP_DIMENSIONS)
        ),
    )


def star_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the natural-key star schema and return its fact rows joined to the dimensions."""
    return star.described_lines(
        star.build_star(
            read_table(spark, data_dir, "staged_sales"), create_scratch_folder(spark)
        )
    )


def normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalized warehouse and return its fact rows joined to the dimensions."""
    namespace = normalized.build_normalized(
        read_table(spark, data_dir, "staged_sales"), create_scratch_folder(spark)
    )
    return Warehouse(namespace.read).described_lines()


def surrogate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the surrogate-key star schema and return its fact rows joined to the dimensions."""
    namespace = surrogate.build_surrogate_star(
        read_table(spark, data_dir, "raw_sales"), create_scratch_folder(spark)
    )
    return surrogate.described_lines(namespace)


def appended_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new locations to a copy of the location dimension and flag them with ``is_new``."""
    scratch_copy = copy_tables(
        spark, data_dir, [normalized.LOCATION], create_scratch_folder(spark)
    )
    max_existing_id = get_max_id(
        scratch_copy.read(normalized.LOCATION).select("location_id")
    )
    refreshed = refresh.append_locations(
        read_table(spark, data_dir, "sales_feed"), scratch_copy.root
    )
    return refreshed.read(normalized.LOCATION).withColumn(
        "is_new", F.col("location_id") > max_existing_id
    )


def refreshed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the normalized warehouse from the feed and return all lines, flagging new ones as ``appended``."""
    scratch_copy = copy_tables(
        spark,
        data_dir,
        [normalized.FACT, *normalized.DIMENSIONS],
        create_scratch_folder(spark),
    )
    max_existing_id = get_max_id(
        scratch_copy.read(normalized.FACT).select("transaction_id")
    )
    refreshed = refresh.refresh_warehouse(
        read_table(spark, data_dir, "sales_feed"), scratch_copy.root
    )
    return (
        Warehouse(refreshed.read)
        .described_lines()
        .withColumn("appended", F.col("transaction_id") > max_existing_id)
    )


def merged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the staging table and return the result."""
    staged = read_table(spark, data_dir, "staged_sales")
    messages = read_table(spark, data_dir, "sales_feed")
    return (
        feed.merge_feed(staged, messages, create_scratch_folder(spark))
        .read(feed.MERGED)
        .drop(*feed.VERSION_COLUMNS)
    )


def repaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the normalized fact table and return the outcome for each line."""
    return repair.repair_outcomes(
        repair.repair_warehouse(
            Warehouse.at(spark, data_dir), create_scratch_folder(spark)
        )
    )


def price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the effective-dated versions of each product's price and cost."""
    namespace = price_history.build_price_history(
        read_table(spark, data_dir, "staged_sales"), create_scratch_folder(spark)
    )
    return namespace.read(price_history.VERSIONS)
