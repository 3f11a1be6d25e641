"""Product and category dimensions. Conflicting values are resolved using the line with the lowest ``row_id``."""

from pyspark.sql import DataFrame

from orderloom.functions.nulls import all_not_null
from orderloom.modeling.keys import raise_on_conflicts
from orderloom.operators.joins import (
    lookup_join,
    materialize_for_join,
    split_by_bloom_filter,
)
from orderloom.operators.numbering import with_ids
from orderloom.operators.survivors import get_first_rows, get_first_values
from orderloom.runtime import materialize

CATEGORY_PATH = ("category", "sub_category")
PRODUCT_ATTRIBUTES = (
    "product_name",
    "sub_category",
    "category",
    "unit_price",
    "unit_manufacturing_cost",
)


def named_products(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Return the first-seen name per product ID. A ``name_count`` above 1 is a conflict and raises if ``strict``."""
    products = get_first_values(sales, ["product_id"], "product_name")
    products = products.selectExpr(
        "product_id", "product_name", "value_count AS name_count"
    )
    if strict:
        raise_on_conflicts(products, "name_count")
    return products


def categories(sales: DataFrame) -> DataFrame:
    """Return the distinct non-null categories."""
    return sales.filter(all_not_null("category")).select("category").distinct()


def single_parent_sub_categories(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Map each sub-category to its first-seen category. ``stray_lines`` counts the lines with a different category.

    A ``parent_count`` above 1 is a conflict and raises if ``strict``.
    """
    sub_categories = get_first_values(
        sales, ["sub_category"], "category"
    ).withColumnRenamed("value_count", "parent_count")
    if strict:
        raise_on_conflicts(sub_categories, "parent_count")
    return sub_categories


def build_name_dimension(sales: DataFrame, column: str, id_column: str) -> DataFrame:
    """Build a lookup dimension with a surrogate key for each distinct non-null value of ``column``."""
    return with_ids(
        sales.filter(all_not_null(column)).select(column).distinct(),
        id_column,
        [column],
    )


def build_category_paths(sales: DataFrame) -> DataFrame:
    """Assign a ``sub_category_id`` to each distinct (category, sub-category) pair. The sub-category may be null."""
    category_paths = (
        sales.filter("category IS NOT NULL").select(*CATEGORY_PATH).distinct()
    )
    return with_ids(category_paths, "sub_category_id", CATEGORY_PATH)


def build_category_hierarchy(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the category and sub-category dimensions. A sub-category name may appear under multiple categories."""
    category_paths = build_category_paths(sales)
    category_dim = build_name_dimension(category_paths, "category", "category_id")
    sub_category_dim = lookup_join(category_paths, category_dim, "category")
    return category_dim, sub_category_dim.select(
        "sub_category_id", "sub_category", "category_id", "category"
    )


def find_first_line_candidates(lines: DataFrame) -> DataFrame:
    """Prefilter stored lines to a small candidate set that includes each product's first line, without sorting."""
    min_row_ids = (
        lines.filter(all_not_null("product_id", *CATEGORY_PATH))
        .groupBy("product_id")
        .min("row_id")
    )
    candidates, _ = split_by_bloom_filter(
        lines, materialize(min_row_ids.drop("product_id").toDF("row_id")), "row_id"
    )
    return candidates.union(lines.filter("row_id IS NULL"))


def get_first_line_per_product(lines: DataFrame, order_by: str = "row_id") -> DataFrame:
    """Return ``order_by`` and the product attributes from each product's first line with a complete category path."""
    complete_lines = lines.filter(all_not_null("product_id", *CATEGORY_PATH))
    return get_first_rows(
        complete_lines, ["product_id"], [order_by, *PRODUCT_ATTRIBUTES]
    )


def build_product_dimension(sales: DataFrame, category_paths: DataFrame) -> DataFrame:
    """Build one row per product with its name, price, cost and the ``sub_category_id`` from ``category_paths``."""
    sub_category_lookup = materialize_for_join(
        category_paths.select("sub_category_id", *CATEGORY_PATH), sales
    )
    products = lookup_join(
        get_first_line_per_product(sales),
        sub_category_lookup,
        CATEGORY_PATH,
        profile=sales,
    )
    return products.select(
        "product_id", "product_name", "sub_category_id", *PRODUCT_ATTRIBUTES[1:]
    )
