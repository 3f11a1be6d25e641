"""Natural-key star schema: fact rows store their own prices, and dimensions are keyed by names and source IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.modeling import locations, products
from orderloom.modeling.keys import (
    ForeignKey,
    PrimaryKey,
    find_duplicate_keys,
    enforce_keys,
    raise_on_conflicts,
)
from orderloom.operators.joins import lookup_join, sparse_lookup_join
from orderloom.runtime import materialize, run_concurrently
from orderloom.sources.namespace import Draft, Namespace, Snapshot

FACT = "star_transaction"
LOCATION = "star_location"
PRODUCT = "star_product"
CATEGORY = "star_category"
SUB_CATEGORY = "star_sub_category"
QUARANTINE = "star_quarantine"

DIMENSION_ATTRIBUTES = ("state", "country", "continent", "product_name")
REQUIRED = ("row_id", "city", "product_id", "category", "sub_category")

CONFLICTING_ROW_ID_REASON = "row_id is shared by different lines"
DUPLICATE_LINE_REASON = "copy of a line in the fact"

KEYS = (
    PrimaryKey(LOCATION, "city"),
    PrimaryKey(PRODUCT, "product_id"),
    PrimaryKey(CATEGORY, "category"),
    PrimaryKey(SUB_CATEGORY, "sub_category"),
    PrimaryKey(FACT, "row_id"),
    ForeignKey(SUB_CATEGORY, "category", CATEGORY),
    ForeignKey(FACT, "city", LOCATION),
    ForeignKey(FACT, "product_id", PRODUCT),
    ForeignKey(FACT, "category", CATEGORY),
    ForeignKey(FACT, "sub_category", SUB_CATEGORY),
)


def _with_validation_errors(sales: DataFrame, sub_categories: DataFrame) -> DataFrame:
    """Add a ``fault`` column with each line's first row-level validation error, or null if it has none."""
    parent_lookup = sub_categories.selectExpr("sub_category", "category AS parent")
    null_errors = [
        F.when(F.isnull(column), f"{column} is missing") for column in REQUIRED
    ]
    category_error = F.when(
        F.col("category") != F.col("parent"),
        "category is not the parent of sub_category",
    )
    first_error = F.coalesce(*null_errors, category_error).alias("fault")
    return lookup_join(sales, parent_lookup, "sub_category", "left").select(
        *sales.columns, first_error
    )


def split_valid_lines(
    sales: DataFrame, sub_categories: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split order lines into deduplicated valid rows and rejected rows with a ``copies`` count and a ``reason``.

    Duplicates are detected by ``row_id`` alone, so only the few lines that share an ID or fail validation are compared
    on all columns. The other dimensions need no join because they contain every non-null key from the same input.
    """
    duplicate_ids = materialize(find_duplicate_keys(sales, "row_id"))
    lines = _with_validation_errors(
        sparse_lookup_join(sales, duplicate_ids, "row_id"), sub_categories
    )
    is_valid_and_unique = F.expr("fault IS NULL AND row_count IS NULL")

    versions = materialize(
        lines.filter(~is_valid_and_unique)
        .groupBy(*sales.columns, "fault")
        .agg(F.count("*").alias("copies"))
    )
    conflicting_ids = find_duplicate_keys(versions, "row_id").select(
        "row_id", F.lit(CONFLICTING_ROW_ID_REASON).alias("dispute")
    )
    classified = lookup_join(versions, conflicting_ids, "row_id", "left").withColumn(
        "fault", F.coalesce("dispute", "fault")
    )

    valid_lines = (
        lines.filter(is_valid_and_unique)
        .select(sales.columns)
        .union(classified.filter("fault IS NULL").select(sales.columns))
    )
    rejected_lines = classified.filter("fault IS NOT NULL OR copies > 1").selectExpr(
        *sales.columns,
        "if(fault IS NULL, copies - 1, copies) AS copies",
        f"coalesce(fault, '{DUPLICATE_LINE_REASON}') AS reason",
    )
    return valid_lines, rejected_lines


def _write_dimension_with_conflicts(
    draft: Draft, table: str, members: DataFrame, count_column: str, strict: bool
) -> None:
    """Write a dimension's key and attribute, plus a conflicts table of the members with multiple values."""
    members = materialize(members)
    if strict:
        raise_on_conflicts(members, count_column)
    draft.replace(table, members.drop(count_column, "stray_lines"))
    draft.replace(f"{table}_conflicts", members.filter(F.col(count_column) > 1))


def _write_fact(draft: Draft, sales: DataFrame, strict: bool) -> None:
    _write_dimension_with_conflicts(
        draft,
        SUB_CATEGORY,
        products.single_parent_sub_categories(sales),
        "parent_count",
        strict,
    )
    valid_lines, rejected_lines = split_valid_lines(sales, draft.read(SUB_CATEGORY))
    run_concurrently(
        draft.spark,
        lambda: draft.replace(
            FACT, valid_lines.drop(*DIMENSION_ATTRIBUTES), by_order_year=True
        ),
        lambda: draft.replace(QUARANTINE, rejected_lines),
    )


def write_star(draft: Draft, sales: DataFrame, strict: bool = False) -> None:
    """Write the star schema and enforce its keys. Fact rows plus quarantined ``copies`` equal the staged row count."""
    sales = sales.select(schemas.SALES.names)
    run_concurrently(
        draft.spark,
        lambda: _write_fact(draft, sales, strict),
        lambda: _write_dimension_with_conflicts(
            draft, PRODUCT, products.named_products(sales), "name_count", strict
        ),
        lambda: draft.replace(LOCATION, locations.aggregate_cities_by_max(sales)),
        lambda: draft.replace(CATEGORY, products.categories(sales)),
    )
    enforce_keys(draft, KEYS)


def build_star(sales: DataFrame, target: str, strict: bool = False) -> Namespace:
    """Build the star schema from staged sales and publish it to ``target``, replacing any previous version.

    With ``strict``, a product with multiple names or a sub-category with multiple parents fails the build.
    """
    return Namespace(sales.sparkSession, target).publish(write_star, sales, strict)


def described_lines(snapshot: Snapshot) -> DataFrame:
    """Join the fact table to its dimensions and return the rows in the staged sales schema."""
    fact = snapshot.read(FACT)
    with_location = lookup_join(fact, snapshot.read(LOCATION), "city")
    return lookup_join(
        with_location, snapshot.read(PRODUCT), "product_id", profile=fact
    ).select(schemas.SALES.names)
