"""Normalized warehouse with surrogate location keys, a category hierarchy, and one price and cost per product."""

from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.functions.nulls import all_not_null
from orderloom.modeling import locations, products
from orderloom.modeling.keys import ForeignKey, PrimaryKey, UniqueKey, enforce_keys
from orderloom.modeling.products import CATEGORY_PATH, PRODUCT_ATTRIBUTES
from orderloom.operators.joins import lookup_join, materialize_for_join
from orderloom.operators.numbering import with_ids, compact_ids
from orderloom.runtime import materialize, run_concurrently
from orderloom.schemas import LOCATION_COLUMNS
from orderloom.sources.namespace import Draft, Namespace
from orderloom.sources.tables import read_table

FACT = "wh_transaction"
PRODUCT = "wh_product"
LOCATION = "wh_location"
SUB_CATEGORY = "wh_sub_category"
CATEGORY = "wh_category"
QUARANTINE = "wh_quarantine"
DIMENSIONS = (LOCATION, CATEGORY, SUB_CATEGORY, PRODUCT)

# Tracking tables maintained by incremental refreshes. A full rebuild drops them.
APPENDED_LINES = "wh_appended_lines"
FEED_QUARANTINE = "wh_feed_quarantine"
PRODUCT_ORIGINS = "wh_product_origins"

KEYS = (
    PrimaryKey(LOCATION, "location_id"),
    PrimaryKey(CATEGORY, "category_id"),
    PrimaryKey(SUB_CATEGORY, "sub_category_id"),
    PrimaryKey(PRODUCT, "product_id"),
    PrimaryKey(FACT, "transaction_id"),
    UniqueKey(LOCATION, LOCATION_COLUMNS),
    UniqueKey(CATEGORY, ("category",)),
    UniqueKey(SUB_CATEGORY, ("sub_category", "category_id")),
    ForeignKey(SUB_CATEGORY, "category_id", CATEGORY),
    ForeignKey(PRODUCT, "sub_category_id", SUB_CATEGORY),
    ForeignKey(FACT, "location_id", LOCATION),
    ForeignKey(FACT, "product_id", PRODUCT),
)


class Warehouse:
    """Accessor for the five warehouse tables. Each is loaded lazily with ``read(name)`` on first access."""

    def __init__(self, read: Callable[[str], DataFrame]) -> None:
        self._read = read

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> Self:
        """Open the warehouse stored in a directory of Parquet tables or in a namespace."""
        return cls(partial(read_table, spark, data_dir))

    @cached_property
    def fact(self) -> DataFrame:
        """Fact table, with one row per order line."""
        return self._read(FACT)

    @cached_property
    def products(self) -> DataFrame:
        """Product dimension, with one row per ``product_id``."""
        return self._read(PRODUCT)

    @cached_property
    def locations(self) -> DataFrame:
        """Location dimension, with one row per ``location_id``."""
        return self._read(LOCATION)

    @cached_property
    def sub_categories(self) -> DataFrame:
        """Sub-category dimension, with one row per ``sub_category_id``."""
        return self._read(SUB_CATEGORY)

    @cached_property
    def categories(self) -> DataFrame:
        """Category dimension, with one row per ``category_id``."""
        return self._read(CATEGORY)

    def classified_products(self, how: str = "inner") -> DataFrame:
        """Join products to their sub-category and category names. Use ``"left"`` to keep rows with orphan keys."""
        with_sub_category = lookup_join(
            self.products, self.sub_categories, "sub_category_id", how
        )
        return lookup_join(
            with_sub_category, self.categories, "category_id", how
        ).select("product_id", *PRODUCT_ATTRIBUTES)

    def with_product_values(
        self, lines: DataFrame, columns: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Enrich fact rows with the given ``columns`` from ``classified_products``."""
        product_lookup = materialize_for_join(
            self.classified_products(how).select("product_id", *columns), self.fact
        )
        return lookup_join(lines, product_lookup, "product_id", how, profile=self.fact)

    def described_lines(
        self,
        location_columns: Sequence[str] = LOCATION_COLUMNS,
        product_columns: Sequence[str] = PRODUCT_ATTRIBUTES,
    ) -> DataFrame:
        """Return all fact rows with their location and product attributes, which are null for unmatched keys."""
        with_location = lookup_join(
            self.fact,
            self.locations.select("location_id", *location_columns),
            "location_id",
            "left",
        )
        return self.with_product_values(with_location, product_columns, "left").select(
            *schemas.TRANSACTION.names, *location_columns, *product_columns
        )


def split_valid_lines(
    lines: DataFrame, known_products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split order lines into valid rows for the fact table and rejected rows with a ``reason``.

    ``known_products`` must already include the products derived from these lines. Lines with a complete category
    path then cannot reference an unknown product, so only the few remaining lines need the join.
    """
    has_location = all_not_null(*LOCATION_COLUMNS)
    passes_precheck = has_location & (
        F.isnull("product_id") | all_not_null(*CATEGORY_PATH)
    )

    product_lookup = known_products.select("product_id", F.lit(True).alias("is_known"))
    reason = F.when(~has_location, "place is incomplete").when(
        F.isnull("is_known"), "product is unknown"
    )
    to_validate = lookup_join(
        materialize(lines.filter(~passes_precheck)),
        product_lookup,
        "product_id",
        "left",
    )
    classified = to_validate.select(*lines.columns, reason.alias("reason"))

    valid_lines = lines.filter(passes_precheck).union(
        classified.filter("reason IS NULL").drop("reason")
    )
    return valid_lines, classified.filter("reason IS NOT NULL")


def build_fact_rows(
    lines: DataFrame, location_dim: DataFrame, *passthrough_columns: str, after: int = 0
) -> DataFrame:
    """Convert validated lines to fact rows plus ``passthrough_columns``. ``location_dim`` must have one row per location."""
    fact_rows = lookup_join(lines, location_dim, LOCATION_COLUMNS).select(
        *schemas.TRANSACTION.names[1:], *passthrough_columns
    )
    return with_ids(fact_rows, "transaction_id", after=after)


def _write_hierarchy(draft: Draft, sales: DataFrame, product_lines: DataFrame) -> None:
    categories, sub_categories = products.build_category_hierarchy(sales)
    run_concurrently(
        draft.spark,
        lambda: draft.replace(CATEGORY, categories),
        lambda: draft.replace(
            SUB_CATEGORY, sub_categories.select(schemas.SUB_CATEGORY.names)
        ),
        lambda: draft.replace(
            PRODUCT,
            products.build_product_dimension(product_lines, sub_categories).select(
                schemas.PRODUCT.names
            ),
        ),
    )


def write_dimensions(
    draft: Draft, sales: DataFrame, product_lines: DataFrame | None = None
) -> None:
    """Rebuild the four dimensions from staged sales and drop the refresh tracking tables.

    Each product takes its attributes from its first row in ``product_lines``, which defaults to ``sales``.
    """
    draft.forget(APPENDED_LINES, FEED_QUARANTINE, PRODUCT_ORIGINS)
    run_concurrently(
        draft.spark,
        lambda: draft.replace(LOCATION, locations.build_location_dimension(sales)),
        lambda: _write_hierarchy(
            draft, sales, sales if product_lines is None else product_lines
        ),
    )


def write_fact(
    draft: Draft, sales: DataFrame, quarantine_columns: Sequence[str | Column]
) -> None:
    """Write valid lines to the fact table and the ``quarantine_columns`` of rejected lines to the quarantine table.

    IDs are assigned within the stored input's existing partitions, so the fact table is the only copy made.
    """
    valid_lines, rejected_lines = split_valid_lines(
        with_ids(sales, "transaction_id"), draft.read(PRODUCT)
    )
    lines = compact_ids(valid_lines, rejected_lines, "transaction_id", sales.count())
    fact = lookup_join(
        lines, draft.read(LOCATION), LOCATION_COLUMNS, profile=sales
    ).select(schemas.TRANSACTION.names)
    run_concurrently(
        draft.spark,
        lambda: draft.replace(FACT, fact, by_order_year=True),
        lambda: draft.replace(
            QUARANTINE, rejected_lines.select(*quarantine_columns, "reason")
        ),
    )


def write_normalized(draft: Draft, sales: DataFrame) -> None:
    """Write the warehouse and enforce its key constraints. Every staged row goes to the fact or quarantine table."""
    sales = sales.select(schemas.SALES.names)
    write_dimensions(draft, sales)
    write_fact(draft, sales, sales.columns)
    enforce_keys(draft, KEYS)


def build_normalized(sales: DataFrame, target: str) -> Namespace:
    """Build the normalized warehouse from staged sales and publish it to ``target``, replacing any previous version."""
    return Namespace(sales.sparkSession, target).publish(write_normalized, sales)
