"""Surrogate-key star schema: products are identified by name, all keys are numeric, and fact rows store profit."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from orderloom import schemas
from orderloom.functions import measures
from orderloom.modeling import locations, products
from orderloom.modeling.keys import ForeignKey, PrimaryKey, UniqueKey, enforce_keys
from orderloom.operators.joins import lookup_join
from orderloom.operators.numbering import with_ids
from orderloom.runtime import run_concurrently
from orderloom.schemas import LOCATION_COLUMNS, REGION_COLUMNS
from orderloom.sources.namespace import Draft, Namespace, Snapshot

FACT = "surrogate_transaction"
REGIONS = "surrogate_region"
REGION_CONFLICTS = "surrogate_region_conflicts"
PROFIT_OVERFLOWS = "surrogate_profit_overflows"


@dataclass(frozen=True)
class LookupDimension:
    """A dimension that maps the distinct values of one raw sales column to surrogate keys."""

    dimension: str
    column: str

    @property
    def table(self) -> str:
        """Name of the dimension table, which has the columns ``id_column`` and ``name_column``."""
        return f"surrogate_{self.dimension}"

    @property
    def id_column(self) -> str:
        """Name of the primary key column."""
        return f"{self.dimension}_id"

    @property
    def name_column(self) -> str:
        """Name of the unique key column."""
        return f"{self.dimension}_name"

    @property
    def foreign_key(self) -> str:
        """Name of the fact table column that references this dimension."""
        return f"{self.dimension}_fk"

    def build(self, raw_sales: DataFrame) -> DataFrame:
        """Build the dimension from raw sales."""
        return products.build_name_dimension(raw_sales, self.column, "id").toDF(
            self.id_column, self.name_column
        )

    def write(self, draft: Draft, raw_sales: DataFrame) -> None:
        """Build and write the dimension table."""
        draft.replace(self.table, self.build(raw_sales))

    def for_lines(self, snapshot: Snapshot) -> DataFrame:
        """Read the dimension, renaming its columns to match the join keys in the fact table and raw sales."""
        return snapshot.read(self.table).toDF(self.foreign_key, self.column)


PRODUCT_NAMES = LookupDimension("product", "product_name")
CATEGORY_NAMES = LookupDimension("category", "category")
SUB_CATEGORY_NAMES = LookupDimension("sub_category", "sub_category")
LOOKUP_DIMENSIONS = (PRODUCT_NAMES, CATEGORY_NAMES, SUB_CATEGORY_NAMES)

FACT_COLUMNS = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode AS shipping_mode",
    "customer_segment AS segment",
    "product_fk",
    "category_fk",
    "sub_category_fk",
    "location_id AS location_fk",
    "product_id AS product_id_original",
    "order_priority",
    "quantity",
    "unit_price",
    "discount_pct",
    "unit_manufacturing_cost",
    "unit_shipping_cost",
    "profit",
)

KEYS = (
    PrimaryKey(FACT, "transaction_id"),
    PrimaryKey(REGIONS, "location_id"),
    UniqueKey(REGIONS, REGION_COLUMNS),
    ForeignKey(FACT, "location_fk", REGIONS, "location_id"),
    *(PrimaryKey(d.table, d.id_column) for d in LOOKUP_DIMENSIONS),
    *(UniqueKey(d.table, (d.name_column,)) for d in LOOKUP_DIMENSIONS),
    *(ForeignKey(FACT, d.foreign_key, d.table, d.id_column) for d in LOOKUP_DIMENSIONS),
)


def with_stored_profit(
    lines: DataFrame, discount_unit: measures.DiscountUnit = "fraction"
) -> DataFrame:
    """Add a ``profit`` column rounded to cents, half away from zero. Values that overflow decimal(12,2) become null."""
    return lines.withColumn(
        "profit", measures.profit(discount_unit).try_cast("decimal(12,2)")
    )


def _profit_overflows(raw_sales: DataFrame) -> DataFrame:
    lines = with_stored_profit(raw_sales).withColumn(
        "exact_profit", measures.profit("fraction")
    )
    return lines.filter("profit IS NULL AND exact_profit IS NOT NULL").drop("profit")


def _write_regions(draft: Draft, raw_sales: DataFrame, strict: bool) -> None:
    regions = locations.numbered_regions(raw_sales, strict)
    draft.replace(REGIONS, regions.drop("continent_count"))
    draft.replace(REGION_CONFLICTS, regions.filter("continent_count > 1"))


def write_surrogate_star(
    draft: Draft, raw_sales: DataFrame, strict: bool = False
) -> None:
    """Write the star schema and enforce its keys. Every raw line is loaded, with null foreign keys for missing values."""
    raw_sales = raw_sales.select(schemas.RAW_SALES.names)
    run_concurrently(
        draft.spark,
        lambda: _write_regions(draft, raw_sales, strict),
        lambda: draft.replace(PROFIT_OVERFLOWS, _profit_overflows(raw_sales)),
        *(partial(dim.write, draft, raw_sales) for dim in LOOKUP_DIMENSIONS),
    )
    lines = with_stored_profit(with_ids(raw_sales, "transaction_id"))
    lines = lookup_join(
        lines,
        draft.read(REGIONS).drop("continent"),
        REGION_COLUMNS,
        "left",
        profile=raw_sales,
    )
    for dim in LOOKUP_DIMENSIONS:
        lines = lookup_join(
            lines, dim.for_lines(draft), dim.column, "left", profile=raw_sales
        )
    draft.replace(
        FACT, lines.selectExpr("transaction_id", *FACT_COLUMNS), by_order_year=True
    )
    enforce_keys(draft, KEYS)


def build_surrogate_star(
    raw_sales: DataFrame, target: str, strict: bool = False
) -> Namespace:
    """Build the star schema from raw sales and publish it to ``target``, replacing any previous version.

    With ``strict``, a region with multiple continents fails the build.
    """
    return Namespace(raw_sales.sparkSession, target).publish(
        write_surrogate_star, raw_sales, strict
    )


def described_lines(
    snapshot: Snapshot, dimensions: Sequence[LookupDimension] = LOOKUP_DIMENSIONS
) -> DataFrame:
    """Return the fact table enriched with location attributes and the names from ``dimensions``."""
    fact = snapshot.read(FACT)
    lines = lookup_join(
        fact,
        snapshot.read(REGIONS).toDF("location_fk", *LOCATION_COLUMNS),
        "location_fk",
        "left",
    )
    for dim in dimensions:
        lines = lookup_join(
            lines, dim.for_lines(snapshot), dim.foreign_key, "left", profile=fact
        )
    return lines.select(
        *fact.columns, *(dim.column for dim in dimensions), *LOCATION_COLUMNS
    )
