"""End-to-end pipelines from CSV files or staged lines to a warehouse and its reports, for each of the three models.

Each stage is published on completion and records the state of the input tables it was computed from.
Rerunning a job therefore loads only new files, and repeats only the stages that were interrupted or whose input changed.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.quotients import percent
from orderloom.modeling import collated, feed, normalized, star, surrogate
from orderloom.modeling.normalized import Warehouse
from orderloom.modeling.products import PRODUCT_ATTRIBUTES
from orderloom.operators.joins import lookup_join, sparse_lookup_join
from orderloom.plans.report_packs import built_star_pack, normalized_pack, write_pack
from orderloom.quality.audits import row_and_null_counts
from orderloom.reports.amounts import cents_total, line_amounts
from orderloom.reports.returns import (
    filter_confirmed_returns,
    order_counts,
    with_return_flag,
)
from orderloom.reports.revenue import REPORT_YEAR
from orderloom.runtime import materialize, run_concurrently
from orderloom.sources.csv_loads import (
    RAW_SALES_LOAD,
    RETURNS_LOAD,
    SALES_LOAD,
    load_raw_sales,
)
from orderloom.sources.namespace import Draft, Namespace, Snapshot
from orderloom.sources.tables import input_state

SALES = SALES_LOAD.table
RAW_SALES = RAW_SALES_LOAD.table
RETURNS = RETURNS_LOAD.table
LOAD_CHECKS = "load_checks"


def _run_stage(
    namespace: Namespace,
    stage: str,
    inputs: Sequence[str | DataFrame],
    write_fn: Callable,
    *settings: object
) -> None:
    """Run and publish ``write_fn(draft, *settings)``, unless already published with these inputs and settings.

    Each input is either the name of a table in the namespace or an external DataFrame.
    """
    table_state = namespace.state_of(
        [table for table in inputs if isinstance(table, str)]
    )
    state = " ".join(
        [
            table_state,
            *(input_state(df) for df in inputs if isinstance(df, DataFrame)),
            str(settings),
        ]
    )
    if namespace.marks.get(stage) != state:
        with namespace.draft(inputs=state) as draft:
            write_fn(draft, *settings)
            draft.marks[stage] = state


def _load(draft: Draft, sales_folder: str, returns_folder: str) -> None:
    run_concurrently(
        draft.spark,
        partial(SALES_LOAD.write_folder, draft, sales_folder),
        partial(RETURNS_LOAD.write_folder, draft, returns_folder),
    )


def _write_star(draft: Draft, table: str = SALES) -> None:
    star.write_star(draft, draft.read(table))


def _write_star_reports(draft: Draft, year: int) -> None:
    write_pack(draft, built_star_pack(draft, draft.read(RETURNS), year))


def _write_load_checks(draft: Draft) -> None:
    draft.replace(
        LOAD_CHECKS,
        row_and_null_counts({SALES: draft.read(SALES).select("product_id")}),
    )


def _write_normalized(draft: Draft) -> None:
    normalized.write_normalized(draft, draft.read(SALES))


def _write_normalized_reports(draft: Draft, year: int) -> None:
    write_pack(draft, normalized_pack(Warehouse(draft.read), draft.read(RETURNS), year))


def _write_surrogate_star(draft: Draft) -> None:
    surrogate.write_surrogate_star(draft, draft.read(RAW_SALES))


def run_star_job(
    spark: SparkSession,
    sales_folder: str,
    returns_folder: str,
    target: str,
    year: int = REPORT_YEAR,
) -> Namespace:
    """Load sales and returns, build the natural-key star schema, and publish all reports from it."""
    namespace = Namespace(spark, target).publish(_load, sales_folder, returns_folder)
    _run_stage(namespace, "star", [SALES], _write_star)
    _run_stage(
        namespace,
        "star reports",
        [star.FACT, star.LOCATION, RETURNS],
        _write_star_reports,
        year,
    )
    return namespace


def run_normalized_job(
    spark: SparkSession,
    sales_folder: str,
    returns_folder: str,
    target: str,
    year: int = REPORT_YEAR,
) -> Namespace:
    """Load and check sales and returns, build the normalized warehouse, and publish all reports from it."""
    namespace = Namespace(spark, target).publish(_load, sales_folder, returns_folder)
    _run_stage(namespace, "load checks", [SALES], _write_load_checks)
    _run_stage(namespace, "normalized warehouse", [SALES], _write_normalized)
    inputs = [normalized.FACT, *normalized.DIMENSIONS, RETURNS]
    _run_stage(namespace, "normalized reports", inputs, _write_normalized_reports, year)
    return namespace


def run_surrogate_job(
    spark: SparkSession, raw_sales_folder: str, target: str
) -> Namespace:
    """Load typed sales files and build the surrogate-key star schema from those that were accepted."""
    namespace = load_raw_sales(spark, raw_sales_folder, target)
    _run_stage(namespace, "surrogate star", [RAW_SALES], _write_surrogate_star)
    return namespace


def run_correction_job(
    staged: DataFrame,
    change_feed: DataFrame,
    returns: DataFrame,
    target: str,
    year: int = REPORT_YEAR,
) -> Namespace:
    """Merge the change feed into the staged lines, build the star schema from the result, and publish its reports."""

    def write_reports(draft: Draft, year: int) -> None:
        write_pack(draft, built_star_pack(draft, returns, year))

    namespace = Namespace(staged.sparkSession, target)
    _run_stage(
        namespace,
        "merge",
        [staged, change_feed],
        partial(feed.write_merge, staged=staged, feed=change_feed),
    )
    _run_stage(namespace, "star", [feed.MERGED], _write_star, feed.MERGED)
    _run_stage(
        namespace,
        "star reports",
        [star.FACT, star.LOCATION, returns],
        write_reports,
        year,
    )
    return namespace


def run_warehouse_job(
    staged: DataFrame,
    returns: DataFrame,
    target: str,
    ignore_case_and_accents: bool = False,
    year: int = REPORT_YEAR,
) -> Namespace:
    """Build the normalized warehouse from staged lines and publish its reports, using one collation throughout."""

    def write_warehouse(draft: Draft, is_collated: bool) -> None:
        (collated.write_collated if is_collated else normalized.write_normalized)(
            draft, staged
        )

    def write_reports(draft: Draft, is_collated: bool, year: int) -> None:
        warehouse = Warehouse(draft.read)
        matched_returns = (
            collated.match_returns(returns, warehouse.fact) if is_collated else returns
        )
        write_pack(draft, normalized_pack(warehouse, matched_returns, year))

    namespace = Namespace(staged.sparkSession, target)
    inputs = [normalized.FACT, *normalized.DIMENSIONS, returns]
    _run_stage(
        namespace,
        "normalized warehouse",
        [staged],
        write_warehouse,
        ignore_case_and_accents,
    )
    _run_stage(
        namespace,
        "normalized reports",
        inputs,
        write_reports,
        ignore_case_and_accents,
        year,
    )
    return namespace


def _control_totals(
    lines: DataFrame, returns: DataFrame, *group_cols: str
) -> DataFrame:
    sums = [F.sum(measure).alias(measure) for measure in ("gross", "net", "profit")]
    orders = (
        line_amounts(lines)
        .groupBy(*group_cols, "order_id")
        .agg(F.count("*").alias("lines"), *sums)
    )
    return (
        with_return_flag(orders, returns)
        .groupBy(*group_cols)
        .agg(
            F.sum("lines").alias("line_count"),
            *order_counts(),
            percent(F.count_if("is_returned"), F.count("order_id")).alias(
                "return_rate_pct"
            ),
            cents_total("gross").alias("gross_revenue"),
            F.sum("net").alias("net_revenue"),
            F.sum("profit").alias("total_profit"),
        )
    )


def star_overview(snapshot: Snapshot) -> DataFrame:
    """Summarize a star job's output: lines, orders, returns and amounts per continent."""
    lines = lookup_join(
        snapshot.read(star.FACT),
        snapshot.read(star.LOCATION).select("city", "continent"),
        "city",
    )
    return _control_totals(lines, snapshot.read(RETURNS), "continent")


def normalized_overview(snapshot: Snapshot) -> DataFrame:
    """Summarize a normalized job's output: lines, orders, confirmed returns and amounts per category and year."""
    warehouse = Warehouse(snapshot.read)
    lines = warehouse.with_product_values(
        warehouse.fact, PRODUCT_ATTRIBUTES
    ).withColumn("year", F.year("order_date"))
    totals = _control_totals(
        lines, filter_confirmed_returns(snapshot.read(RETURNS)), "category", "year"
    )
    return totals.drop("return_rate_pct", "gross_revenue").withColumnRenamed(
        "net_revenue", "revenue"
    )


def warehouse_overview(warehouse: Warehouse, returns: DataFrame) -> DataFrame:
    """Summarize lines, distinct locations, products, orders, confirmed returns and amounts per continent and category."""
    returned_orders = materialize(
        filter_confirmed_returns(returns)
        .selectExpr("order_id", "true AS is_returned")
        .distinct()
    )
    flagged = sparse_lookup_join(
        warehouse.fact.filter("product_id IS NOT NULL"), returned_orders, "order_id"
    )
    continents = warehouse.locations.select("location_id", "continent")
    with_continent = lookup_join(
        flagged, continents, "location_id", "left", profile=warehouse.fact
    )
    lines = warehouse.with_product_values(
        with_continent, ["category", "unit_price", "unit_manufacturing_cost"], "left"
    )
    grouped = line_amounts(lines).groupBy("continent", "category")
    return grouped.agg(
        F.count("*").alias("line_count"),
        F.count_distinct("location_id").alias("place_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.count_distinct("order_id").alias("total_orders"),
        F.expr(
            "count(DISTINCT order_id) FILTER (WHERE is_returned) AS returned_orders"
        ),
        F.sum("net").alias("revenue"),
        F.sum("profit").alias("total_profit"),
    )


def surrogate_overview(snapshot: Snapshot) -> DataFrame:
    """Summarize a surrogate job's output: lines, products and stored profit per continent and category."""
    lines = surrogate.described_lines(snapshot, [surrogate.CATEGORY_NAMES])
    return lines.groupBy("continent", "category").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("product_fk").alias("product_count"),
        cents_total("profit").alias("total_profit"),
    )
