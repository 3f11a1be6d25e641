"""Compute all business reports for a model in one run and publish them together, one table per report.

Reports that aggregate the same lines share a materialized summary to avoid repeated scans and shuffles.
An interrupted run keeps its completed reports, and the next run on the same inputs computes only the rest.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from orderloom.functions.dates import order_month
from orderloom.modeling import star
from orderloom.modeling.normalized import Warehouse
from orderloom.operators.joins import fits_broadcast
from orderloom.reports import (
    baskets,
    normalized,
    orders,
    profit,
    returns,
    revenue,
    volume,
)
from orderloom.reports.amounts import line_amounts, product_amounts, roll_up
from orderloom.reports.revenue import REPORT_YEAR
from orderloom.runtime import materialize, run_concurrently, create_small_df
from orderloom.sources.namespace import Draft, Namespace, Snapshot
from orderloom.sources.tables import input_state


@dataclass(frozen=True)
class ReportSection:
    """Reports that share a source, keyed by table name. If ``is_summary``, the source is materialized for reuse."""

    source: DataFrame | Warehouse
    reports: Mapping[str, Callable[..., DataFrame]]
    is_summary: bool = True

    def write(self, draft: Draft) -> None:
        """Write the reports that were not completed by an earlier attempt at this draft."""
        pending = [name for name in self.reports if not draft.recover(name)]
        source = (
            materialize(self.source)
            if self.is_summary and len(pending) > 1
            else self.source
        )
        run_concurrently(
            draft.spark,
            *(partial(self._write_report, draft, name, source) for name in pending),
        )

    def _write_report(
        self, draft: Draft, name: str, source: DataFrame | Warehouse
    ) -> None:
        draft.replace(name, self.reports[name](source))


def star_pack(
    sales: DataFrame,
    order_returns: DataFrame,
    year: int = REPORT_YEAR,
    cities: DataFrame | None = None,
) -> list[ReportSection]:
    """Build the report pack using line-level prices, from staged lines or the star schema's fact and ``cities``."""
    lines = line_amounts(sales)
    month = order_month().alias("order_date")
    line_reports = {
        "q04_orders_by_segment": orders.orders_by_segment,
        "q08_continent_returns": partial(
            returns.continent_returns, returns=order_returns, cities=cities
        ),
        "q10_discount_volume": volume.discount_volume,
        "q11_category_returns": partial(
            returns.category_returns, returns=order_returns
        ),
        "q13_high_priority": orders.high_priority_share,
        "q14_top_city": revenue.top_cities,
        "q17_product_pairs": baskets.product_pairs,
    }
    overview_reports = {
        "q01_to_q03_totals": revenue.totals,
        "q06_monthly_revenue": partial(revenue.monthly_revenue, year=year),
        "q07_top_margin": profit.top_unit_margins,
        "q12_best_ship_mode": profit.best_ship_modes,
        "q15_segment_profit": profit.segment_profit,
        "q16_yearly_revenue": revenue.yearly_revenue,
    }
    product_reports = {
        "q05_top_products": volume.top_products,
        "q09_loss_products": profit.loss_products,
    }
    order_reports = {
        "q18_multi_product": orders.multi_product_share,
        "q19_shipping_outliers": partial(orders.shipping_outliers, lines=lines),
        "q20_order_segments": orders.order_segments,
        "q20_segment_shares": orders.segment_shares,
    }
    return [
        ReportSection(lines, line_reports, is_summary=False),
        ReportSection(
            roll_up(
                lines,
                month,
                "category",
                "sub_category",
                "ship_mode",
                "customer_segment",
            ),
            overview_reports,
        ),
        ReportSection(
            roll_up(lines.select("product_id", "quantity", "profit"), "product_id"),
            product_reports,
        ),
        ReportSection(orders.order_totals(lines), order_reports),
    ]


def built_star_pack(
    tables: Snapshot, order_returns: DataFrame, year: int = REPORT_YEAR
) -> list[ReportSection]:
    """Build ``star_pack`` from a stored star schema. Lines excluded from its fact table are not reported."""
    return star_pack(
        tables.read(star.FACT), order_returns, year, tables.read(star.LOCATION)
    )


def _product_sales_section(
    warehouse: Warehouse, order_returns: DataFrame, year: int
) -> ReportSection:
    """Build the section of reports that join lines to products. The join is materialized once if it needs a shuffle."""
    amount_reports = {
        "q06_monthly_revenue_norm": partial(revenue.monthly_revenue, year=year),
        "q11_category_returns_norm": lambda lines: normalized.category_returns(
            warehouse, order_returns, lines
        ),
        "q12_best_ship_mode_norm": normalized.best_ship_modes,
        "q14_top_city_norm": lambda lines: normalized.top_locations(
            warehouse, lines=lines
        ),
        "q15_segment_profit_norm": profit.segment_profit,
        "q16_yearly_revenue_norm": partial(
            normalized.yearly_revenue, warehouse=warehouse
        ),
        "q20_order_segments_norm": lambda lines: normalized.order_segments(
            warehouse, lines=lines
        ),
    }
    reports = {
        name: lambda lines, report=report: report(line_amounts(lines))
        for name, report in amount_reports.items()
    }
    return ReportSection(
        normalized.sold_lines(warehouse),
        reports,
        is_summary=not fits_broadcast(warehouse.products),
    )


def normalized_pack(
    warehouse: Warehouse, order_returns: DataFrame, year: int = REPORT_YEAR
) -> list[ReportSection]:
    """Build the report pack for the normalized warehouse."""
    product_totals = product_amounts(warehouse.fact, warehouse.products)
    fact_reports = {
        "q04_orders_by_segment_norm": orders.orders_by_segment,
        "q10_discount_volume_norm": volume.volume_at_every_discount,
        "q17_product_pairs_norm": baskets.product_pairs,
        "q18_multi_product_norm": orders.unrounded_multi_product_share,
        "q19_shipping_outliers_norm": orders.costly_shipping_lines,
    }
    warehouse_reports = {
        "q08_continent_returns_norm": partial(
            normalized.continent_returns, returns=order_returns
        ),
        "q13_high_priority_norm": normalized.high_priority_share,
    }
    product_reports = {
        "q01_to_q03_totals_norm": revenue.totals,
        "q05_top_products_norm": normalized.top_products,
        "q07_top_margin_norm": partial(normalized.top_markups, warehouse=warehouse),
        "q09_loss_products_norm": normalized.loss_products,
    }
    return [
        _product_sales_section(warehouse, order_returns, year),
        ReportSection(warehouse.fact, fact_reports, is_summary=False),
        ReportSection(warehouse, warehouse_reports, is_summary=False),
        ReportSection(
            roll_up(product_totals, "product_name", "sub_category_id"), product_reports
        ),
    ]


def write_pack(draft: Draft, pack: Sequence[ReportSection]) -> None:
    """Write every report in a pack."""
    run_concurrently(draft.spark, *(partial(section.write, draft) for section in pack))


def _report_names(pack: Sequence[ReportSection]) -> list[str]:
    return sorted(name for section in pack for name in section.reports)


def report_sizes(tables: Snapshot, pack: Sequence[ReportSection]) -> DataFrame:
    """Return the row count of each published report in a pack."""
    names = _report_names(pack)
    row_markers = [
        tables.read(name).selectExpr(f"'{name}' AS report", "1 AS row")
        for name in names
    ]
    # Seed each report with a zero so that empty reports appear in the result.
    zero_counts = create_small_df(
        tables.spark, [(name, 0) for name in names], "report string, row int"
    )
    return (
        reduce(DataFrame.union, row_markers, zero_counts)
        .groupBy("report")
        .agg(F.sum("row").alias("row_count"))
    )


def control_totals(tables: Snapshot, pack: Sequence[ReportSection]) -> DataFrame:
    """Return each published report's ``row_count`` and the sum of its last numeric column as ``control_total``."""

    def summarize_report(name: str) -> DataFrame:
        numeric_cols = [
            field.name
            for field in tables.schema(name)
            if isinstance(field.dataType, NumericType)
        ]
        total_expr = f"double(sum({numeric_cols[-1] if numeric_cols else 'NULL'})) AS control_total"
        return tables.read(name).selectExpr(
            f"'{name}' AS report", "count(*) AS row_count", total_expr
        )

    return reduce(DataFrame.union, map(summarize_report, _report_names(pack)))


def _publish(
    pack: Sequence[ReportSection], inputs: Sequence[DataFrame], target: str, year: int
) -> DataFrame:
    namespace = Namespace(inputs[0].sparkSession, target)
    fingerprints = run_concurrently(
        namespace.spark, *(partial(input_state, table) for table in inputs)
    )
    # Treat the reports being replaced as an input, so that a run following a completed one starts from scratch.
    with namespace.draft(
        inputs=f"{year} {fingerprints} {namespace.state_of(_report_names(pack))}"
    ) as draft:
        write_pack(draft, pack)
    return report_sizes(namespace, pack)


def publish_star_reports(
    sales: DataFrame, order_returns: DataFrame, target: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Publish all reports based on line-level prices, replacing earlier versions, and return their row counts."""
    return _publish(
        star_pack(sales, order_returns, year), [sales, order_returns], target, year
    )


def publish_built_star_reports(
    tables: Snapshot, order_returns: DataFrame, target: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Publish all reports from a stored star schema, without reading staged lines, and return their row counts."""
    inputs = [tables.read(star.FACT), tables.read(star.LOCATION), order_returns]
    return _publish(built_star_pack(tables, order_returns, year), inputs, target, year)


def publish_normalized_reports(
    warehouse: Warehouse, order_returns: DataFrame, target: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Publish all normalized warehouse reports, replacing earlier versions, and return their row counts."""
    dimensions = [
        warehouse.products,
        warehouse.locations,
        warehouse.sub_categories,
        warehouse.categories,
    ]
    pack = normalized_pack(warehouse, order_returns, year)
    return _publish(pack, [warehouse.fact, *dimensions, order_returns], target, year)
