"""Normalized warehouse reports for a directory of the standard tables, using a single price per product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import order_month
from orderloom.modeling.normalized import FACT, Warehouse
from orderloom.reports import baskets, normalized, orders, profit, revenue, volume
from orderloom.reports.amounts import product_amounts
from orderloom.sources.tables import read_table


def _amounts(spark: SparkSession, data_dir: str, *by: Column | str) -> DataFrame:
    warehouse = Warehouse.at(spark, data_dir)
    return product_amounts(warehouse.fact, warehouse.products, *by)


def warehouse_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total gross revenue, net revenue and profit."""
    return revenue.totals(_amounts(spark, data_dir))


def warehouse_orders_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per customer segment."""
    return orders.orders_by_segment(Warehouse.at(spark, data_dir).fact)


def warehouse_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product names by units sold."""
    return normalized.top_products(_amounts(spark, data_dir))


def warehouse_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly gross revenue for the report year."""
    warehouse = Warehouse.at(spark, data_dir)
    report_year_lines = read_table(spark, data_dir, FACT, revenue.REPORT_YEAR)
    return revenue.monthly_revenue(
        product_amounts(
            report_year_lines, warehouse.products, order_month().alias("order_date")
        )
    )


def warehouse_top_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sub-category with the highest margin over manufacturing cost."""
    return normalized.top_markups(
        _amounts(spark, data_dir), Warehouse.at(spark, data_dir)
    )


def warehouse_continent_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of orders with a confirmed return per continent."""
    return normalized.continent_returns(
        Warehouse.at(spark, data_dir), read_table(spark, data_dir, "order_returns")
    )


def warehouse_loss_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product names with negative total profit, largest loss first."""
    return normalized.loss_products(_amounts(spark, data_dir))


def warehouse_discount_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold at every discount level."""
    return volume.volume_at_every_discount(Warehouse.at(spark, data_dir).fact)


def warehouse_category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of orders with a confirmed return per category."""
    return normalized.category_returns(
        Warehouse.at(spark, data_dir), read_table(spark, data_dir, "order_returns")
    )


def warehouse_best_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most profitable ship mode."""
    return normalized.best_ship_modes(_amounts(spark, data_dir, "ship_mode"))


def warehouse_high_priority_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of high-priority lines as a formatted string."""
    return normalized.high_priority_share(Warehouse.at(spark, data_dir))


def warehouse_top_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location with the highest gross revenue per order."""
    return normalized.top_locations(Warehouse.at(spark, data_dir))


def warehouse_segment_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean profit per line for each customer segment."""
    return profit.segment_profit(_amounts(spark, data_dir, "customer_segment"))


def warehouse_yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per category and year."""
    amounts = _amounts(
        spark, data_dir, F.trunc("order_date", "year").alias("order_date")
    )
    return normalized.yearly_revenue(amounts, Warehouse.at(spark, data_dir))


def warehouse_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders for each pair of product IDs that co-occur in the fact table."""
    return baskets.product_pairs(Warehouse.at(spark, data_dir).fact)


def warehouse_multi_product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded percentage of orders with more than one distinct product."""
    return orders.unrounded_multi_product_share(Warehouse.at(spark, data_dir).fact)


def warehouse_costly_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines whose unit shipping cost exceeds three times the mean."""
    return orders.costly_shipping_lines(Warehouse.at(spark, data_dir).fact)


def warehouse_order_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order Low, Medium or High by gross value."""
    return normalized.order_segments(Warehouse.at(spark, data_dir))


def warehouse_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, returns and net revenue by continent, category and year, with all subtotals."""
    return normalized.sales_subtotals(
        Warehouse.at(spark, data_dir), read_table(spark, data_dir, "order_returns")
    )
