"""Report queries over a directory of the standard tables, using line-level prices. Writes go to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.reports import (
    approximate,
    baskets,
    orders,
    profit,
    returns,
    revenue,
    volume,
)
from orderloom.reports.amounts import line_amounts
from orderloom.runtime import create_scratch_folder
from orderloom.sources.tables import read_table


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_sales")


def _amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_amounts(_sales(spark, data_dir))


def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_returns")


def totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total gross revenue, net revenue and profit."""
    return revenue.totals(_amounts(spark, data_dir))


def orders_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per customer segment."""
    return orders.orders_by_segment(_sales(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product IDs by units sold."""
    return volume.top_products(_sales(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gross revenue for the report year."""
    return revenue.monthly_revenue(_amounts(spark, data_dir))


def top_unit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sub-category with the highest margin per unit."""
    return profit.top_unit_margins(_amounts(spark, data_dir))


def continent_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order return rate per continent."""
    return returns.continent_returns(_sales(spark, data_dir), _returns(spark, data_dir))


def loss_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of loss-making products."""
    return profit.loss_products(_amounts(spark, data_dir))


def discount_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average price and total units sold at the 25 lowest discount levels."""
    return volume.discount_volume(_sales(spark, data_dir))


def category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order return rate per category."""
    return returns.category_returns(_sales(spark, data_dir), _returns(spark, data_dir))


def best_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most profitable ship mode."""
    return profit.best_ship_modes(_amounts(spark, data_dir))


def high_priority_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of order lines with high priority."""
    return orders.high_priority_share(_sales(spark, data_dir))


def top_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city name with the highest gross revenue per order."""
    return revenue.top_cities(_amounts(spark, data_dir))


def segment_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average profit per order line for each customer segment."""
    return profit.segment_profit(_amounts(spark, data_dir))


def yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue per category and year."""
    return revenue.yearly_revenue(_amounts(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in which each product pair co-occurs."""
    return baskets.product_pairs(_sales(spark, data_dir))


def multi_product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of orders with multiple products."""
    return orders.multi_product_share(orders.order_totals(_amounts(spark, data_dir)))


def shipping_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with abnormally high shipping costs."""
    lines = _amounts(spark, data_dir)
    return orders.shipping_outliers(orders.order_totals(lines), lines)


def order_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order Low, Medium or High by net value."""
    return orders.order_segments(orders.order_totals(_amounts(spark, data_dir)))


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of orders in each value segment."""
    return orders.segment_shares(orders.order_totals(_amounts(spark, data_dir)))


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year net revenue growth per category."""
    return revenue.yearly_growth(_amounts(spark, data_dir))


def discount_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between discount and units sold, per category and overall."""
    return volume.discount_correlation(_sales(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary table with one row per order and read it back."""
    return orders.publish_order_summary(
        _amounts(spark, data_dir),
        _returns(spark, data_dir),
        create_scratch_folder(spark),
    )


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by units sold and report their profit before and after returns."""
    return returns.product_scorecard(
        _amounts(spark, data_dir), _returns(spark, data_dir)
    )


def collated_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, returns and revenue per city, ignoring case and accents."""
    return returns.collated_city_report(
        _amounts(spark, data_dir), _returns(spark, data_dir)
    )


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three products most often bought with each product."""
    return baskets.also_bought(_sales(spark, data_dir))


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products."""
    return baskets.frequent_itemsets(_sales(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the frequent co-purchase graph."""
    return baskets.product_families(_sales(spark, data_dir))


def approximate_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 20 co-purchased product pairs without counting every pair."""
    return baskets.approximate_top_pairs(_sales(spark, data_dir))


def estimated_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an order sketch per segment and month, then estimate order counts from the sketches alone."""
    sketches = approximate.publish_order_sketches(
        _sales(spark, data_dir), create_scratch_folder(spark)
    )
    return approximate.estimated_order_counts(sketches)


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of net order value per customer segment."""
    return approximate.order_value_quantiles(_amounts(spark, data_dir))
