"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_ordered_in_years(first_year: int, last_year: int | None = None) -> Column:
    """Test whether ``order_date`` is in a year or inclusive year range, using date bounds for predicate pushdown."""
    return F.expr(
        f"order_date BETWEEN DATE '{first_year:04d}-01-01' AND DATE '{last_year or first_year:04d}-12-31'"
    )


def filter_by_order_year(lines: DataFrame, year: int | None) -> DataFrame:
    """Filter lines to ``year``, or keep all if it is None. Uses ``order_year``, if present, for partition pruning."""
    if year is None:
        return lines
    return lines.filter(
        F.col("order_year") == year
        if "order_year" in lines.columns
        else is_ordered_in_years(year)
    )


def order_month() -> Column:
    """Truncate ``order_date`` to the start of the month, which is cheaper to group by than a formatted string."""
    return F.trunc("order_date", "month")


def format_month(date: Column | str) -> Column:
    """Format a date as year and month, e.g. ``2015-03``."""
    return F.date_format(date, "yyyy-MM")


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
